"""Rendering of money, rates, dates and file sizes for readers in Brazil."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanlens.functions.money import col

NBSP = " "
# Currency prefix: "R$" followed by a no-break space.
CURRENCY_PREFIX = "R$" + NBSP

# Labels shown for loan statuses; any other stored value is shown as is.
STATUS_LABELS = {
    "active": "Ativo",
    "paid": "Quitado",
    "cancelled": "Cancelado",
    "overdue": "Vencido",
}
MISSING_CLIENT = "Cliente não encontrado"


def decimal_text_br(expr: str | Column) -> Column:
    """A number to 2 places, '.' between thousands and ',' before cents."""
    rounded = F.round(col(expr), 2)
    # format_number uses ',' for thousands and '.' for decimals; swap them.
    return F.translate(F.format_number(rounded, 2), ",.", ".,")


def money_text(expr: str | Column) -> Column:
    """'R$ 1.234.567,50' (no-break space after R$); NULL stays NULL."""
    return F.concat(F.lit(CURRENCY_PREFIX), decimal_text_br(expr))


def rate_text(expr: str | Column) -> Column:
    """A percentage without trailing fractional zeros: 7.50 gives '7.5%'."""
    text = col(expr).cast("string")
    trimmed = F.when(F.instr(text, ".") > 0,
                     F.regexp_replace(F.regexp_replace(text, "0+$", ""), "\\.$", "")).otherwise(text)
    return F.concat(trimmed, F.lit("%"))


def date_text(expr: str | Column) -> Column:
    """dd/MM/yyyy of a stored date, with no time-zone shift."""
    return F.date_format(col(expr), "dd/MM/yyyy")


def status_label(expr: str | Column) -> Column:
    s = col(expr)
    out = None
    for value, label in STATUS_LABELS.items():
        out = (F.when if out is None else out.when)(s == value, F.lit(label))
    return out.otherwise(s)


def _trim_fraction(text: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(text, "0+$", ""), "\\.$", "")


def file_size_text(size_bytes: str | Column) -> Column:
    """Human-readable size in powers of 1024, capped at GB.

    The unit is the largest of Bytes, KB, MB, GB whose value is at least 1;
    the value is rounded half away from zero to 2 places with trailing zeros
    and a bare point removed.  NULL gives 'N/A' and 0 gives '0 Bytes'.
    Rounding is done in integer hundredths, so it is exact at any size.
    """
    n = col(size_bytes).cast("long")
    k = (F.when(n < 1024, 0).when(n < 1024 ** 2, 1).when(n < 1024 ** 3, 2).otherwise(3))
    unit = F.element_at(F.array(*[F.lit(u) for u in ("Bytes", "KB", "MB", "GB")]), k + 1)
    div = F.pow(F.lit(1024), k).cast("long")
    # hundredths of the unit, rounded half up: floor((200 n + div) / (2 div)),
    # as an exact integer division in decimals
    num = n.cast("decimal(38,0)") * 200 + div
    den = (div * 2).cast("decimal(38,0)")
    h = ((num - num % den) / den).cast("decimal(38,0)")
    whole = ((h - h % 100) / 100).cast("decimal(38,0)").cast("string")
    frac = F.lpad((h % 100).cast("int").cast("string"), 2, "0")
    value = _trim_fraction(F.concat(whole, F.lit("."), frac))
    return (F.when(n.isNull(), F.lit("N/A"))
            .when(n == 0, F.lit("0 Bytes"))
            .otherwise(F.concat(value, F.lit(" "), unit)))
