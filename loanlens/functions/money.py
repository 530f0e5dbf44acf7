"""Money, pricing and date expressions shared by the operators.

All arithmetic stays in exact decimals and Spark's ``round``, which rounds
half away from zero; nothing goes through floating point.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanlens.sources.schemas import MONEY, MONEY_SUM



def zero_sum() -> Column:
    """0.00 typed as a money sum."""
    return F.lit(Decimal("0.00")).cast(MONEY_SUM)


def hundredth() -> Column:
    return F.lit(Decimal("0.01"))


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def owed(final_amount: str | Column = "final_amount", amount: str | Column = "amount") -> Column:
    """What a loan owes: its final amount, or the principal when that is NULL or 0."""
    fin = col(final_amount)
    return F.when(fin.isNull() | (fin == 0), col(amount)).otherwise(fin).cast(MONEY)


def signed_amount(type_: str | Column = "type", amount: str | Column = "amount") -> Column:
    """A ledger amount as cash flow: income adds, any other type subtracts."""
    return F.when(col(type_) == "income", col(amount)).otherwise(-col(amount))


def money_sum(expr: Column) -> Column:
    """Exact sum of a money expression, 0.00 when there is nothing to add."""
    return F.coalesce(F.sum(expr), zero_sum()).cast(MONEY_SUM)


def month_count(start: str | Column, end: str | Column) -> Column:
    """Calendar months from start to end, ignoring days (31 Jan to 1 Feb is 1)."""
    s, e = col(start), col(end)
    return ((F.year(e) - F.year(s)) * 12 + F.month(e) - F.month(s)).cast("int")


def flat_price(amount: str | Column = "amount", rate: str | Column = "interest_rate") -> Column:
    """One-off price: principal plus the rate applied once, to the cent."""
    a, r = col(amount), col(rate)
    return F.round(a * (F.lit(100) + r) * hundredth(), 2).cast(MONEY)


def monthly_total(amount: str | Column, rate: str | Column, months: Column) -> Column:
    """Simple interest per calendar month: amount * (1 + rate/100 * months), to the cent."""
    a, r = col(amount), col(rate)
    return F.round(a * (F.lit(100) + r * months) * hundredth(), 2).cast(MONEY)
