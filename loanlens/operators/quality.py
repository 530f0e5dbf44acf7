"""Data-quality checks of stored tables and incoming batches.

A check adds ``reject_reason``: NULL for a valid row, else the first failed
rule in the documented order, written ``<field>.<rule>``.  Rules are plain
column predicates, so a check is one projection that stays inside
whole-stage code generation; the rule lists are shared with the write jobs,
which check incoming rows the same way.

Lengths count Unicode characters and nothing is trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.functions.money import col
from loanlens.functions.parsing import parse_date, parse_number
from loanlens.operators.common import dedupe_batch, named_by, tenant_link
from loanlens.sources.schemas import BORROWER_STATUSES, LEDGER_TYPES, LOAN_STATUSES

Rule = tuple[Column, str]

# local@domain: no '@' or Unicode white space (the no-break space included) in
# either part, and a domain ending in '.' and two or more ASCII letters.
WHITE_SPACE = (r"\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}"
               r"\x{205F}\x{3000}")
EMAIL_PATTERN = "^[^@" + WHITE_SPACE + "]+@[^@" + WHITE_SPACE + r"]*\.[A-Za-z]{2,}\z"
# 10 to 20 characters, each an ASCII digit, space, '-', '+', '(' or ')'.
PHONE_PATTERN = r"^[0-9 ()+\-]{10,20}\z"
WIDE = T.DecimalType(38, 2)


def first_failure(rules: list[Rule]) -> Column:
    """The reason of the first rule whose failure predicate is true, else NULL."""
    out = None
    for failed, reason in rules:
        cond = F.coalesce(failed, F.lit(False))
        out = F.when(cond, F.lit(reason)) if out is None else out.when(cond, F.lit(reason))
    return out.otherwise(F.lit(None).cast("string")) if out is not None else F.lit(None).cast("string")


def _missing(c: Column) -> Column:
    return c.isNull() | (c == "")


def _length_outside(c: Column, lo: int | None, hi: int | None) -> Column:
    n = F.char_length(c)
    cond = F.lit(False)
    if lo is not None:
        cond = cond | (n < lo)
    if hi is not None:
        cond = cond | (n > hi)
    return c.isNotNull() & cond


def borrower_field_rules(name="name", email="email", phone="phone", document="document",
                         address="address", notes="notes", status=None) -> list[Rule]:
    """Field rules for a borrower, in order; ``status`` is checked when given."""
    n, e, p, d, a, o = (col(x) for x in (name, email, phone, document, address, notes))
    rules = [
        (_missing(n), "name.required"),
        (_length_outside(n, 2, 100), "name.length"),
        (_missing(e), "email.required"),
        (~e.rlike(EMAIL_PATTERN), "email.invalid"),
        (_missing(p), "phone.required"),
        (~p.rlike(PHONE_PATTERN), "phone.invalid"),
        (_missing(d), "document.required"),
        (_length_outside(d, 11, 18), "document.length"),
        (a == "", "address.empty"),
        (_length_outside(a, None, 200), "address.length"),
        (o == "", "notes.empty"),
        (_length_outside(o, None, 500), "notes.length"),
    ]
    if status is not None:
        s = col(status)
        rules.append((s.isNotNull() & ~s.isin(*BORROWER_STATUSES), "status.invalid"))
    return rules


def ledger_field_rules(type_="type", amount="amount", description="description",
                       category="category", txn_date="txn_date") -> list[Rule]:
    """Rules for a stored (or merged) ledger row, in order."""
    t, a, d, c, dt = (col(x) for x in (type_, amount, description, category, txn_date))
    return [
        (t.isNull() | ~t.isin(*LEDGER_TYPES), "type.invalid"),
        (a.isNull() | (a <= 0), "amount.positive"),
        (_missing(d), "description.required"),
        (_length_outside(d, 3, 200), "description.length"),
        (_missing(c), "category.required"),
        (_length_outside(c, None, 50), "category.length"),
        (dt.isNull(), "txn_date.required"),
    ]


def flat_borrower_rules() -> list[Rule]:
    """Single-book profile: only the NOT NULL columns and their length limits."""
    rules: list[Rule] = []
    for field, limit in (("name", 255), ("document", 14), ("email", 255), ("phone", 20),
                         ("address", None)):
        c = F.col(field)
        rules.append((c.isNull(), f"{field}.required"))
        if limit:
            rules.append((_length_outside(c, None, limit), f"{field}.length"))
    return rules


def validate_borrowers(borrowers: DataFrame, profile: str = "monthly") -> DataFrame:
    """Per-month field rules and column limits, or the single-book profile's
    NOT NULL and length limits."""
    rules = borrower_field_rules(status="status") if profile == "monthly" else flat_borrower_rules()
    return borrowers.select("client_id", "user_id", first_failure(rules).alias("reject_reason"))


def flat_ledger_rules() -> list[Rule]:
    """Single-book profile: a type, an amount > 0, a description and a date."""
    t, a = F.col("type"), F.col("amount")
    return [
        (t.isNull() | ~t.isin(*LEDGER_TYPES), "type.invalid"),
        (a.isNull() | (a <= 0), "amount.positive"),
        (F.col("description").isNull(), "description.required"),
        (F.col("txn_date").isNull(), "txn_date.required"),
    ]


def validate_ledger_rows(ledger: DataFrame, profile: str = "monthly") -> DataFrame:
    rules = ledger_field_rules() if profile == "monthly" else flat_ledger_rules()
    return ledger.select("txn_id", "user_id", first_failure(rules).alias("reject_reason"))


def loan_request_values(requests: DataFrame) -> DataFrame:
    """Adds parsed request values: ``__amount`` and ``__rate`` (rounded, wide
    decimals), ``__start`` and ``__due`` (dates); NULL where the text is not one."""
    return (requests
            .withColumn("__amount", parse_number("amount", WIDE))
            .withColumn("__rate", parse_number("interest_rate", WIDE))
            .withColumn("__start", parse_date("start_date"))
            .withColumn("__due", parse_date("due_date")))


def monthly_request_rules() -> list[Rule]:
    """Per-month profile rules for a parsed loan request, in order."""
    amount, rate, start, due = (F.col(c) for c in ("__amount", "__rate", "__start", "__due"))
    notes = F.col("notes")
    return [
        (F.col("client_id").isNull(), "client_id.required"),
        (F.col("amount").isNull(), "amount.required"),
        (amount.isNull(), "amount.invalid"),
        (amount <= 0, "amount.positive"),
        (F.col("interest_rate").isNull(), "interest_rate.required"),
        (rate.isNull(), "interest_rate.invalid"),
        ((rate < 0) | (rate > 100), "interest_rate.range"),
        (F.col("start_date").isNull(), "start_date.required"),
        (start.isNull(), "start_date.invalid"),
        (F.col("due_date").isNull(), "due_date.required"),
        (due.isNull(), "due_date.invalid"),
        (due <= start, "due_date.after"),
        (notes == "", "notes.empty"),
        (_length_outside(notes, None, 200), "notes.length"),
    ]


def flat_request_rules() -> list[Rule]:
    """Single-book profile form rules for a parsed loan request, in order."""
    amount, rate, start, due = (F.col(c) for c in ("__amount", "__rate", "__start", "__due"))
    return [
        (F.col("client_id").isNull(), "client_id.required"),
        (start.isNull(), "start_date.required"),
        (due.isNull(), "due_date.required"),
        (amount.isNull(), "amount.required"),
        (rate.isNull(), "interest_rate.required"),
        (due <= start, "due_date.after"),
        (amount <= 0, "amount.positive"),
        ((rate < 0) | (rate > 999.99), "interest_rate.range"),
    ]


def validate_loan_requests(requests: DataFrame, profile: str) -> DataFrame:
    """Check loan requests against the 'monthly' or 'flat' profile's rules."""
    rules = {"monthly": monthly_request_rules, "flat": flat_request_rules}[profile]()
    parsed = loan_request_values(requests)
    return parsed.select("seq", "user_id", "loan_id", first_failure(rules).alias("reject_reason"))


def payment_event_rules() -> list[Rule]:
    amount = F.col("payment_amount")
    return [
        (F.col("loan_id").isNull(), "loan_id.required"),
        (amount.isNull() | (amount == 0), "payment_amount.required"),
        (F.col("payment_date").isNull(), "payment_date.required"),
    ]


def restructuring_event_rules() -> list[Rule]:
    amount = F.col("remaining_amount")
    return [
        (F.col("loan_id").isNull(), "loan_id.required"),
        (amount.isNull() | (amount == 0), "remaining_amount.required"),
    ]


def validate_loan_events(payments: DataFrame, restructurings: DataFrame) -> DataFrame:
    """Presence checks on payments and restructurings, where zero counts as missing."""
    pays = dedupe_batch(payments).select(
        F.lit("payment").alias("kind"), "seq", "loan_id",
        first_failure(payment_event_rules()).alias("reject_reason"))
    restr = dedupe_batch(restructurings).select(
        F.lit("restructuring").alias("kind"), "seq", "loan_id",
        first_failure(restructuring_event_rules()).alias("reject_reason"))
    return pays.unionByName(restr)


def reference_rules(df: DataFrame, borrowers: DataFrame, loans: DataFrame) -> DataFrame:
    """Adds ``__client_ok`` and ``__loan_ok``: whether a given client_id / loan_id
    names a borrower / loan of the same tenant (NULL links pass)."""
    b = borrowers.select(F.col("user_id").alias("__cb_user"), F.col("client_id").alias("__cb_key"),
                         F.lit(True).alias("__client_hit"))
    lo = loans.select(F.col("user_id").alias("__lb_user"), F.col("loan_id").alias("__lb_key"),
                      F.lit(True).alias("__loan_hit"))
    out = df.join(b, tenant_link(df, "client_id", "__cb_user", "__cb_key"), "left")
    out = out.join(lo, tenant_link(out, "loan_id", "__lb_user", "__lb_key"), "left")
    return (out.withColumn("__client_ok", F.col("client_id").isNull() | F.col("__client_hit").isNotNull())
            .withColumn("__loan_ok", F.col("loan_id").isNull() | F.col("__loan_hit").isNotNull())
            .drop("__cb_user", "__cb_key", "__client_hit", "__lb_user", "__lb_key", "__loan_hit"))


def link_rules() -> list[Rule]:
    return [(~F.col("__client_ok"), "client_id.not_found"), (~F.col("__loan_ok"), "loan_id.not_found")]


def check_references(ledger: DataFrame, borrowers: DataFrame, loans: DataFrame) -> DataFrame:
    """Ledger rows whose client or loan link names nothing of the same tenant."""
    checked = reference_rules(ledger.select("txn_id", "user_id", "client_id", "loan_id"),
                              borrowers, loans)
    return checked.select("txn_id", "user_id", first_failure(link_rules()).alias("reject_reason"))


def loan_rules(borrowers_hit: str = "__client_ok") -> list[Rule]:
    """Rules for a stored loan, in order."""
    due, start, rate = F.col("due_date"), F.col("start_date"), F.col("interest_rate")
    return [
        (F.col("amount").isNull() | (F.col("amount") <= 0), "amount.positive"),
        (rate.isNull() | (rate < 0) | (rate > 100), "interest_rate.range"),
        (due.isNull(), "due_date.required"),
        (due <= start, "due_date.after"),
        (F.col("status").isNull() | ~F.col("status").isin(*LOAN_STATUSES), "status.invalid"),
        (F.col("client_id").isNull() | ~F.col(borrowers_hit), "client_id.not_found"),
    ]


def validate_book(borrowers: DataFrame, loans: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every failing borrower, loan and ledger row with its first failed rule."""
    b = validate_borrowers(borrowers).select(
        F.lit("borrowers").alias("record_table"), F.col("client_id").alias("record_id"),
        "user_id", "reject_reason")
    loans_checked = semi_flag(loans, borrowers, "client_id", "__client_ok", whole=True)
    lo = loans_checked.select(
        F.lit("loans").alias("record_table"), F.col("loan_id").alias("record_id"), "user_id",
        first_failure(loan_rules()).alias("reject_reason"))
    ledger_checked = reference_rules(ledger, borrowers, loans)
    x = ledger_checked.select(
        F.lit("ledger").alias("record_table"), F.col("txn_id").alias("record_id"), "user_id",
        first_failure(ledger_field_rules() + link_rules()).alias("reject_reason"))
    return b.unionByName(lo).unionByName(x).where(F.col("reject_reason").isNotNull())


def semi_flag(df: DataFrame, parent: DataFrame, key: str | Column, flag: str,
              parent_key: str | None = None, whole: bool = False) -> DataFrame:
    """Adds boolean ``flag``: whether (user_id, key) names a row of ``parent``,
    which must be unique in ``parent_key`` (default: ``key``).

    ``df`` is a batch, and only rows that it names are taken from a large ``parent``,
    unless ``df`` is as large or ``parent`` small (``whole``).
    """
    pk = parent_key or key
    if not whole:
        parent = named_by(parent, df, {"user_id": "user_id", pk: key})
    right = parent.select(F.col("user_id").alias("__f_user"), F.col(pk).cast("long").alias("__f_key"),
                          F.lit(True).alias("__f_hit"))
    return (df.join(right, tenant_link(df, key, "__f_user", "__f_key"), "left")
            .withColumn(flag, F.col("__f_hit").isNotNull())
            .drop("__f_user", "__f_key", "__f_hit"))
