"""Loan pricing: one-off and monthly simple interest, payoff quotes, due-date
repair, payment previews and per-loan statements."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions.money import flat_price, month_count, monthly_total, owed
from loanlens.operators.common import dedupe_batch, named_by, with_parent
from loanlens.sources.schemas import MONEY


def price_flat(loans: DataFrame) -> DataFrame:
    """Principal plus the rate applied once, whatever the term."""
    priced = flat_price("amount", "interest_rate")
    return loans.select(
        "loan_id",
        priced.alias("priced_amount"),
        (priced - F.col("amount")).cast(MONEY).alias("interest"),
    )


def price_monthly(loans: DataFrame, end: str = "due_date") -> DataFrame:
    """Simple interest per calendar month from start_date to ``end``.

    Months count calendar boundaries and ignore days, so they may be 0 or
    negative; a NULL end gives NULL months and total.
    """
    months = month_count("start_date", end)
    return loans.select(
        "loan_id",
        months.alias("months"),
        monthly_total("amount", "interest_rate", months).alias("total_amount"),
    )


def payoff_quotes(loans: DataFrame, as_of: dt.date | str) -> DataFrame:
    """What each active loan costs to settle on ``as_of``: monthly interest up to
    that date, with no cap at the due date and no penalty."""
    months = month_count("start_date", F.lit(as_of).cast("date"))
    return (loans.where(F.col("status") == "active")
            .select("loan_id", "user_id", months.alias("months"),
                    monthly_total("amount", "interest_rate", months).alias("payoff")))


def repaired_due_date(repair: bool = True):
    """The due date after repair: NULL (and, with ``repair``, one on or before
    the start) becomes start_date + 30 days."""
    due, start = F.col("due_date"), F.col("start_date")
    needs = due.isNull()
    if repair:
        needs = needs | (due <= start)
    return needs, F.when(needs, F.date_add(start, 30)).otherwise(due)


def fill_due_dates(loans: DataFrame, now, repair: bool = True) -> DataFrame:
    """All loans with due dates repaired; repaired rows get ``updated_at = now``."""
    needs, fixed = repaired_due_date(repair)
    return (loans
            .withColumn("__needs", needs)
            .withColumn("due_date", fixed)
            .withColumn("updated_at", F.when(F.col("__needs"), F.lit(now).cast("timestamp"))
                        .otherwise(F.col("updated_at")))
            .drop("__needs"))


def due_date_repairs(loans: DataFrame, repair: bool = True) -> DataFrame:
    """One row per loan whose due date the repair changes."""
    needs, fixed = repaired_due_date(repair)
    return loans.where(needs).select("loan_id", F.col("due_date").alias("old_due_date"),
                                     fixed.alias("due_date"))


def preview_payments(payments: DataFrame, loans: DataFrame) -> DataFrame:
    """For each proposed payment on its own, what its loan would still owe.

    Each payment is decided alone against the stored loan; a NULL amount counts
    as 0 and a payment naming no loan of its tenant leaves 0.
    """
    pays = dedupe_batch(payments).select("seq", "user_id", "loan_id", "payment_amount")
    priced = (named_by(loans, pays, {"user_id": "user_id", "loan_id": "loan_id"})
              .select("user_id", "loan_id", owed().alias("owed")))
    joined = with_parent(pays, priced, "loan_id", {"__owed": "owed"})
    remaining = F.greatest(F.lit(0).cast("decimal(16,2)"),
                           F.coalesce(F.col("__owed"), F.lit(0))
                           - F.coalesce(F.col("payment_amount"), F.lit(0)))
    return joined.select("seq", "loan_id",
                         F.when(F.col("__owed").isNull(), F.lit(0))
                         .otherwise(remaining).cast("decimal(16,2)").alias("remaining"))


def loan_statements(loans: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Per loan: borrower, principal, what is owed, principal_reduction = amount - owed
    (usually negative), rate and due date."""
    joined = with_parent(loans, borrowers, "client_id", {"client_name": "name"})
    o = owed()
    return joined.select(
        "loan_id", "client_name", "amount", o.alias("owed"),
        (F.col("amount") - o).cast("decimal(16,2)").alias("principal_reduction"),
        "interest_rate", "due_date")
