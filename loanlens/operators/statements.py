"""Borrower statements, expected receipts, credit screening and links of unlinked postings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.money import hundredth, month_count, money_sum, owed
from loanlens.operators.common import dedupe_batch, semi_on_tenant, with_parent
from loanlens.operators.lifecycle import FLAT_DISBURSEMENT, PAYMENT_TEXT, SETTLEMENT_TEXT
from loanlens.sources.schemas import MONEY, MONEY_SUM



def expected_receipts(loans: DataFrame, as_of: str) -> DataFrame:
    """What each tenant's active loans should bring, by month of a due date after
    ``as_of``, and the total up to each month.

    A loan without a final amount bears interest for every calendar month of its term.
    """
    months = month_count("start_date", "due_date")
    accrued = F.round(F.col("amount") * (F.lit(100) + F.col("interest_rate") * months) * hundredth(), 2)
    brings = (F.when(F.col("final_amount").isNull(), accrued.cast(MONEY_SUM))
              .when(F.col("final_amount") == 0, F.col("amount")).otherwise(F.col("final_amount")))
    per_month = (loans.where((F.col("status") == "active") & (F.col("due_date") > F.lit(as_of).cast("date")))
                 .groupBy("user_id", F.trunc("due_date", "month").alias("month"))
                 .agg(F.count(F.lit(1)).alias("loans"), money_sum(brings).alias("expected")))
    so_far = Window.partitionBy("user_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return per_month.withColumn("expected_to_date", F.sum("expected").over(so_far).cast(MONEY_SUM))


def screen_loan_requests(requests: DataFrame, borrowers: DataFrame, loans: DataFrame,
                         as_of: str) -> DataFrame:
    """For each request, what its borrower owes on stored loans and how earlier ones were repaid."""
    asked = dedupe_batch(requests).select("seq", "user_id", "client_id")
    active, paid = F.col("status") == "active", F.col("status") == "paid"
    history = (semi_on_tenant(loans, asked, "client_id").groupBy("user_id", "client_id").agg(
        F.count_if(active).alias("active_loans"),
        money_sum(F.when(active, owed())).alias("total_owed"),
        F.count_if(active & (F.col("due_date") < F.lit(as_of).cast("date"))).alias("overdue_loans"),
        F.count_if(paid).alias("paid_loans"),
        F.count_if(paid & (F.col("payment_date") > F.col("due_date"))).alias("paid_late")))
    known = semi_on_tenant(borrowers, asked, "client_id")
    named = with_parent(asked, known, "client_id", {"client_name": "name", "__known": "client_id"})
    measures = ("active_loans", "total_owed", "overdue_loans", "paid_loans", "paid_late")
    joined = with_parent(named, history, "client_id", {f"__{m}": m for m in measures})
    return joined.select(
        "seq", "user_id", "client_id", "client_name",
        *[F.when(F.col("__known").isNotNull() & F.col(f"__{m}").isNotNull(), F.col(f"__{m}"))
          .otherwise(F.lit(0)).cast(history.schema[m].dataType).alias(m) for m in measures])


def _entries(borrowers: DataFrame, loans: DataFrame, ledger: DataFrame) -> DataFrame:
    """Entries of every borrower's statement, with their effect on the balance."""
    owners = borrowers.select("user_id", "client_id", F.col("name").alias("client_name"))
    lent = loans.join(owners, ["user_id", "client_id"])
    linked = with_parent(ledger, lent, "loan_id", {"__owner": "client_id"})
    moved = (linked.withColumn("client_id", F.coalesce("client_id", "__owner"))
             .where(F.col("client_id").isNotNull())
             .withColumn("__own_loan", F.coalesce(F.col("__owner") == F.col("client_id"), F.lit(False)))
             .join(owners, ["user_id", "client_id"]))
    repaid = F.col("type") == "expense"
    covered = (moved.where(repaid & F.col("__own_loan"))
               .select(F.col("user_id").alias("__r_user"), F.col("loan_id").alias("__r_loan")).distinct())
    unposted = (lent.where(F.col("payment_date").isNotNull())
                .join(covered, (F.col("user_id") == F.col("__r_user")) & (F.col("loan_id") == F.col("__r_loan")),
                      "left_anti")
                .withColumn("__paid", F.coalesce(F.col("payment_amount"), owed())))

    def entries(df: DataFrame, kind: str, key: str, date: str, text: Column, amount: str,
                effect: Column) -> DataFrame:
        return df.select("client_id", "user_id", "client_name", F.lit(kind).alias("kind"),
                         F.col(key).alias("entry_id"), F.col(date).alias("entry_date"),
                         text.cast("string").alias("description"), F.col(amount).cast(MONEY).alias("amount"),
                         effect.cast(MONEY_SUM).alias("__effect"))

    nothing = F.lit(None)
    effect = (F.when(repaid, -F.col("amount")).when(F.col("__own_loan"), F.lit(0)).otherwise(F.col("amount")))
    return (entries(lent, "loan", "loan_id", "start_date", nothing, "amount", F.col("amount"))
            .unionByName(entries(moved, "movement", "txn_id", "txn_date", F.col("description"), "amount", effect))
            .unionByName(entries(unposted, "payment", "loan_id", "payment_date", nothing, "__paid",
                                 -F.col("__paid"))))


def borrower_statement(borrowers: DataFrame, loans: DataFrame, ledger: DataFrame) -> DataFrame:
    """Loans, linked movements and unposted payments of every borrower with a running balance.

    The balance adds a day's running total to the total of all earlier days, so
    that a borrower with very many entries doesn't meet in one task.
    """
    entries = _entries(borrowers, loans, ledger)
    borrower = ["user_id", "client_id"]
    earlier = Window.partitionBy(*borrower).orderBy("entry_date").rowsBetween(Window.unboundedPreceding, -1)
    days = (entries.groupBy(*borrower, "entry_date").agg(F.sum("__effect").alias("__day"))
            .select(F.col("user_id").alias("__d_user"), F.col("client_id").alias("__d_client"),
                    F.col("entry_date").alias("__d_date"),
                    F.coalesce(F.sum("__day").over(earlier), F.lit(0)).alias("__before")))
    # A day lists loans, then movements, then payments: the order of their names.
    today = (Window.partitionBy(*borrower, "entry_date").orderBy("kind", "entry_id")
             .rowsBetween(Window.unboundedPreceding, 0))
    running = entries.withColumn("__today", F.sum("__effect").over(today))
    same_day = ((F.col("user_id") == F.col("__d_user")) & (F.col("client_id") == F.col("__d_client"))
                & F.col("entry_date").eqNullSafe(F.col("__d_date")))
    return running.join(days, same_day).select(
        "client_id", "user_id", "client_name", "kind", "entry_id", "entry_date", "description", "amount",
        (F.col("__before") + F.col("__today")).cast(MONEY_SUM).alias("balance"))


def link_flat_postings(ledger: DataFrame, loans: DataFrame, borrowers: DataFrame) -> DataFrame:
    """The loan behind each unlinked disbursement or repayment, where just one fits.

    Loans are counted per key (who, day and amount) before postings look them up,
    so equal postings and equal loans are never paired with one another.
    """
    text = F.col("description")
    given_id = F.regexp_extract(text, rf"\A{FLAT_DISBURSEMENT}([0-9]+)\z", 1).try_cast("long").cast("string")

    def name_after(prefix: str) -> Column:
        return F.substring(text, F.lit(len(prefix) + 1), F.char_length(text))

    is_loan = (F.col("type") == "expense") & text.rlike(rf"\A{FLAT_DISBURSEMENT}[0-9]+\z")
    is_payment = (F.col("type") == "income") & (text.startswith(PAYMENT_TEXT) | text.startswith(SETTLEMENT_TEXT))
    postings = (ledger.where(F.col("client_id").isNull() & F.col("loan_id").isNull() & (is_loan | is_payment))
                .select("txn_id", "user_id", F.when(is_loan, "disbursement").otherwise("repayment").alias("kind"),
                        F.when(is_loan, given_id).when(text.startswith(PAYMENT_TEXT), name_after(PAYMENT_TEXT))
                        .otherwise(name_after(SETTLEMENT_TEXT)).alias("who"),
                        F.col("txn_date").alias("day"), "amount"))
    lent = loans.select("user_id", F.lit("disbursement").alias("kind"), F.col("client_id").cast("string").alias("who"),
                        F.col("start_date").alias("day"), "amount", "loan_id", "client_id")
    names = borrowers.select("user_id", "client_id", F.col("name").alias("who"))
    sums = F.array_distinct(F.array(F.col("payment_amount").cast(MONEY), owed()))
    repaid = (loans.where(F.col("payment_date").isNotNull()).join(names, ["user_id", "client_id"])
              .select("user_id", F.lit("repayment").alias("kind"), "who", F.col("payment_date").alias("day"),
                      F.explode(sums).alias("amount"), "loan_id", "client_id"))
    key = ["user_id", "kind", "who", "day", "amount"]
    fitting = (lent.unionByName(repaid).groupBy(*key)
               .agg(F.count(F.lit(1)).alias("__n"), F.min("loan_id").alias("__loan"),
                    F.min("client_id").alias("__client")))
    only = F.col("__n") == 1
    return postings.join(fitting, key, "left").select(
        "txn_id", "user_id", "kind", F.coalesce("__n", F.lit(0)).cast("long").alias("candidates"),
        F.when(only, F.col("__loan")).alias("loan_id"), F.when(only, F.col("__client")).alias("client_id"))
