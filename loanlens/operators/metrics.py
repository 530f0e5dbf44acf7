"""Per-tenant measures of the book: balances, receivables, counts, rates,
dashboards and monthly cash-flow summaries.

Every measure is a partial-then-final hash aggregate keyed by ``by``:
``("user_id",)`` (the default) gives one row per tenant in one job, and
``()`` treats the input as one book and always gives exactly one row, zeros
included, even for empty tables.  A tenant that owns a large share of the rows costs no
more than any other: the map side folds its rows before the shuffle, so the
exchange carries one partial row per tenant and task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.money import (zero_sum, money_sum, month_count, monthly_total, owed,
                                      signed_amount)
from loanlens.operators.common import semi_on_tenant
from loanlens.sources.schemas import MONEY_SUM, RATE

def _active():
    return F.col("status") == "active"


def _paid():
    return F.col("status") == "paid"


def _income():
    return F.col("type") == "income"


def _expense():
    return F.col("type") == "expense"




def _date(value) -> F.Column:
    return F.lit(value).cast("date")


TENANT = ("user_id",)


def cash_balance(ledger: DataFrame, by: tuple[str, ...] = TENANT) -> DataFrame:
    """Income minus every other movement, whatever its date."""
    return ledger.groupBy(*by).agg(money_sum(signed_amount()).alias("cash_balance"))


def total_receivable(loans: DataFrame, by: tuple[str, ...] = TENANT) -> DataFrame:
    """What active loans owe; part payments do not lower it."""
    return loans.groupBy(*by).agg(
        money_sum(F.when(_active(), owed())).alias("total_receivable"))


def interest_received(loans: DataFrame, by: tuple[str, ...] = TENANT) -> DataFrame:
    """Interest on paid loans as priced (owed - amount), not as tendered."""
    return loans.groupBy(*by).agg(
        money_sum(F.when(_paid(), owed() - F.col("amount"))).alias("interest_received"))


def _mean_active_rate(sum_col: str = "__rate_sum", n_col: str = "__rate_n") -> F.Column:
    return (F.when(F.col(n_col) > 0, F.round(F.col(sum_col) / F.col(n_col), 2))
            .otherwise(F.lit(Decimal("0.00"))).cast(RATE))


def average_active_rate(loans: DataFrame, by: tuple[str, ...] = TENANT) -> DataFrame:
    """Unweighted mean rate of active loans, rounded once to 2 places."""
    return (loans.groupBy(*by)
            .agg(F.sum(F.when(_active(), F.col("interest_rate"))).alias("__rate_sum"),
                 F.count(F.when(_active(), 1)).alias("__rate_n"))
            .select(*by, _mean_active_rate().alias("average_active_rate")))


def _double_mean(rate: F.Column, included: F.Column | None = None) -> tuple[F.Column, F.Column]:
    """Sum of rates in hundredths and row count, for a mean computed as one
    double division of two exact integers."""
    r = rate if included is None else F.when(included, rate)
    return (F.sum((r * 100).cast("long")).alias("__rate_cents"),
            F.count(r).alias("__rate_rows"))


def _double_mean_value() -> F.Column:
    return (F.col("__rate_cents").cast("double") / (F.col("__rate_rows") * 100).cast("double"))


def loan_statistics(loans: DataFrame, by: tuple[str, ...] = TENANT) -> DataFrame:
    """Count, mean rate (double) and priced interest over all loans."""
    cents, rows = _double_mean(F.col("interest_rate"))
    fin = F.col("final_amount")
    return (loans.groupBy(*by)
            .agg(F.count(F.lit(1)).alias("total_loans"), cents, rows,
                 F.sum(F.when(fin.isNotNull(), fin - F.col("amount"))).cast(MONEY_SUM)
                 .alias("total_interest"))
            .select(*by, "total_loans", _double_mean_value().alias("average_interest_rate"),
                    "total_interest"))


def table_counts(borrowers: DataFrame, loans: DataFrame, ledger: DataFrame,
                 by: tuple[str, ...] = TENANT) -> DataFrame:
    """Rows in each table, 0 where there are none."""
    parts = [
        borrowers.groupBy(*by).agg(F.count(F.lit(1)).alias("total_clients")),
        loans.groupBy(*by).agg(F.count(F.lit(1)).alias("total_loans")),
        ledger.groupBy(*by).agg(F.count(F.lit(1)).alias("total_movements")),
    ]
    merged = parts[0].unionByName(parts[1], allowMissingColumns=True) \
        .unionByName(parts[2], allowMissingColumns=True)
    return merged.groupBy(*by).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
          for c in ("total_clients", "total_loans", "total_movements")])


def book_parts(borrowers: DataFrame, loans: DataFrame, as_of=None,
               by: tuple[str, ...] = TENANT) -> DataFrame:
    """Per-tenant partial dashboard rows from the loans and borrowers tables."""
    o = owed()
    loan_aggs = [
        F.sum(F.when(_active(), o)).alias("total_receivable"),
        F.count(F.lit(1)).alias("total_loans"),
        F.sum(F.when(_paid(), o - F.col("amount"))).alias("interest_received"),
        F.sum(F.when(_active(), F.col("interest_rate"))).alias("__rate_sum"),
        F.count(F.when(_active(), 1)).alias("__rate_n"),
    ]
    if as_of is not None:
        due = F.col("due_date")
        loan_aggs.append(F.count(F.when(_active() & due.isNotNull() & (due <= _date(as_of)), 1))
                         .alias("worklist_loans"))
    book = loans.groupBy(*by).agg(*loan_aggs)
    clients = borrowers.groupBy(*by).agg(F.count(F.lit(1)).alias("total_clients"))
    return book.unionByName(clients, allowMissingColumns=True)


def cash_parts(ledger: DataFrame, by: tuple[str, ...] = TENANT) -> DataFrame:
    """Per-tenant partial dashboard rows from the ledger."""
    return ledger.groupBy(*by).agg(F.sum(signed_amount()).alias("cash_balance"))


def combine_dashboard(parts: DataFrame, with_worklist: bool = False,
                      by: tuple[str, ...] = TENANT) -> DataFrame:
    """Merge partial rows (any mix of ledger, loan and borrower parts) into one
    dashboard row per tenant; 0 where a tenant has nothing to count."""
    def money(c):
        return F.coalesce(F.sum(c), zero_sum()).cast(MONEY_SUM).alias(c)

    def count(c):
        return F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)

    for c in ("cash_balance", "total_receivable", "total_loans", "interest_received", "__rate_sum",
              "__rate_n", "total_clients") + (("worklist_loans",) if with_worklist else ()):
        if c not in parts.columns:
            parts = parts.withColumn(c, F.lit(None).cast("decimal(25,2)" if c in (
                "cash_balance", "total_receivable", "interest_received", "__rate_sum") else "long"))
    aggs = [money("cash_balance"), money("total_receivable"), count("total_clients"),
            count("total_loans"), money("interest_received"),
            F.sum("__rate_sum").alias("__rate_sum"), F.coalesce(F.sum("__rate_n"), F.lit(0)).alias("__rate_n")]
    cols = [*by, "cash_balance", "total_receivable", "total_clients", "total_loans",
            "interest_received", _mean_active_rate().alias("average_active_rate")]
    if with_worklist:
        aggs.append(count("worklist_loans"))
        cols.append("worklist_loans")
    return parts.groupBy(*by).agg(*aggs).select(*cols)


def dashboard(borrowers: DataFrame, loans: DataFrame, ledger: DataFrame, as_of=None,
              by: tuple[str, ...] = TENANT) -> DataFrame:
    """The lender's dashboard for every tenant in one job.

    Cash balance, what active loans owe, borrower and loan counts, interest
    received on paid loans and the mean active rate; 0 where there is nothing
    to count.  With ``as_of``, also the number of loans on the collection
    worklist (active and due on or before ``as_of``).  Each table is folded to
    one partial row per tenant before the rows are merged, so no table is
    joined to another.
    """
    parts = cash_parts(ledger, by).unionByName(book_parts(borrowers, loans, as_of, by),
                                               allowMissingColumns=True)
    return combine_dashboard(parts, with_worklist=as_of is not None, by=by)


def dashboard_summary(borrowers: DataFrame, loans: DataFrame, ledger: DataFrame,
                      by: tuple[str, ...] = TENANT) -> DataFrame:
    """The stored dashboard view: ledger balance plus totals over loans that
    belong to an existing borrower, per tenant present in borrowers or ledger.

    Pairing each borrower with its loans and counting distinct borrowers is the
    same as counting borrowers and aggregating the loans that have one (the
    borrower key is unique), so no pair rows are built.
    """
    paired = semi_on_tenant(loans, borrowers, "client_id")
    fin = F.col("final_amount")
    cents, rows = _double_mean(F.col("interest_rate"))
    book = paired.groupBy(*by).agg(
        F.sum(F.when(_active(), fin)).alias("total_receivable"),
        F.count(F.lit(1)).alias("total_loans"),
        F.sum(F.when(fin.isNotNull(), fin - F.col("amount"))).alias("total_interest"),
        cents, rows)
    clients = borrowers.groupBy(*by).agg(F.count(F.lit(1)).alias("total_clients"))
    cash = ledger.groupBy(*by).agg(F.sum(signed_amount()).alias("cash_balance"))
    parts = (cash.unionByName(clients, allowMissingColumns=True)
             .unionByName(book, allowMissingColumns=True))

    def money(c):
        return F.coalesce(F.sum(c), zero_sum()).cast(MONEY_SUM).alias(c)

    merged = parts.groupBy(*by).agg(
        money("cash_balance"), money("total_receivable"),
        F.coalesce(F.sum("total_clients"), F.lit(0)).cast("long").alias("total_clients"),
        F.coalesce(F.sum("total_loans"), F.lit(0)).cast("long").alias("total_loans"),
        money("total_interest"),
        F.sum("__rate_cents").alias("__rate_cents"),
        F.coalesce(F.sum("__rate_rows"), F.lit(0)).alias("__rate_rows"))
    result = merged.select(
        *by, "cash_balance", "total_receivable", "total_clients", "total_loans",
        "total_interest",
        F.when(F.col("__rate_rows") > 0, _double_mean_value()).otherwise(F.lit(0.0))
        .alias("average_interest_rate"))
    if not by:
        return result
    # Tenants with loans but neither borrowers nor ledger rows are not listed.
    present = clients.select(*by).unionByName(cash.select(*by)).distinct()
    return result.join(present, list(by), "left_semi")


def financial_summary(ledger: DataFrame) -> DataFrame:
    """Monthly cash flow per tenant: months by txn_date, so back-dated rows land
    in their business month; months without rows are absent."""
    return (ledger.groupBy("user_id", F.trunc("txn_date", "month").alias("month"))
            .agg(money_sum(F.when(_income(), F.col("amount"))).alias("total_income"),
                 money_sum(F.when(_expense(), F.col("amount"))).alias("total_expenses"),
                 money_sum(signed_amount()).alias("net_amount"),
                 F.count(F.lit(1)).alias("transaction_count")))


def monthly_closing_balance(ledger: DataFrame) -> DataFrame:
    """Each month's net cash flow and the balance carried forward to its end.

    The running sum is over the (small) monthly aggregate, so the window sorts
    one row per tenant and month, never the ledger itself.
    """
    monthly = (ledger.groupBy("user_id", F.trunc("txn_date", "month").alias("month"))
               .agg(money_sum(signed_amount()).alias("net_amount")))
    return closing_balances(monthly)


def closing_balances(monthly: DataFrame) -> DataFrame:
    """Running balance per tenant over rows of (user_id, month, net_amount)."""
    w = Window.partitionBy("user_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select("user_id", "month", F.col("net_amount").cast(MONEY_SUM).alias("net_amount"),
                          F.sum("net_amount").over(w).cast(MONEY_SUM).alias("closing_balance"))


def _in_range(start=None, end=None) -> F.Column:
    cond = F.lit(True)
    if start not in (None, ""):
        cond = cond & (F.col("txn_date") >= _date(start))
    if end not in (None, ""):
        cond = cond & (F.col("txn_date") <= _date(end))
    return cond


def ledger_overview(ledger: DataFrame, start=None, end=None, by: tuple[str, ...] = TENANT) -> DataFrame:
    """Income, expenses, net and count over an inclusive txn_date range, for
    every tenant with any ledger row (zeros when none fall in the range)."""
    r = _in_range(start, end)
    return ledger.groupBy(*by).agg(
        money_sum(F.when(r & _income(), F.col("amount"))).alias("total_income"),
        money_sum(F.when(r & _expense(), F.col("amount"))).alias("total_expenses"),
        money_sum(F.when(r, signed_amount())).alias("net_amount"),
        F.count(F.when(r, 1)).alias("transaction_count"))


def category_summary(ledger: DataFrame, start=None, end=None,
                     by: tuple[str, ...] = TENANT) -> DataFrame:
    """Income and expense per tenant and category over an inclusive date range.

    The category is the stored text; NULL or '' becomes 'Outros'.
    """
    cat = F.col("category")
    category = F.when(cat.isNull() | (cat == ""), F.lit("Outros")).otherwise(cat)
    return (ledger.where(_in_range(start, end))
            .groupBy(*by, category.alias("category"))
            .agg(money_sum(F.when(_income(), F.col("amount"))).alias("income"),
                 money_sum(F.when(_expense(), F.col("amount"))).alias("expense")))


def borrower_exposure(borrowers: DataFrame, loans: DataFrame, as_of) -> DataFrame:
    """Per borrower with loans: loan counts, what active loans owe, how many are
    overdue on ``as_of`` and the latest start date.

    Loans are aggregated per borrower before the semi join, so the join sees
    one row per borrower.
    """
    due = F.col("due_date")
    per_client = (loans.where(F.col("client_id").isNotNull())
                  .groupBy("user_id", "client_id")
                  .agg(F.count(F.lit(1)).alias("total_loans"),
                       F.count(F.when(_active(), 1)).alias("active_loans"),
                       money_sum(F.when(_active(), owed())).alias("total_owed"),
                       F.count(F.when(_active() & due.isNotNull() & (due < _date(as_of)), 1))
                       .alias("overdue_loans"),
                       F.max("start_date").alias("last_start_date")))
    return (semi_on_tenant(per_client, borrowers, "client_id")
            .select("client_id", "user_id", "total_loans", "active_loans", "total_owed",
                    "overdue_loans", "last_start_date"))


def overdue_exposure_by_tenant(loans: DataFrame, borrowers: DataFrame, as_of) -> DataFrame:
    """Per tenant: overdue loans and borrowers, accrued totals to the due date
    and payoff on ``as_of``, and the oldest due date."""
    due = F.col("due_date")
    overdue = semi_on_tenant(
        loans.where(_active() & due.isNotNull() & (due < _date(as_of))), borrowers, "client_id")
    to_due = monthly_total("amount", "interest_rate", month_count("start_date", "due_date"))
    to_as_of = monthly_total("amount", "interest_rate", month_count("start_date", _date(as_of)))
    return overdue.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("overdue_loans"),
        F.count_distinct("client_id").alias("overdue_borrowers"),
        money_sum(to_due).alias("total_due"),
        money_sum(to_as_of).alias("total_payoff"),
        F.min("due_date").alias("oldest_due_date"))


def loan_ledger_reconciliation(loans: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per loan, money posted against it compared with its principal and its
    recorded payment.  The ledger is aggregated per loan before the join."""
    cat = F.col("category")
    posted = (ledger.where(F.col("loan_id").isNotNull())
              .groupBy(F.col("user_id").alias("__l_user"), F.col("loan_id").alias("__l_loan"))
              .agg(F.count(F.lit(1)).alias("linked_rows"),
                   F.sum(F.when(cat == "Empréstimos", F.col("amount"))).alias("disbursed"),
                   F.sum(F.when(cat == "Pagamentos", F.col("amount"))).alias("repaid")))
    cond = (F.col("user_id") == F.col("__l_user")) & (F.col("loan_id") == F.col("__l_loan"))
    joined = loans.select("loan_id", "user_id", "amount", "payment_amount").join(posted, cond, "left")
    disbursed = F.coalesce(F.col("disbursed"), zero_sum()).cast(MONEY_SUM)
    repaid = F.coalesce(F.col("repaid"), zero_sum()).cast(MONEY_SUM)
    return joined.select(
        "loan_id", "user_id",
        F.coalesce(F.col("linked_rows"), F.lit(0)).cast("long").alias("linked_rows"),
        disbursed.alias("disbursed"), repaid.alias("repaid"),
        (F.col("amount") - disbursed).cast("decimal(26,2)").alias("principal_gap"),
        (F.coalesce(F.col("payment_amount"), F.lit(0)) - repaid).cast("decimal(26,2)")
        .alias("payment_gap"))


# Days-past-due buckets of the aging report, as (label, first day, last day).
AGING_BUCKETS = (("1-30", 1, 30), ("31-60", 31, 60), ("61-90", 61, 90), ("90+", 91, None))


def loan_aging(loans: DataFrame, as_of) -> DataFrame:
    """Active loans per tenant by days past due on ``as_of``: 'current' (due on
    or after ``as_of``), the buckets above, and 'no_due_date'; with the number
    of loans and what they owe.  One partial aggregate per tenant and bucket."""
    days = F.datediff(_date(as_of), F.col("due_date"))
    bucket = F.when(F.col("due_date").isNull(), F.lit("no_due_date")).when(days <= 0, F.lit("current"))
    for label, first, last in AGING_BUCKETS:
        cond = days >= first if last is None else days.between(first, last)
        bucket = bucket.when(cond, F.lit(label))
    return (loans.where(_active())
            .groupBy("user_id", bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("loans"), money_sum(owed()).alias("owed")))


def loan_vintages(loans: DataFrame, as_of: str) -> DataFrame:
    """How the loans of each month have been repaid, month by month up to ``as_of``.

    Loans are first summed by the age at which they were last paid, so that only
    small sums are carried over the ages.
    """
    cohort = ["user_id", "cohort"]
    month = F.trunc("start_date", "month").cast("date")
    paid_age = F.greatest(F.lit(0), month_count(month, "payment_date"))
    received = F.coalesce("payment_amount", owed())
    by_age = (loans.where(F.col("start_date") <= F.lit(as_of).cast("date")).groupBy("user_id", month.alias("cohort"), paid_age.alias("age"))
              .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"),
                   F.count_if((F.col("status") == "paid") & F.col("payment_date").isNotNull()).alias("closed"),
                   F.sum(F.when(F.col("payment_date").isNotNull(), received)).alias("received")))
    ages = F.sequence(F.lit(0), month_count("cohort", F.lit(as_of).cast("date")))
    every = (by_age.groupBy(*cohort).agg(F.sum("n").alias("loans"), F.sum("amount").cast(MONEY_SUM).alias("lent"))
             .withColumn("age", F.explode(ages)))
    # Without a payment date a loan's age is that of the loans paid at once; it adds nothing there.
    paid = by_age.select(*cohort, "age", "closed", "received")
    so_far = Window.partitionBy(*cohort).orderBy("age")
    rows = every.join(paid, [*cohort, "age"], "left").select(
        *cohort, "age", "loans", "lent", F.sum(F.coalesce("closed", F.lit(0))).over(so_far).alias("closed_loans"),
        F.sum(F.coalesce("received", F.lit(0))).over(so_far).cast(MONEY_SUM).alias("received"))
    return rows.withColumn("received_share", F.when(F.col("lent") != 0, F.col("received").cast("double") / F.col("lent").cast("double")))
