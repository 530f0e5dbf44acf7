"""Read-only jobs over a stored book: each reads the tables it needs from
``book_dir`` with declared schemas and returns the result DataFrame.

The ``*_SQL`` constants state the same results in plain SQL over tables
registered under their own names; the test suite runs them in DuckDB and
compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens.operators import metrics, pricing
from loanlens.sources.tables import read_table

AS_OF = "2025-06-30"
PERIOD_START = "2025-01-01"
PERIOD_END = "2025-06-30"


def _t(spark: SparkSession, book_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, book_dir, n) for n in names]


# --- pricing ---------------------------------------------------------------

def price_flat(spark: SparkSession, book_dir: str) -> DataFrame:
    (loans,) = _t(spark, book_dir, "loans")
    return pricing.price_flat(loans)


PRICE_FLAT_SQL = """
SELECT loan_id,
       CAST(round(amount * (100 + interest_rate) * 0.01, 2) AS DECIMAL(15,2)) AS priced_amount,
       CAST(round(amount * (100 + interest_rate) * 0.01, 2) - amount AS DECIMAL(15,2)) AS interest
FROM loans
"""


def price_monthly(spark: SparkSession, book_dir: str) -> DataFrame:
    (loans,) = _t(spark, book_dir, "loans")
    return pricing.price_monthly(loans)


PRICE_MONTHLY_SQL = """
SELECT loan_id, CAST(m AS INTEGER) AS months,
       CAST(round(amount * (100 + interest_rate * m) * 0.01, 2) AS DECIMAL(15,2)) AS total_amount
FROM (SELECT *, 12 * (year(due_date) - year(start_date)) + month(due_date) - month(start_date) AS m
      FROM loans)
"""


def payoff_quotes(spark: SparkSession, book_dir: str, as_of: str = AS_OF) -> DataFrame:
    (loans,) = _t(spark, book_dir, "loans")
    return pricing.payoff_quotes(loans, as_of)


PAYOFF_QUOTES_SQL = """
SELECT loan_id, user_id, CAST(m AS INTEGER) AS months,
       CAST(round(amount * (100 + interest_rate * m) * 0.01, 2) AS DECIMAL(15,2)) AS payoff
FROM (SELECT *, 12 * (2025 - year(start_date)) + 6 - month(start_date) AS m FROM loans)
WHERE status = 'active'
"""


def preview_payments(spark: SparkSession, book_dir: str) -> DataFrame:
    payments, loans = _t(spark, book_dir, "loan_payments", "loans")
    return pricing.preview_payments(payments, loans)


PREVIEW_PAYMENTS_SQL = """
WITH p AS (SELECT DISTINCT seq, user_id, loan_id, payment_amount FROM loan_payments)
SELECT p.seq, p.loan_id,
       CAST(CASE WHEN l.loan_id IS NULL THEN 0
                 ELSE greatest(0, CASE WHEN l.final_amount IS NULL OR l.final_amount = 0
                                       THEN l.amount ELSE l.final_amount END
                                  - coalesce(p.payment_amount, 0)) END AS DECIMAL(16,2)) AS remaining
FROM p LEFT JOIN loans l ON l.user_id = p.user_id AND l.loan_id = p.loan_id
"""


def loan_statements(spark: SparkSession, book_dir: str) -> DataFrame:
    loans, borrowers = _t(spark, book_dir, "loans", "borrowers")
    return pricing.loan_statements(loans, borrowers)


LOAN_STATEMENTS_SQL = """
SELECT l.loan_id, b.name AS client_name, l.amount,
       CAST(CASE WHEN l.final_amount IS NULL OR l.final_amount = 0 THEN l.amount
                 ELSE l.final_amount END AS DECIMAL(15,2)) AS owed,
       CAST(l.amount - CASE WHEN l.final_amount IS NULL OR l.final_amount = 0 THEN l.amount
                            ELSE l.final_amount END AS DECIMAL(16,2)) AS principal_reduction,
       l.interest_rate, l.due_date
FROM loans l LEFT JOIN borrowers b ON b.user_id = l.user_id AND b.client_id = l.client_id
"""


def backfill_due_dates(spark: SparkSession, book_dir: str) -> DataFrame:
    """Loans whose due date the repair changes (missing, or on or before the start)."""
    (loans,) = _t(spark, book_dir, "loans")
    return pricing.due_date_repairs(loans, repair=True)


BACKFILL_DUE_DATES_SQL = """
SELECT loan_id, due_date AS old_due_date, CAST(start_date + INTERVAL 30 DAY AS DATE) AS due_date
FROM loans WHERE due_date IS NULL OR due_date <= start_date
"""

# --- metrics ---------------------------------------------------------------

_OWED = "(CASE WHEN final_amount IS NULL OR final_amount = 0 THEN amount ELSE final_amount END)"
_SIGNED = "(CASE WHEN type = 'income' THEN amount ELSE -amount END)"


def cash_balance(spark: SparkSession, book_dir: str) -> DataFrame:
    (ledger,) = _t(spark, book_dir, "ledger")
    return metrics.cash_balance(ledger)


CASH_BALANCE_SQL = f"""
SELECT user_id, CAST(sum({_SIGNED}) AS DECIMAL(25,2)) AS cash_balance FROM ledger GROUP BY user_id
"""


def total_receivable(spark: SparkSession, book_dir: str) -> DataFrame:
    (loans,) = _t(spark, book_dir, "loans")
    return metrics.total_receivable(loans)


TOTAL_RECEIVABLE_SQL = f"""
SELECT user_id,
       CAST(coalesce(sum(CASE WHEN status = 'active' THEN {_OWED} END), 0) AS DECIMAL(25,2))
         AS total_receivable
FROM loans GROUP BY user_id
"""


def table_counts(spark: SparkSession, book_dir: str) -> DataFrame:
    borrowers, loans, ledger = _t(spark, book_dir, "borrowers", "loans", "ledger")
    return metrics.table_counts(borrowers, loans, ledger)


TABLE_COUNTS_SQL = """
WITH u AS (SELECT user_id FROM borrowers UNION SELECT user_id FROM loans
           UNION SELECT user_id FROM ledger)
SELECT u.user_id,
       CAST(coalesce((SELECT count(*) FROM borrowers b WHERE b.user_id = u.user_id), 0) AS BIGINT)
         AS total_clients,
       CAST(coalesce((SELECT count(*) FROM loans l WHERE l.user_id = u.user_id), 0) AS BIGINT)
         AS total_loans,
       CAST(coalesce((SELECT count(*) FROM ledger x WHERE x.user_id = u.user_id), 0) AS BIGINT)
         AS total_movements
FROM u
"""


def interest_received(spark: SparkSession, book_dir: str) -> DataFrame:
    (loans,) = _t(spark, book_dir, "loans")
    return metrics.interest_received(loans)


INTEREST_RECEIVED_SQL = f"""
SELECT user_id,
       CAST(coalesce(sum(CASE WHEN status = 'paid' THEN {_OWED} - amount END), 0) AS DECIMAL(25,2))
         AS interest_received
FROM loans GROUP BY user_id
"""


def average_active_rate(spark: SparkSession, book_dir: str) -> DataFrame:
    (loans,) = _t(spark, book_dir, "loans")
    return metrics.average_active_rate(loans)


AVERAGE_ACTIVE_RATE_SQL = """
SELECT user_id,
       CAST(CASE WHEN rn = 0 THEN 0 ELSE ((2 * rs + rn) // (2 * rn)) * 0.01 END AS DECIMAL(5,2))
         AS average_active_rate
FROM (SELECT user_id,
             CAST(coalesce(sum(CASE WHEN status = 'active' THEN interest_rate END), 0) * 100 AS BIGINT) AS rs,
             count(CASE WHEN status = 'active' THEN 1 END) AS rn
      FROM loans GROUP BY user_id)
"""


def loan_statistics(spark: SparkSession, book_dir: str) -> DataFrame:
    (loans,) = _t(spark, book_dir, "loans")
    return metrics.loan_statistics(loans)


LOAN_STATISTICS_SQL = """
SELECT user_id, CAST(count(*) AS BIGINT) AS total_loans,
       CAST(avg(interest_rate) AS DOUBLE) AS average_interest_rate,
       CAST(sum(CASE WHEN final_amount IS NOT NULL THEN final_amount - amount END) AS DECIMAL(25,2))
         AS total_interest
FROM loans GROUP BY user_id
"""


def dashboard(spark: SparkSession, book_dir: str) -> DataFrame:
    borrowers, loans, ledger = _t(spark, book_dir, "borrowers", "loans", "ledger")
    return metrics.dashboard(borrowers, loans, ledger)


DASHBOARD_SQL = f"""
WITH u AS (SELECT user_id FROM borrowers UNION SELECT user_id FROM loans
           UNION SELECT user_id FROM ledger),
c AS (SELECT user_id, sum({_SIGNED}) AS cash FROM ledger GROUP BY user_id),
l AS (SELECT user_id,
             sum(CASE WHEN status = 'active' THEN {_OWED} END) AS recv,
             count(*) AS n,
             sum(CASE WHEN status = 'paid' THEN {_OWED} - amount END) AS intr,
             sum(CASE WHEN status = 'active' THEN interest_rate END) AS rs,
             count(CASE WHEN status = 'active' THEN 1 END) AS rn
      FROM loans GROUP BY user_id),
b AS (SELECT user_id, count(*) AS n FROM borrowers GROUP BY user_id)
SELECT u.user_id,
       CAST(coalesce(c.cash, 0) AS DECIMAL(25,2)) AS cash_balance,
       CAST(coalesce(l.recv, 0) AS DECIMAL(25,2)) AS total_receivable,
       CAST(coalesce(b.n, 0) AS BIGINT) AS total_clients,
       CAST(coalesce(l.n, 0) AS BIGINT) AS total_loans,
       CAST(coalesce(l.intr, 0) AS DECIMAL(25,2)) AS interest_received,
       CAST(CASE WHEN coalesce(l.rn, 0) = 0 THEN 0
                 ELSE ((2 * CAST(l.rs * 100 AS BIGINT) + l.rn) // (2 * l.rn)) * 0.01 END AS DECIMAL(5,2))
         AS average_active_rate
FROM u LEFT JOIN c ON c.user_id = u.user_id LEFT JOIN l ON l.user_id = u.user_id
LEFT JOIN b ON b.user_id = u.user_id
"""


def dashboard_summary(spark: SparkSession, book_dir: str) -> DataFrame:
    borrowers, loans, ledger = _t(spark, book_dir, "borrowers", "loans", "ledger")
    return metrics.dashboard_summary(borrowers, loans, ledger)


DASHBOARD_SUMMARY_SQL = f"""
WITH u AS (SELECT user_id FROM borrowers UNION SELECT user_id FROM ledger),
c AS (SELECT user_id, sum({_SIGNED}) AS cash FROM ledger GROUP BY user_id),
p AS (SELECT b.user_id, b.client_id, l.loan_id, l.status, l.final_amount, l.amount, l.interest_rate
      FROM borrowers b LEFT JOIN loans l ON l.user_id = b.user_id AND l.client_id = b.client_id),
a AS (SELECT user_id,
             sum(CASE WHEN status = 'active' THEN final_amount END) AS recv,
             count(DISTINCT client_id) AS nc,
             count(loan_id) AS nl,
             sum(CASE WHEN final_amount IS NOT NULL THEN final_amount - amount END) AS intr,
             avg(interest_rate) AS rate
      FROM p GROUP BY user_id)
SELECT u.user_id,
       CAST(coalesce(c.cash, 0) AS DECIMAL(25,2)) AS cash_balance,
       CAST(coalesce(a.recv, 0) AS DECIMAL(25,2)) AS total_receivable,
       CAST(coalesce(a.nc, 0) AS BIGINT) AS total_clients,
       CAST(coalesce(a.nl, 0) AS BIGINT) AS total_loans,
       CAST(coalesce(a.intr, 0) AS DECIMAL(25,2)) AS total_interest,
       CAST(coalesce(a.rate, 0) AS DOUBLE) AS average_interest_rate
FROM u LEFT JOIN c ON c.user_id = u.user_id LEFT JOIN a ON a.user_id = u.user_id
"""


def financial_summary(spark: SparkSession, book_dir: str) -> DataFrame:
    (ledger,) = _t(spark, book_dir, "ledger")
    return metrics.financial_summary(ledger)


FINANCIAL_SUMMARY_SQL = f"""
SELECT user_id, CAST(date_trunc('month', txn_date) AS DATE) AS month,
       CAST(coalesce(sum(CASE WHEN type = 'income' THEN amount END), 0) AS DECIMAL(25,2)) AS total_income,
       CAST(coalesce(sum(CASE WHEN type = 'expense' THEN amount END), 0) AS DECIMAL(25,2)) AS total_expenses,
       CAST(sum({_SIGNED}) AS DECIMAL(25,2)) AS net_amount,
       CAST(count(*) AS BIGINT) AS transaction_count
FROM ledger GROUP BY 1, 2
"""


def monthly_closing_balance(spark: SparkSession, book_dir: str) -> DataFrame:
    (ledger,) = _t(spark, book_dir, "ledger")
    return metrics.monthly_closing_balance(ledger)


MONTHLY_CLOSING_BALANCE_SQL = f"""
WITH m AS (SELECT user_id, CAST(date_trunc('month', txn_date) AS DATE) AS month,
                  sum({_SIGNED}) AS net FROM ledger GROUP BY 1, 2)
SELECT user_id, month, CAST(net AS DECIMAL(25,2)) AS net_amount,
       CAST(sum(net) OVER (PARTITION BY user_id ORDER BY month
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(25,2))
         AS closing_balance
FROM m
"""


def ledger_overview(spark: SparkSession, book_dir: str, start: str = PERIOD_START,
                    end: str = PERIOD_END) -> DataFrame:
    (ledger,) = _t(spark, book_dir, "ledger")
    return metrics.ledger_overview(ledger, start, end)


_IN_PERIOD = "txn_date BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'"
LEDGER_OVERVIEW_SQL = f"""
SELECT user_id,
       CAST(coalesce(sum(CASE WHEN {_IN_PERIOD} AND type = 'income' THEN amount END), 0)
            AS DECIMAL(25,2)) AS total_income,
       CAST(coalesce(sum(CASE WHEN {_IN_PERIOD} AND type = 'expense' THEN amount END), 0)
            AS DECIMAL(25,2)) AS total_expenses,
       CAST(coalesce(sum(CASE WHEN {_IN_PERIOD} THEN {_SIGNED} END), 0) AS DECIMAL(25,2)) AS net_amount,
       CAST(count(CASE WHEN {_IN_PERIOD} THEN 1 END) AS BIGINT) AS transaction_count
FROM ledger GROUP BY user_id
"""


def category_summary(spark: SparkSession, book_dir: str, start: str = PERIOD_START,
                     end: str = PERIOD_END) -> DataFrame:
    (ledger,) = _t(spark, book_dir, "ledger")
    return metrics.category_summary(ledger, start, end)


CATEGORY_SUMMARY_SQL = f"""
SELECT user_id,
       CASE WHEN category IS NULL OR category = '' THEN 'Outros' ELSE category END AS category,
       CAST(coalesce(sum(CASE WHEN type = 'income' THEN amount END), 0) AS DECIMAL(25,2)) AS income,
       CAST(coalesce(sum(CASE WHEN type = 'expense' THEN amount END), 0) AS DECIMAL(25,2)) AS expense
FROM ledger WHERE {_IN_PERIOD} GROUP BY 1, 2
"""


def borrower_exposure(spark: SparkSession, book_dir: str, as_of: str = AS_OF) -> DataFrame:
    borrowers, loans = _t(spark, book_dir, "borrowers", "loans")
    return metrics.borrower_exposure(borrowers, loans, as_of)


BORROWER_EXPOSURE_SQL = f"""
SELECT l.client_id, l.user_id, CAST(count(*) AS BIGINT) AS total_loans,
       CAST(count(CASE WHEN l.status = 'active' THEN 1 END) AS BIGINT) AS active_loans,
       CAST(coalesce(sum(CASE WHEN l.status = 'active' THEN
            (CASE WHEN l.final_amount IS NULL OR l.final_amount = 0 THEN l.amount ELSE l.final_amount END)
            END), 0) AS DECIMAL(25,2)) AS total_owed,
       CAST(count(CASE WHEN l.status = 'active' AND l.due_date < DATE '2025-06-30' THEN 1 END) AS BIGINT)
         AS overdue_loans,
       max(l.start_date) AS last_start_date
FROM loans l JOIN borrowers b ON b.user_id = l.user_id AND b.client_id = l.client_id
GROUP BY l.client_id, l.user_id
"""


def overdue_exposure_by_tenant(spark: SparkSession, book_dir: str, as_of: str = AS_OF) -> DataFrame:
    loans, borrowers = _t(spark, book_dir, "loans", "borrowers")
    return metrics.overdue_exposure_by_tenant(loans, borrowers, as_of)


OVERDUE_EXPOSURE_BY_TENANT_SQL = """
WITH o AS (
  SELECT l.*, 12 * (year(l.due_date) - year(l.start_date)) + month(l.due_date) - month(l.start_date) AS md,
         12 * (2025 - year(l.start_date)) + 6 - month(l.start_date) AS ma
  FROM loans l JOIN borrowers b ON b.user_id = l.user_id AND b.client_id = l.client_id
  WHERE l.status = 'active' AND l.due_date IS NOT NULL AND l.due_date < DATE '2025-06-30')
SELECT user_id, CAST(count(*) AS BIGINT) AS overdue_loans,
       CAST(count(DISTINCT client_id) AS BIGINT) AS overdue_borrowers,
       CAST(sum(round(amount * (100 + interest_rate * md) * 0.01, 2)) AS DECIMAL(25,2)) AS total_due,
       CAST(sum(round(amount * (100 + interest_rate * ma) * 0.01, 2)) AS DECIMAL(25,2)) AS total_payoff,
       min(due_date) AS oldest_due_date
FROM o GROUP BY user_id
"""


def loan_ledger_reconciliation(spark: SparkSession, book_dir: str) -> DataFrame:
    loans, ledger = _t(spark, book_dir, "loans", "ledger")
    return metrics.loan_ledger_reconciliation(loans, ledger)


LOAN_LEDGER_RECONCILIATION_SQL = """
WITH p AS (SELECT user_id, loan_id, count(*) AS n,
                  sum(CASE WHEN category = 'Empréstimos' THEN amount END) AS d,
                  sum(CASE WHEN category = 'Pagamentos' THEN amount END) AS r
           FROM ledger WHERE loan_id IS NOT NULL GROUP BY 1, 2)
SELECT l.loan_id, l.user_id, CAST(coalesce(p.n, 0) AS BIGINT) AS linked_rows,
       CAST(coalesce(p.d, 0) AS DECIMAL(25,2)) AS disbursed,
       CAST(coalesce(p.r, 0) AS DECIMAL(25,2)) AS repaid,
       CAST(l.amount - coalesce(p.d, 0) AS DECIMAL(26,2)) AS principal_gap,
       CAST(coalesce(l.payment_amount, 0) - coalesce(p.r, 0) AS DECIMAL(26,2)) AS payment_gap
FROM loans l LEFT JOIN p ON p.user_id = l.user_id AND p.loan_id = l.loan_id
"""


def loan_aging(spark: SparkSession, book_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Active loans and what they owe per tenant, by days past due on ``as_of``."""
    (loans,) = _t(spark, book_dir, "loans")
    return metrics.loan_aging(loans, as_of)


LOAN_AGING_SQL = f"""
SELECT user_id,
       CASE WHEN due_date IS NULL THEN 'no_due_date'
            WHEN DATE '2025-06-30' - due_date <= 0 THEN 'current'
            WHEN DATE '2025-06-30' - due_date <= 30 THEN '1-30'
            WHEN DATE '2025-06-30' - due_date <= 60 THEN '31-60'
            WHEN DATE '2025-06-30' - due_date <= 90 THEN '61-90'
            ELSE '90+' END AS bucket,
       CAST(count(*) AS BIGINT) AS loans, CAST(sum({_OWED}) AS DECIMAL(25,2)) AS owed
FROM loans WHERE status = 'active' GROUP BY 1, 2
"""


def loan_vintages(spark: SparkSession, book_dir: str, as_of: str = "2025-12-31") -> DataFrame:
    """How the loans made in each month have been repaid since, month by month."""
    (loans,) = _t(spark, book_dir, "loans")
    return metrics.loan_vintages(loans, as_of)


LOAN_VINTAGES_SQL = f"""
WITH l AS (SELECT *, CAST(date_trunc('month', start_date) AS DATE) AS cohort, {_OWED} AS owed
           FROM loans WHERE start_date <= DATE '2025-12-31'),
c AS (SELECT user_id, cohort, count(*) AS loans, CAST(sum(amount) AS DECIMAL(25,2)) AS lent FROM l GROUP BY user_id, cohort),
a AS (SELECT c.*, CAST(unnest(range(0, datediff('month', cohort, DATE '2025-12-31') + 1)) AS INTEGER) AS age FROM c),
r AS (SELECT a.user_id, a.cohort, a.age, a.loans, a.lent,
             count(*) FILTER (l.status = 'paid') AS closed_loans,
             CAST(coalesce(sum(CASE WHEN l.loan_id IS NULL THEN 0 ELSE coalesce(l.payment_amount, l.owed) END), 0) AS DECIMAL(25,2)) AS received
      FROM a LEFT JOIN l ON l.user_id = a.user_id AND l.cohort = a.cohort
       AND l.payment_date < a.cohort + to_months(a.age + 1)
      GROUP BY ALL)
SELECT *, CASE WHEN lent <> 0 THEN CAST(received AS DOUBLE) / CAST(lent AS DOUBLE) END AS received_share FROM r
"""
