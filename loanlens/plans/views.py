"""Report jobs: lists of loans, borrowers and ledger rows for the lender's
desk, each reading its tables from ``book_dir``.

Ordered results are sorted globally (a range-partitioned sort); the SQL
constants state the same rows for tests, which compare order separately.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens.operators import reports, statements
from loanlens.plans.analytics import AS_OF
from loanlens.sources.tables import read_table

SEARCH_TEXT = "ção"
PAGE, PAGE_LIMIT, PAGE_TYPE, PAGE_START, PAGE_END = 2, 20, "expense", "2024-01-01", "2025-06-30"


def _t(spark: SparkSession, book_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, book_dir, n) for n in names]


def overdue_loans(spark: SparkSession, book_dir: str, as_of: str = AS_OF) -> DataFrame:
    loans, borrowers = _t(spark, book_dir, "loans", "borrowers")
    return reports.overdue_loans(loans, borrowers, as_of)


OVERDUE_LOANS_SQL = """
SELECT l.loan_id, l.user_id, l.client_id, l.amount, l.interest_rate, l.start_date, l.due_date,
       b.name AS client_name, b.email AS client_email, b.phone AS client_phone,
       CAST(round(l.amount * (100 + l.interest_rate *
            (12 * (year(l.due_date) - year(l.start_date)) + month(l.due_date) - month(l.start_date)))
            * 0.01, 2) AS DECIMAL(15,2)) AS total_amount
FROM loans l JOIN borrowers b ON b.user_id = l.user_id AND b.client_id = l.client_id
WHERE l.status = 'active' AND l.due_date < DATE '2025-06-30'
"""


def collection_worklist(spark: SparkSession, book_dir: str, as_of: str = AS_OF) -> DataFrame:
    loans, borrowers = _t(spark, book_dir, "loans", "borrowers")
    return reports.collection_worklist(loans, borrowers, as_of)


COLLECTION_WORKLIST_SQL = """
SELECT l.loan_id, l.user_id, b.name AS client_name, b.document AS client_document, l.amount,
       CAST(CASE WHEN l.final_amount IS NULL OR l.final_amount = 0 THEN l.amount
                 ELSE l.final_amount END AS DECIMAL(15,2)) AS owed,
       l.interest_rate, l.start_date, l.due_date, 'Vencido' AS label
FROM loans l LEFT JOIN borrowers b ON b.user_id = l.user_id AND b.client_id = l.client_id
WHERE l.status = 'active' AND l.due_date <= DATE '2025-06-30'
"""


def payable_loans(spark: SparkSession, book_dir: str) -> DataFrame:
    loans, borrowers = _t(spark, book_dir, "loans", "borrowers")
    return reports.payable_loans(loans, borrowers)


def loans_with_client(spark: SparkSession, book_dir: str) -> DataFrame:
    loans, borrowers = _t(spark, book_dir, "loans", "borrowers")
    return reports.loans_with_client(loans, borrowers)


_LOAN_COLS = ", ".join(f"l.{c}" for c in reports.LOAN_COLUMNS)
_CLIENT_STRUCT = ("CASE WHEN b.client_id IS NULL THEN NULL ELSE {'client_id': b.client_id, "
                  "'name': b.name, 'email': b.email, 'phone': b.phone, 'document': b.document} END")
LOANS_WITH_CLIENT_SQL = f"""
SELECT {_LOAN_COLS}, {_CLIENT_STRUCT} AS client
FROM loans l LEFT JOIN borrowers b ON b.user_id = l.user_id AND b.client_id = l.client_id
"""


def ledger_with_parents(spark: SparkSession, book_dir: str) -> DataFrame:
    ledger, borrowers, loans = _t(spark, book_dir, "ledger", "borrowers", "loans")
    return reports.ledger_with_parents(ledger, borrowers, loans)


_LEDGER_COLS = ", ".join(f"x.{c}" for c in reports.LEDGER_COLUMNS)
LEDGER_WITH_PARENTS_SQL = f"""
SELECT {_LEDGER_COLS},
       CASE WHEN b.client_id IS NULL THEN NULL
            ELSE {{'client_id': b.client_id, 'name': b.name, 'email': b.email}} END AS client,
       CASE WHEN l.loan_id IS NULL THEN NULL
            ELSE {{'loan_id': l.loan_id, 'amount': l.amount, 'interest_rate': l.interest_rate}} END AS loan
FROM ledger x
LEFT JOIN borrowers b ON b.user_id = x.user_id AND b.client_id = x.client_id
LEFT JOIN loans l ON l.user_id = x.user_id AND l.loan_id = x.loan_id
"""


def loans_report(spark: SparkSession, book_dir: str) -> DataFrame:
    loans, borrowers = _t(spark, book_dir, "loans", "borrowers")
    return reports.loans_report(loans, borrowers)


LOANS_REPORT_SQL = """
SELECT l.loan_id, l.user_id, b.name AS client_name, b.document AS client_document, l.amount,
       l.interest_rate, l.final_amount, l.start_date, l.status, l.notes, l.created_at
FROM loans l JOIN borrowers b ON b.user_id = l.user_id AND b.client_id = l.client_id
"""


def borrowers_with_loans(spark: SparkSession, book_dir: str) -> DataFrame:
    borrowers, loans = _t(spark, book_dir, "borrowers", "loans")
    return reports.borrowers_with_loans(borrowers, loans)


BORROWERS_WITH_LOANS_SQL = """
SELECT b.client_id, b.name, b.document, b.phone, l.loan_id,
       CAST(coalesce(l.amount, 0) AS DECIMAL(15,2)) AS amount,
       CAST(coalesce(l.interest_rate, 0) AS DECIMAL(5,2)) AS interest_rate,
       CAST(coalesce(l.final_amount, 0) AS DECIMAL(15,2)) AS final_amount,
       l.status
FROM borrowers b LEFT JOIN loans l ON l.user_id = b.user_id AND l.client_id = b.client_id
"""


def loans_by_status(spark: SparkSession, book_dir: str, status: str = "overdue") -> DataFrame:
    loans, borrowers = _t(spark, book_dir, "loans", "borrowers")
    return reports.loans_by_status(loans, borrowers, status)


LOANS_BY_STATUS_SQL = """
SELECT l.loan_id, l.user_id, l.amount, l.interest_rate, l.start_date, l.due_date, l.status,
       CASE WHEN b.client_id IS NULL THEN NULL ELSE {'client_id': b.client_id, 'name': b.name,
            'email': b.email, 'phone': b.phone} END AS client
FROM loans l LEFT JOIN borrowers b ON b.user_id = l.user_id AND b.client_id = l.client_id
WHERE l.status = 'overdue'
"""


def lookup_loans(spark: SparkSession, book_dir: str) -> DataFrame:
    """Loans named by the (tenant, loan) keys of the payment batch."""
    loans, borrowers, payments = _t(spark, book_dir, "loans", "borrowers", "loan_payments")
    return reports.lookup_loans(loans, borrowers, payments)


LOOKUP_LOANS_SQL = f"""
SELECT {_LOAN_COLS}, {_CLIENT_STRUCT} AS client
FROM loans l LEFT JOIN borrowers b ON b.user_id = l.user_id AND b.client_id = l.client_id
WHERE EXISTS (SELECT 1 FROM loan_payments p WHERE p.user_id = l.user_id AND p.loan_id = l.loan_id)
"""


def filter_ledger(spark: SparkSession, book_dir: str, type_: str = "income",
                  category: str = "Pagamentos", start: str = "2025-01-01", end: str = "") -> DataFrame:
    (ledger,) = _t(spark, book_dir, "ledger")
    return reports.filter_ledger(ledger, type_, category, start, end)


FILTER_LEDGER_SQL = """
SELECT * FROM ledger
WHERE type = 'income' AND category = 'Pagamentos' AND txn_date >= DATE '2025-01-01'
"""


def search_borrowers(spark: SparkSession, book_dir: str, text: str = SEARCH_TEXT) -> DataFrame:
    (borrowers,) = _t(spark, book_dir, "borrowers")
    return reports.search_borrowers(borrowers, text)


def list_borrowers(spark: SparkSession, book_dir: str) -> DataFrame:
    (borrowers,) = _t(spark, book_dir, "borrowers")
    return reports.list_borrowers(borrowers)


LIST_BORROWERS_SQL = """
SELECT client_id, user_id, name, document, created_at, name || ' - ' || document AS label
FROM borrowers
"""


def recent_loans(spark: SparkSession, book_dir: str, k: int = 3) -> DataFrame:
    loans, borrowers = _t(spark, book_dir, "loans", "borrowers")
    return reports.recent_loans(loans, borrowers, k)


RECENT_LOANS_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY user_id
                                         ORDER BY created_at DESC NULLS FIRST, loan_id DESC) AS rk
           FROM loans)
SELECT r.user_id, CAST(r.rk AS INTEGER) AS rank, r.loan_id, b.name AS client_name, r.start_date,
       r.due_date, r.status, r.final_amount, r.interest_rate
FROM r LEFT JOIN borrowers b ON b.user_id = r.user_id AND b.client_id = r.client_id
WHERE r.rk <= 3
"""


def cash_history(spark: SparkSession, book_dir: str) -> DataFrame:
    (ledger,) = _t(spark, book_dir, "ledger")
    return reports.cash_history(ledger)


CASH_HISTORY_SQL = """
SELECT txn_id, user_id, txn_date, type, amount, description, responsible FROM ledger
"""


def ledger_page(spark: SparkSession, book_dir: str, page: int = PAGE, limit: int = PAGE_LIMIT,
                type_: str = PAGE_TYPE, start: str = PAGE_START, end: str = PAGE_END) -> DataFrame:
    ledger, borrowers, loans = _t(spark, book_dir, "ledger", "borrowers", "loans")
    return reports.ledger_page(ledger, borrowers, loans, page=page, limit=limit, type_=type_,
                               start=start, end=end)


LEDGER_PAGE_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY txn_date DESC, txn_id DESC) AS pos
           FROM ledger
           WHERE type = 'expense' AND txn_date BETWEEN DATE '2024-01-01' AND DATE '2025-06-30')
SELECT r.user_id, CAST(r.pos AS BIGINT) AS position, r.txn_id, r.txn_date, r.type, r.amount,
       r.description, r.category,
       CASE WHEN b.client_id IS NULL THEN NULL
            ELSE {'client_id': b.client_id, 'name': b.name, 'email': b.email} END AS client,
       CASE WHEN l.loan_id IS NULL THEN NULL
            ELSE {'loan_id': l.loan_id, 'amount': l.amount, 'interest_rate': l.interest_rate} END AS loan
FROM r
LEFT JOIN borrowers b ON b.user_id = r.user_id AND b.client_id = r.client_id
LEFT JOIN loans l ON l.user_id = r.user_id AND l.loan_id = r.loan_id
WHERE r.pos BETWEEN 21 AND 40
"""


def ledger_page_info(spark: SparkSession, book_dir: str, page: int = PAGE, limit: int = PAGE_LIMIT,
                     type_: str = PAGE_TYPE, start: str = PAGE_START, end: str = PAGE_END) -> DataFrame:
    (ledger,) = _t(spark, book_dir, "ledger")
    return reports.ledger_page_info(ledger, page=page, limit=limit, type_=type_, start=start, end=end)


LEDGER_PAGE_INFO_SQL = """
SELECT user_id, CAST(2 AS INTEGER) AS page, CAST(20 AS INTEGER) AS "limit",
       CAST(count(CASE WHEN type = 'expense' AND txn_date BETWEEN DATE '2024-01-01'
                       AND DATE '2025-06-30' THEN 1 END) AS BIGINT) AS total,
       CAST(ceil(count(CASE WHEN type = 'expense' AND txn_date BETWEEN DATE '2024-01-01'
                            AND DATE '2025-06-30' THEN 1 END) / 20.0) AS BIGINT) AS pages
FROM ledger GROUP BY user_id
"""


def loan_register(spark: SparkSession, book_dir: str) -> DataFrame:
    loans, borrowers = _t(spark, book_dir, "loans", "borrowers")
    return reports.loan_register(loans, borrowers)


def cash_statement(spark: SparkSession, book_dir: str) -> DataFrame:
    (ledger,) = _t(spark, book_dir, "ledger")
    return reports.cash_statement(ledger)


_MONEY_TEXT = "('R$' || chr(160) || translate(format('{{:,.2f}}', {0}), ',.', '.,'))"
_OWED_L = ("(CASE WHEN l.final_amount IS NULL OR l.final_amount = 0 THEN l.amount "
           "ELSE l.final_amount END)")

PAYABLE_LOANS_SQL = f"""
SELECT l.loan_id, l.user_id, b.name AS client_name, CAST({_OWED_L} AS DECIMAL(15,2)) AS owed,
       coalesce(b.name, 'Cliente não encontrado') || ' - ' || {_MONEY_TEXT.format(_OWED_L)}
         || ' restante' AS label
FROM loans l LEFT JOIN borrowers b ON b.user_id = l.user_id AND b.client_id = l.client_id
WHERE l.status = 'active'
"""

SEARCH_BORROWERS_SQL = """
SELECT client_id, user_id, name, document, email FROM borrowers
WHERE contains(lower(name), lower('ção')) OR contains(lower(document), lower('ção'))
   OR contains(lower(email), lower('ção'))
"""

LOAN_REGISTER_SQL = f"""
SELECT l.loan_id, coalesce(b.name, 'Cliente não encontrado') AS client_name,
       {_MONEY_TEXT.format('l.amount')} AS amount_text,
       {_MONEY_TEXT.format('l.final_amount')} AS final_text,
       rtrim(rtrim(CAST(l.interest_rate AS VARCHAR), '0'), '.') || '%' AS rate_text,
       strftime(l.start_date, '%d/%m/%Y') AS start_text,
       strftime(l.due_date, '%d/%m/%Y') AS due_text,
       CASE l.status WHEN 'active' THEN 'Ativo' WHEN 'paid' THEN 'Quitado'
                     WHEN 'cancelled' THEN 'Cancelado' WHEN 'overdue' THEN 'Vencido'
                     ELSE l.status END AS status_text
FROM loans l LEFT JOIN borrowers b ON b.user_id = l.user_id AND b.client_id = l.client_id
"""

CASH_STATEMENT_SQL = f"""
SELECT txn_id, strftime(txn_date, '%d/%m/%Y') AS date_text,
       CASE WHEN type = 'income' THEN 'Entrada' ELSE 'Saída' END AS type_text,
       CASE WHEN type = 'income' THEN '+' ELSE '-' END || {_MONEY_TEXT.format('amount')} AS amount_text,
       description, responsible
FROM ledger
"""


def lookup_borrowers(spark: SparkSession, book_dir: str) -> DataFrame:
    """The full record of every borrower who asks for a loan."""
    borrowers, requests = _t(spark, book_dir, "borrowers", "loan_requests")
    return reports.lookup_borrowers(borrowers, requests).select(
        "client_id", "user_id", "name", "document", "email", "phone", "address", "notes", "status",
        "documents", "created_at", "updated_at")


LOOKUP_BORROWERS_SQL = """
SELECT client_id, user_id, name, document, email, phone, address, notes, status, documents, created_at, updated_at
FROM borrowers b
WHERE EXISTS (SELECT 1 FROM loan_requests r WHERE r.user_id = b.user_id AND r.client_id = b.client_id)
"""


def expected_receipts(spark: SparkSession, book_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Money each lender can expect from active loans, by month of their due date."""
    (loans,) = _t(spark, book_dir, "loans")
    return statements.expected_receipts(loans, as_of)


EXPECTED_RECEIPTS_SQL = """
WITH e AS (
  SELECT user_id, CAST(date_trunc('month', due_date) AS DATE) AS month,
         CASE WHEN final_amount IS NULL
              THEN round(amount * (100 + interest_rate * (12 * (year(due_date) - year(start_date))
                         + month(due_date) - month(start_date))) * 0.01, 2)
              WHEN final_amount = 0 THEN amount ELSE final_amount END AS brings
  FROM loans WHERE status = 'active' AND due_date > DATE '2025-06-30'),
m AS (SELECT user_id, month, count(*) AS loans, CAST(sum(brings) AS DECIMAL(25,2)) AS expected
      FROM e GROUP BY ALL)
SELECT a.user_id, a.month, a.loans, a.expected,
       (SELECT CAST(sum(b.expected) AS DECIMAL(25,2)) FROM m b
        WHERE b.user_id = a.user_id AND b.month <= a.month) AS expected_to_date
FROM m a
"""


def screen_loan_requests(spark: SparkSession, book_dir: str, as_of: str = "2026-01-31") -> DataFrame:
    """What the borrower of each loan request already owes and how earlier loans were repaid."""
    requests, borrowers, loans = _t(spark, book_dir, "loan_requests", "borrowers", "loans")
    return statements.screen_loan_requests(requests, borrowers, loans, as_of)


SCREEN_LOAN_REQUESTS_SQL = """
SELECT r.seq, r.user_id, r.client_id, b.name AS client_name,
       count(l.loan_id) FILTER (l.status = 'active') AS active_loans,
       CAST(coalesce(sum(CASE WHEN l.final_amount IS NULL OR l.final_amount = 0 THEN l.amount
                              ELSE l.final_amount END) FILTER (l.status = 'active'), 0) AS DECIMAL(25,2)) AS total_owed,
       count(l.loan_id) FILTER (l.status = 'active' AND l.due_date < DATE '2026-01-31') AS overdue_loans,
       count(l.loan_id) FILTER (l.status = 'paid') AS paid_loans,
       count(l.loan_id) FILTER (l.status = 'paid' AND l.payment_date > l.due_date) AS paid_late
FROM (SELECT DISTINCT seq, user_id, client_id FROM loan_requests) r
LEFT JOIN borrowers b ON b.user_id = r.user_id AND b.client_id = r.client_id
LEFT JOIN loans l ON l.user_id = b.user_id AND l.client_id = b.client_id
GROUP BY r.seq, r.user_id, r.client_id, b.name
"""


def borrower_statement(spark: SparkSession, book_dir: str) -> DataFrame:
    """Every borrower's loans and movements in date order with a running balance."""
    borrowers, loans, ledger = _t(spark, book_dir, "borrowers", "loans", "ledger")
    return statements.borrower_statement(borrowers, loans, ledger)


BORROWER_STATEMENT_SQL = """
WITH lent AS (SELECT l.*, b.name FROM loans l JOIN borrowers b USING (user_id, client_id)),
moved AS (
  SELECT x.txn_id, x.user_id, b.client_id, b.name, x.txn_date, x.description, x.type, x.amount, x.loan_id,
         EXISTS (SELECT 1 FROM lent l WHERE l.user_id = x.user_id AND l.loan_id = x.loan_id
                 AND l.client_id = b.client_id) AS own
  FROM ledger x JOIN borrowers b ON b.user_id = x.user_id
   AND b.client_id = coalesce(x.client_id, (SELECT l.client_id FROM lent l
                                            WHERE l.user_id = x.user_id AND l.loan_id = x.loan_id))),
e AS (
  SELECT client_id, user_id, name, 'loan' AS kind, loan_id AS entry_id, start_date AS entry_date,
         NULL AS description, amount, amount AS effect FROM lent
  UNION ALL
  SELECT client_id, user_id, name, 'movement', txn_id, txn_date, description, amount,
         CASE WHEN type = 'expense' THEN -amount WHEN own THEN 0 ELSE amount END FROM moved
  UNION ALL
  SELECT client_id, user_id, name, 'payment', loan_id, payment_date, NULL, paid, -paid
  FROM (SELECT *, coalesce(payment_amount, CASE WHEN final_amount IS NULL OR final_amount = 0 THEN amount
                                                ELSE final_amount END) AS paid FROM lent) l
  WHERE payment_date IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM moved m WHERE m.own AND m.type = 'expense' AND m.user_id = l.user_id AND m.loan_id = l.loan_id))
SELECT client_id, user_id, name AS client_name, kind, entry_id, entry_date, description,
       CAST(amount AS DECIMAL(15,2)) AS amount,
       CAST(sum(effect) OVER (PARTITION BY user_id, client_id
            ORDER BY entry_date, CASE kind WHEN 'loan' THEN 1 WHEN 'movement' THEN 2 ELSE 3 END, entry_id
            ROWS UNBOUNDED PRECEDING) AS DECIMAL(25,2)) AS balance
FROM e
"""
