"""Whole-book jobs: canonical snapshots, tenant extracts, the page-load
dashboard refresh, the JSON export, SQL registration and the nightly
data-quality run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.operators import metrics, quality, reports
from loanlens.operators.common import with_parent_struct
from loanlens.plans import analytics, checks
from loanlens.plans.analytics import AS_OF
from loanlens.plans.snapshots import Run, counts_by_table
from loanlens.sources.schemas import BOOK_TABLES
from loanlens.sources.tables import for_tenant, read_book, read_table


def snapshot_book(spark: SparkSession, book_dir: str) -> DataFrame:
    """Read borrowers, loans, ledger and tenants with their declared schemas
    (older loan files get the missing columns as NULL) and write them as one
    canonical snapshot; returns each table's row count."""
    run = Run(spark, "snapshot_book", book_dir)
    for name in BOOK_TABLES:
        run.write_table(name, read_table(spark, book_dir, name))
    run.commit(keep=("posted",))
    return counts_by_table(run, BOOK_TABLES)


def busiest_tenant(ledger: DataFrame) -> DataFrame:
    """The tenant owning the most ledger rows (ties: smallest user_id), as one row."""
    counts = ledger.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.col("n").desc(), F.col("user_id").asc()).limit(1).select("user_id")


def tenant_book_extract(spark: SparkSession, book_dir: str, user_id: str | None = None) -> DataFrame:
    """One tenant's borrowers, loans and ledger written as their own snapshot.

    Without ``user_id`` the tenant owning the most ledger rows is extracted.  The id is
    looked up first, so that the scans of all three tables leave out other tenants' rows.
    """
    book = read_book(spark, book_dir)
    chosen = user_id or next((row.user_id for row in busiest_tenant(book.ledger).collect()), None)
    run = Run(spark, "tenant_book_extract", book_dir)
    for name, df in for_tenant(book, chosen).tables().items():
        run.write_table(name, df)
    run.commit(keep=("posted",))
    return counts_by_table(run, ("borrowers", "loans", "ledger"))


def refresh_dashboards(spark: SparkSession, book_dir: str, as_of: str = AS_OF, k: int = 3) -> DataFrame:
    """Page-load job for every tenant: reads the book once, writes the dashboard,
    each tenant's ``k`` newest loans and the collection worklist, and returns
    the dashboard (with the worklist size)."""
    book = read_book(spark, book_dir)
    borrowers, loans, ledger = book.borrowers.cache(), book.loans.cache(), book.ledger
    run = Run(spark, "refresh_dashboards", book_dir)
    board = run.materialize(metrics.dashboard(borrowers, loans, ledger, as_of=as_of), "dashboard")
    run.write_side("recent_loans", reports.recent_loans(loans, borrowers, k))
    run.write_side("collection_worklist", reports.collection_worklist(loans, borrowers, as_of))
    borrowers.unpersist()
    loans.unpersist()
    return board


def export_loans_json(spark: SparkSession, book_dir: str) -> DataFrame:
    """Every loan with its borrower nested, written as JSON lines with explicit nulls."""
    loans, borrowers = read_table(spark, book_dir, "loans"), read_table(spark, book_dir, "borrowers")
    rows = with_parent_struct(loans, borrowers, "client_id", "client", reports.CLIENT_CONTACT)
    rows = rows.select(*reports.LOAN_COLUMNS, "client")
    run = Run(spark, "export_loans_json", book_dir)
    out = run.path("loans_json")
    json = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "dateFormat": "yyyy-MM-dd",
            "timeZone": "UTC"}
    rows.write.mode("errorifexists").option("ignoreNullFields", "false").options(**json).json(out)
    return spark.read.schema(rows.schema).options(**json).json(out)


def validate_book(spark: SparkSession, book_dir: str) -> DataFrame:
    """Every failing borrower, loan and ledger row with its reason, written to a
    quarantine table; the stored tables are left as they are."""
    book = read_book(spark, book_dir)
    run = Run(spark, "validate_book", book_dir)
    return run.materialize(quality.validate_book(book.borrowers, book.loans, book.ledger), "quarantine")


# SQL for the per-month loan total, registered as a temporary SQL function.
LOAN_TOTAL_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION calculate_loan_total(
    amount DECIMAL(15,2), rate DECIMAL(5,2), start_date DATE, end_date DATE)
RETURNS DECIMAL(15,2)
RETURN CAST(round(amount * (100 + rate * (12 * (year(end_date) - year(start_date))
                                          + month(end_date) - month(start_date))) * 0.01, 2)
            AS DECIMAL(15,2))
"""


def register_sql(spark: SparkSession, book_dir: str, as_of: str = AS_OF) -> list[str]:
    """Register the tables, the report views and ``calculate_loan_total`` for SQL
    users of this session; returns the view names."""
    book = read_book(spark, book_dir)
    views = {
        "borrowers": book.borrowers, "loans": book.loans, "ledger": book.ledger,
        "loans_report": reports.loans_report(book.loans, book.borrowers),
        "overdue_loans": reports.overdue_loans(book.loans, book.borrowers, as_of),
        "dashboard_summary": metrics.dashboard_summary(book.borrowers, book.loans, book.ledger),
        "financial_summary": metrics.financial_summary(book.ledger),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    spark.sql(LOAN_TOTAL_FUNCTION)
    return list(views)


def register_sql_views(spark: SparkSession, book_dir: str) -> DataFrame:
    """Registers the book for SQL and answers one SQL query through it: per
    tenant, the overdue loans and what they would cost to settle on the
    as-of date with the registered loan-total function."""
    register_sql(spark, book_dir)
    return spark.sql(f"""
        WITH due AS (
          SELECT user_id, count(*) AS overdue_loans,
                 CAST(sum(total_amount) AS DECIMAL(25,2)) AS total_due,
                 CAST(sum(calculate_loan_total(amount, interest_rate, start_date, DATE '{AS_OF}'))
                      AS DECIMAL(25,2)) AS total_payoff
          FROM overdue_loans GROUP BY user_id),
        reported AS (SELECT user_id, count(*) AS reported_loans FROM loans_report GROUP BY user_id)
        SELECT d.user_id, d.overdue_loans, d.total_due, d.total_payoff,
               coalesce(r.reported_loans, 0) AS reported_loans
        FROM due d LEFT JOIN reported r ON r.user_id = d.user_id""")


SNAPSHOT_BOOK_SQL = """
SELECT 'borrowers' AS "table", CAST(count(*) AS BIGINT) AS rows FROM borrowers
UNION ALL SELECT 'loans', count(*) FROM loans
UNION ALL SELECT 'ledger', count(*) FROM ledger
UNION ALL SELECT 'tenants', count(*) FROM tenants
"""

TENANT_BOOK_EXTRACT_SQL = """
WITH t AS (SELECT user_id FROM ledger GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1)
SELECT 'borrowers' AS "table", CAST(count(*) AS BIGINT) AS rows FROM borrowers WHERE user_id IN (SELECT * FROM t)
UNION ALL SELECT 'loans', count(*) FROM loans WHERE user_id IN (SELECT * FROM t)
UNION ALL SELECT 'ledger', count(*) FROM ledger WHERE user_id IN (SELECT * FROM t)
"""

VALIDATE_BOOK_SQL = f"""
SELECT * FROM (
  SELECT 'borrowers' AS record_table, client_id AS record_id, user_id,
         {checks.borrower_rules_sql(status='status')} AS reject_reason
  FROM borrowers
  UNION ALL
  SELECT 'loans', l.loan_id, l.user_id,
         CASE WHEN l.amount IS NULL OR l.amount <= 0 THEN 'amount.positive'
              WHEN l.interest_rate IS NULL OR l.interest_rate < 0 OR l.interest_rate > 100 THEN 'interest_rate.range'
              WHEN l.due_date IS NULL THEN 'due_date.required'
              WHEN l.due_date <= l.start_date THEN 'due_date.after'
              WHEN l.status IS NULL OR l.status NOT IN ('active', 'paid', 'overdue', 'cancelled') THEN 'status.invalid'
              WHEN l.client_id IS NULL OR NOT EXISTS (SELECT 1 FROM borrowers b
                   WHERE b.user_id = l.user_id AND b.client_id = l.client_id) THEN 'client_id.not_found' END
  FROM loans l
  UNION ALL
  SELECT 'ledger', x.txn_id, x.user_id,
         coalesce(v.reject_reason, c.reject_reason)
  FROM ledger x
  JOIN ({checks.VALIDATE_LEDGER_ROWS_SQL}) v ON v.txn_id = x.txn_id
  JOIN ({checks.CHECK_REFERENCES_SQL}) c ON c.txn_id = x.txn_id)
WHERE reject_reason IS NOT NULL
"""

REFRESH_DASHBOARDS_SQL = f"""
SELECT d.*, CAST(coalesce(w.n, 0) AS BIGINT) AS worklist_loans
FROM ({analytics.DASHBOARD_SQL}) d
LEFT JOIN (SELECT user_id, count(*) AS n FROM loans
           WHERE status = 'active' AND due_date <= DATE '2025-06-30' GROUP BY user_id) w
  ON w.user_id = d.user_id
"""


def export_ledger_csv(spark: SparkSession, book_dir: str, start: str = "2025-01-01",
                      end: str = "2025-06-30") -> DataFrame:
    """Ledger rows of an inclusive date range as CSV with a header row, RFC 4180
    quoting (a quote inside a field is doubled), amounts with two places and
    empty fields for missing links; returns the rows read back from the files."""
    book = read_book(spark, book_dir)
    rows = reports.ledger_export_rows(book.ledger, book.borrowers, book.loans, start, end)
    run = Run(spark, "export_ledger_csv", book_dir)
    out = f"{run.run_dir}/ledger.csv"
    csv = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False,
           "ignoreTrailingWhiteSpace": False}
    rows.write.mode("errorifexists").options(**csv).csv(out)
    # NULL is written as an empty field and '' as a quoted "", so reading back
    # gives the empty field a null marker of its own to keep the two apart.
    return spark.read.schema(rows.schema).options(**csv, nullValue="\\N", multiLine=True).csv(out)


def lookup_ledger_entries(spark: SparkSession, book_dir: str) -> DataFrame:
    """The ledger rows that the change batch names (edits and deletes of ledger
    rows), each once, with their borrower and loan nested."""
    book = read_book(spark, book_dir)
    changes = read_table(spark, book_dir, "record_changes")
    keys = (changes.where(F.col("target") == "ledger")
            .select("user_id", F.col("record_id").alias("txn_id")))
    return reports.lookup_ledger(book.ledger, book.borrowers, book.loans, keys)


LOOKUP_LEDGER_ENTRIES_SQL = """
SELECT x.*,
       CASE WHEN b.client_id IS NULL THEN NULL ELSE {'client_id': b.client_id, 'name': b.name,
            'email': b.email, 'phone': b.phone} END AS client,
       CASE WHEN l.loan_id IS NULL THEN NULL ELSE {'loan_id': l.loan_id, 'amount': l.amount,
            'interest_rate': l.interest_rate, 'start_date': l.start_date, 'due_date': l.due_date} END AS loan
FROM ledger x
LEFT JOIN borrowers b ON b.user_id = x.user_id AND b.client_id = x.client_id
LEFT JOIN loans l ON l.user_id = x.user_id AND l.loan_id = x.loan_id
WHERE EXISTS (SELECT 1 FROM record_changes c WHERE c.target = 'ledger' AND c.user_id = x.user_id
              AND c.record_id = x.txn_id)
"""

EXPORT_LEDGER_CSV_SQL = """
SELECT strftime(x.txn_date, '%Y-%m-%d') AS "Data",
       CASE WHEN x.type = 'income' THEN 'Entrada' ELSE 'Saída' END AS "Tipo",
       CAST(x.amount AS VARCHAR) AS "Valor", x.description AS "Descrição", x.category AS "Categoria",
       b.name AS "Cliente", CAST(l.amount AS VARCHAR) AS "Empréstimo"
FROM ledger x
LEFT JOIN borrowers b ON b.user_id = x.user_id AND b.client_id = x.client_id
LEFT JOIN loans l ON l.user_id = x.user_id AND l.loan_id = x.loan_id
WHERE x.txn_date BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'
"""
