"""Read-only views of the book: overdue and collection lists, loans and ledger
rows with their parents nested, searches, pages and pt-BR renderings.

Parents are attached with left joins on (user_id, key); the planner picks a
broadcast hash join when AQE measures the borrower side below the broadcast
threshold and a sort-merge join otherwise, so nothing here forces a side to
fit in memory.  Sorted outputs end with the primary key, so ties never make
the order depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.money import month_count, monthly_total, owed
from loanlens.functions.text import (MISSING_CLIENT, date_text, money_text, rate_text,
                                     status_label)
from loanlens.operators.common import (newest_first, semi_on_tenant, with_parent,
                                       with_parent_struct)
from loanlens.sources.schemas import LOAN_STATUSES

def _active():
    return F.col("status") == "active"


LOAN_COLUMNS = ["loan_id", "user_id", "client_id", "amount", "interest_rate", "final_amount",
                "start_date", "due_date", "payment_date", "payment_amount", "notes", "status",
                "created_at", "updated_at"]
LEDGER_COLUMNS = ["txn_id", "user_id", "type", "amount", "description", "category", "txn_date",
                  "client_id", "loan_id", "responsible", "created_at", "updated_at"]
CLIENT_CONTACT = ["client_id", "name", "email", "phone", "document"]


def _date(value):
    return F.lit(value).cast("date")


def overdue_loans(loans: DataFrame, borrowers: DataFrame, as_of) -> DataFrame:
    """Active loans due strictly before ``as_of`` whose borrower exists, with the
    borrower's contacts and the monthly-interest total accrued to the due date.
    Oldest due date first."""
    due = F.col("due_date")
    late = loans.where(_active() & due.isNotNull() & (due < _date(as_of)))
    right = borrowers.select(
        F.col("user_id").alias("__b_user"), F.col("client_id").alias("__b_client"),
        F.col("name").alias("client_name"), F.col("email").alias("client_email"),
        F.col("phone").alias("client_phone"))
    joined = late.join(right, (F.col("user_id") == F.col("__b_user"))
                       & (F.col("client_id") == F.col("__b_client")), "inner")
    total = monthly_total("amount", "interest_rate", month_count("start_date", "due_date"))
    return (joined.select("loan_id", "user_id", "client_id", "amount", "interest_rate",
                          "start_date", "due_date", "client_name", "client_email", "client_phone",
                          total.alias("total_amount"))
            .orderBy(F.col("due_date").asc(), F.col("loan_id").asc()))


def collection_worklist(loans: DataFrame, borrowers: DataFrame, as_of) -> DataFrame:
    """Active loans due on or before ``as_of`` (a loan due that day is included),
    with borrower name and document when the borrower exists, labelled 'Vencido'."""
    due = F.col("due_date")
    due_now = loans.where(_active() & due.isNotNull() & (due <= _date(as_of)))
    joined = with_parent(due_now, borrowers, "client_id",
                         {"client_name": "name", "client_document": "document"})
    return joined.select("loan_id", "user_id", "client_name", "client_document", "amount",
                         owed().alias("owed"), "interest_rate", "start_date", "due_date",
                         F.lit("Vencido").alias("label"))


def payable_loans(loans: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Active loans that can take a payment, labelled '<name> - R$ <owed> restante'."""
    joined = with_parent(loans.where(_active()), borrowers, "client_id", {"client_name": "name"})
    o = owed()
    label = F.concat(F.coalesce(F.col("client_name"), F.lit(MISSING_CLIENT)), F.lit(" - "),
                     money_text(o), F.lit(" restante"))
    return joined.select("loan_id", "user_id", "client_name", o.alias("owed"), label.alias("label"))


def loans_with_client(loans: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Every loan with its borrower nested (NULL when none), newest first."""
    joined = with_parent_struct(loans, borrowers, "client_id", "client", CLIENT_CONTACT)
    return joined.select(*LOAN_COLUMNS, "client").orderBy(*newest_first())


def ledger_with_parents(ledger: DataFrame, borrowers: DataFrame, loans: DataFrame) -> DataFrame:
    """Every ledger row with its optional borrower and loan nested, by date descending."""
    with_client = with_parent_struct(ledger, borrowers, "client_id", "client",
                                     ["client_id", "name", "email"])
    both = with_parent_struct(with_client, loans, "loan_id", "loan",
                              ["loan_id", "amount", "interest_rate"])
    return (both.select(*LEDGER_COLUMNS, "client", "loan")
            .orderBy(F.col("txn_date").desc(), F.col("txn_id").desc()))


def loans_report(loans: DataFrame, borrowers: DataFrame) -> DataFrame:
    """The loan report view: loans with an existing borrower, newest first."""
    right = borrowers.select(F.col("user_id").alias("__b_user"), F.col("client_id").alias("__b_client"),
                             F.col("name").alias("client_name"),
                             F.col("document").alias("client_document"))
    joined = loans.join(right, (F.col("user_id") == F.col("__b_user"))
                        & (F.col("client_id") == F.col("__b_client")), "inner")
    return (joined.select("loan_id", "user_id", "client_name", "client_document", "amount",
                          "interest_rate", "final_amount", "start_date", "status", "notes",
                          "created_at")
            .orderBy(*newest_first()))


def borrowers_with_loans(borrowers: DataFrame, loans: DataFrame) -> DataFrame:
    """Each borrower with each of its loans; borrowers without loans appear once
    with zero amounts and a NULL status.  Ordered by name, client and loan."""
    right = loans.select(F.col("user_id").alias("__l_user"), F.col("client_id").alias("__l_client"),
                         "loan_id", "amount", "interest_rate", "final_amount",
                         F.col("status").alias("loan_status"))
    joined = borrowers.join(right, (F.col("user_id") == F.col("__l_user"))
                            & (F.col("client_id") == F.col("__l_client")), "left")
    zero = F.lit(0)
    return (joined.select(
        "client_id", "name", "document", "phone", "loan_id",
        F.coalesce(F.col("amount"), zero).cast("decimal(15,2)").alias("amount"),
        F.coalesce(F.col("interest_rate"), zero).cast("decimal(5,2)").alias("interest_rate"),
        F.coalesce(F.col("final_amount"), zero).cast("decimal(15,2)").alias("final_amount"),
        F.col("loan_status").alias("status"))
        .orderBy(F.col("name").asc_nulls_last(), F.col("client_id").asc(),
                 F.col("loan_id").asc_nulls_first()))


def loans_by_status(loans: DataFrame, borrowers: DataFrame, status: str) -> DataFrame:
    """Loans in one status with their borrower nested, newest first.

    ``status`` must be one of active, paid, overdue, cancelled.
    """
    if status not in LOAN_STATUSES:
        raise ValueError(f"unknown loan status {status!r}; expected one of {LOAN_STATUSES}")
    picked = loans.where(F.col("status") == status)
    joined = with_parent_struct(picked, borrowers, "client_id", "client",
                                ["client_id", "name", "email", "phone"])
    return (joined.select("loan_id", "user_id", "amount", "interest_rate", "start_date", "due_date",
                          "status", "client", "created_at")
            .orderBy(*newest_first()).drop("created_at"))


def lookup_loans(loans: DataFrame, borrowers: DataFrame, keys: DataFrame) -> DataFrame:
    """Loans named by (user_id, loan_id) keys, each once, with the borrower nested.
    Keys of another tenant or of no loan give no row."""
    wanted = keys.select("user_id", "loan_id").where(F.col("loan_id").isNotNull())
    found = semi_on_tenant(loans, wanted, "loan_id")
    joined = with_parent_struct(found, borrowers, "client_id", "client", CLIENT_CONTACT)
    return joined.select(*LOAN_COLUMNS, "client")


def lookup_borrowers(borrowers: DataFrame, keys: DataFrame) -> DataFrame:
    """Borrowers named by (user_id, client_id) keys, each once."""
    wanted = keys.select("user_id", "client_id").where(F.col("client_id").isNotNull())
    return semi_on_tenant(borrowers, wanted, "client_id")


def lookup_ledger(ledger: DataFrame, borrowers: DataFrame, loans: DataFrame,
                  keys: DataFrame) -> DataFrame:
    """Ledger rows named by (user_id, txn_id) keys, each once, with the linked
    borrower (id, name, email, phone) and loan (id, amount, rate, start and
    due dates) nested; NULL where the link names nothing of the tenant."""
    wanted = keys.select("user_id", "txn_id").where(F.col("txn_id").isNotNull())
    found = semi_on_tenant(ledger, wanted, "txn_id")
    with_client = with_parent_struct(found, borrowers, "client_id", "client",
                                     ["client_id", "name", "email", "phone"])
    both = with_parent_struct(with_client, loans, "loan_id", "loan",
                              ["loan_id", "amount", "interest_rate", "start_date", "due_date"])
    return both.select(*LEDGER_COLUMNS, "client", "loan")


def ledger_filter(type_=None, category=None, start=None, end=None) -> F.Column:
    """AND of whichever filters are given; '' or None means not given."""
    cond = F.lit(True)
    if type_ not in (None, ""):
        cond = cond & (F.col("type") == type_)
    if category not in (None, ""):
        cond = cond & (F.col("category") == category)
    if start not in (None, ""):
        cond = cond & (F.col("txn_date") >= _date(start))
    if end not in (None, ""):
        cond = cond & (F.col("txn_date") <= _date(end))
    return cond


def filter_ledger(ledger: DataFrame, type_=None, category=None, start=None, end=None) -> DataFrame:
    """Ledger rows meeting every given filter; the predicates reach the Parquet scan."""
    return ledger.where(ledger_filter(type_, category, start, end)).select(*LEDGER_COLUMNS)


def like_literal(text: str) -> str:
    """A LIKE pattern matching ``text`` literally anywhere in a string."""
    escaped = text.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_")
    return f"%{escaped}%"


def search_borrowers(borrowers: DataFrame, text: str) -> DataFrame:
    """Borrowers whose name, document or e-mail contains ``text`` ignoring case
    (not accents), ordered by name."""
    pattern = like_literal(text)
    hit = (F.col("name").ilike(pattern) | F.col("document").ilike(pattern)
           | F.col("email").ilike(pattern))
    return (borrowers.where(F.coalesce(hit, F.lit(False)))
            .select("client_id", "user_id", "name", "document", "email")
            .orderBy(F.col("name").asc_nulls_last(), F.col("client_id").asc()))


def list_borrowers(borrowers: DataFrame) -> DataFrame:
    """Borrowers newest first with the selection label 'name - document'."""
    return (borrowers.select("client_id", "user_id", "name", "document", "created_at",
                             F.concat(F.col("name"), F.lit(" - "), F.col("document")).alias("label"))
            .orderBy(*newest_first("created_at", "client_id")))


def recent_loans(loans: DataFrame, borrowers: DataFrame, k: int = 3,
                 by: tuple[str, ...] = ("user_id",)) -> DataFrame:
    """Each tenant's ``k`` newest loans with borrower name, dates, status, final
    amount and rate (with ``by=()``, the ``k`` newest of the whole book).

    ``row_number() <= k`` lets the planner insert a partial WindowGroupLimit
    before the shuffle, so each task sends at most ``k`` rows per tenant and a
    tenant with a large share of the loans costs no more than a small one; for
    the whole book the sort becomes a top-k (``TakeOrderedAndProject``).
    """
    cols = loans.select("user_id", "loan_id", "client_id", "start_date", "due_date", "status",
                        "final_amount", "interest_rate", "created_at")
    if by:
        w = Window.partitionBy(*by).orderBy(*newest_first())
        top = cols.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    else:
        newest = cols.orderBy(*newest_first()).limit(k)
        top = newest.withColumn("rank", F.row_number().over(Window.orderBy(*newest_first())))
    joined = with_parent(top, borrowers, "client_id", {"client_name": "name"})
    return joined.select("user_id", F.col("rank").cast("int").alias("rank"), "loan_id",
                         "client_name", "start_date", "due_date", "status", "final_amount",
                         "interest_rate")


def cash_history(ledger: DataFrame) -> DataFrame:
    """Every movement, newest business date first."""
    return (ledger.select("txn_id", "user_id", "txn_date", "type", "amount", "description",
                          "responsible", "created_at")
            .orderBy(F.col("txn_date").desc(), F.col("created_at").desc_nulls_first(),
                     F.col("txn_id").desc())
            .drop("created_at"))


def ledger_page(ledger: DataFrame, borrowers: DataFrame, loans: DataFrame, page: int = 1,
                limit: int = 50, type_=None, category=None, start=None, end=None) -> DataFrame:
    """One page of each tenant's filtered ledger listing (date, then id,
    descending), with linked borrower and loan nested.

    The position filter has an upper bound of ``page * limit``, which the
    planner turns into a partial WindowGroupLimit: each task keeps only that
    many rows per tenant before the shuffle.
    """
    if page < 1 or limit < 1:
        raise ValueError("page and limit must be positive")
    first, last = (page - 1) * limit + 1, page * limit
    w = Window.partitionBy("user_id").orderBy(F.col("txn_date").desc(), F.col("txn_id").desc())
    ranked = (ledger.where(ledger_filter(type_, category, start, end))
              .select("user_id", "txn_id", "txn_date", "type", "amount", "description",
                      "category", "client_id", "loan_id")
              .withColumn("position", F.row_number().over(w).cast("long"))
              .where((F.col("position") <= last) & (F.col("position") >= first)))
    with_client = with_parent_struct(ranked, borrowers, "client_id", "client",
                                     ["client_id", "name", "email"])
    both = with_parent_struct(with_client, loans, "loan_id", "loan",
                              ["loan_id", "amount", "interest_rate"])
    return both.select("user_id", "position", "txn_id", "txn_date", "type", "amount",
                       "description", "category", "client", "loan")


def ledger_page_info(ledger: DataFrame, page: int = 1, limit: int = 50, type_=None,
                     category=None, start=None, end=None) -> DataFrame:
    """Paging facts per tenant with any ledger row: the true total of matching
    rows and ceil(total / limit) pages."""
    cond = ledger_filter(type_, category, start, end)
    counted = ledger.groupBy("user_id").agg(F.count(F.when(cond, 1)).alias("total"))
    return counted.select(
        "user_id", F.lit(page).cast("int").alias("page"), F.lit(limit).cast("int").alias("limit"),
        "total", F.ceil(F.col("total") / F.lit(limit)).cast("long").alias("pages"))


def loan_register(loans: DataFrame, borrowers: DataFrame) -> DataFrame:
    """The loan list rendered in Brazilian conventions: money, dates, rate and
    status labels, and 'Cliente não encontrado' for a missing borrower."""
    joined = with_parent(loans, borrowers, "client_id", {"__client_name": "name"})
    return joined.select(
        "loan_id",
        F.coalesce(F.col("__client_name"), F.lit(MISSING_CLIENT)).alias("client_name"),
        money_text("amount").alias("amount_text"),
        money_text("final_amount").alias("final_text"),
        rate_text("interest_rate").alias("rate_text"),
        date_text("start_date").alias("start_text"),
        date_text("due_date").alias("due_text"),
        status_label("status").alias("status_text"))


# Header of the ledger CSV export, in the order of its columns.
CSV_HEADER = ("Data", "Tipo", "Valor", "Descrição", "Categoria", "Cliente", "Empréstimo")


def ledger_export_rows(ledger: DataFrame, borrowers: DataFrame, loans: DataFrame,
                       start=None, end=None) -> DataFrame:
    """Ledger rows of an inclusive date range, newest first, shaped for the CSV
    export: date, 'Entrada' or 'Saída', amount with two places, description,
    category, and the linked borrower's name and loan principal (empty when
    unlinked)."""
    picked = ledger.where(ledger_filter(None, None, start, end))
    named = with_parent(picked, borrowers, "client_id", {"__client": "name"})
    with_loan = with_parent(named, loans, "loan_id", {"__principal": "amount"})
    cols = [
        F.date_format("txn_date", "yyyy-MM-dd"),
        F.when(F.col("type") == "income", F.lit("Entrada")).otherwise(F.lit("Saída")),
        F.col("amount").cast("string"),
        F.col("description"), F.col("category"), F.col("__client"),
        F.col("__principal").cast("string"),
    ]
    return (with_loan.select(*[c.alias(h) for c, h in zip(cols, CSV_HEADER)], "txn_id")
            .orderBy(F.col("Data").desc(), F.col("txn_id").desc()).drop("txn_id"))


def cash_statement(ledger: DataFrame) -> DataFrame:
    """The ledger rendered for reading, newest entry first."""
    income = F.col("type") == "income"
    return (ledger.select(
        "txn_id", date_text("txn_date").alias("date_text"),
        F.when(income, F.lit("Entrada")).otherwise(F.lit("Saída")).alias("type_text"),
        F.concat(F.when(income, F.lit("+")).otherwise(F.lit("-")), money_text("amount"))
        .alias("amount_text"),
        "description", "responsible", "created_at")
        .orderBy(F.col("created_at").desc_nulls_first(), F.col("txn_id").desc())
        .drop("created_at"))

