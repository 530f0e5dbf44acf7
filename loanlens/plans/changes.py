"""Write jobs: apply a change batch to a book and publish a new snapshot.

Every job follows the same plan:

1. read the book and the batch with declared schemas;
2. decide the batch (one outcome row per ``seq``) and materialize it once;
3. derive the changed tables from the written outcome;
4. write them, plus rejects with reasons, into a fresh run folder;
5. commit the manifest last (see ``snapshots``);
6. return the outcome, read back from the run folder.

The change batch is read from ``batch_dir`` when given, else from
``book_dir``; a published snapshot is itself a book folder, so jobs chain.
A batch run again posts nothing twice.  It is known by its path; where other data
takes the place of a batch, or a batch moves, ``batch_id`` tells which batch it is.

``now`` stamps created and updated rows; ``as_of`` is the business date
used where the job needs one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.operators import attachments, intake, lifecycle, pricing, statements
from loanlens.operators.common import named_by
from loanlens.operators.feed import INGEST_COLUMNS, feed_postings, parse_ledger_feed as parse_feed
from loanlens.operators.feed import validate_feed
from loanlens.plans.checks import (FILES_BASE_URL, FLAT_REQUEST_RULES_SQL, MONTHLY_REQUEST_RULES_SQL,
                                   PARSED_REQUESTS_SQL, borrower_rules_sql, date_sql, number_sql)
from loanlens.plans.snapshots import Run
from loanlens.sources.tables import batch_location, read_book, read_table

NOW = "2026-01-31T00:00:00Z"
SETTLE_DATE = "2026-01-31"


def _rejects(run: Run, decided: DataFrame) -> None:
    run.write_side("rejects", decided.where(~F.col("accepted")))


def _accepted(decided: DataFrame, **columns: str) -> DataFrame:
    """Which rows accepted requests name, by tenant and ``columns`` (column of the table = column of ``decided``)."""
    return decided.where("accepted").select("user_id", *[F.col(of).alias(name) for name, of in columns.items()]).distinct()


def originate_loans(spark: SparkSession, book_dir: str, profile: str, now: str = NOW,
                    batch_dir: str | None = None, batch_id: str | None = None) -> DataFrame:
    book = read_book(spark, book_dir)
    requests = read_table(spark, batch_dir or book_dir, "loan_requests")
    batch_id = batch_id or batch_location(spark, batch_dir or book_dir, "loan_requests")
    run = Run(spark, f"originate_loans_{profile}", book_dir)
    decided = run.materialize(lifecycle.decide_originations(
        requests, book.borrowers, book.loans, book.ledger, profile))
    new_loans, postings = lifecycle.apply_originations(decided, profile, now)
    run.append_table("loans", new_loans)
    run.append_table("ledger", run.unposted(postings, f"origination_{profile}", requests, batch_id))
    _rejects(run, decided)
    run.commit()
    cols = ["seq", "user_id", "loan_id", "accepted", "reject_reason"]
    return decided.select(*cols, "final_amount") if profile == "flat" else decided.select(*cols)


def originate_loans_flat(spark: SparkSession, book_dir: str, now: str = NOW,
                         batch_dir: str | None = None, batch_id: str | None = None) -> DataFrame:
    """Validate, check the borrower and the cash left, price once, post each
    disbursement as an expense."""
    return originate_loans(spark, book_dir, "flat", now, batch_dir, batch_id)


def originate_loans_monthly(spark: SparkSession, book_dir: str, now: str = NOW,
                            batch_dir: str | None = None, batch_id: str | None = None) -> DataFrame:
    """Validate, check the borrower, post each principal as a linked income."""
    return originate_loans(spark, book_dir, "monthly", now, batch_dir, batch_id)


def apply_loan_payments(spark: SparkSession, book_dir: str, now: str = NOW,
                        batch_dir: str | None = None, batch_id: str | None = None) -> DataFrame:
    """Close loans paid in full, record the last payment of the others, post every sum as income."""
    book = read_book(spark, book_dir)
    payments = read_table(spark, batch_dir or book_dir, "loan_payments")
    batch_id = batch_id or batch_location(spark, batch_dir or book_dir, "loan_payments")
    run = Run(spark, "apply_loan_payments", book_dir)
    decided = run.materialize(lifecycle.decide_payments(payments, book.loans))
    run.change_table("loans", _accepted(decided, loan_id="loan_id"), lambda loans: lifecycle.paid_loans(decided, loans, now))
    postings = lifecycle.payment_postings(decided, book.borrowers, now)
    run.append_table("ledger", run.unposted(postings, "payment", payments, batch_id))
    _rejects(run, decided)
    run.commit()
    return decided.select("seq", "loan_id", "accepted", "reject_reason", "closes_loan", "posted_amount")


def settle_loans(spark: SparkSession, book_dir: str, profile: str, as_of: str = SETTLE_DATE, now: str = NOW,
                 batch_dir: str | None = None, batch_id: str | None = None) -> DataFrame:
    book = read_book(spark, book_dir)
    settlements = read_table(spark, batch_dir or book_dir, "settlements")
    batch_id = batch_id or batch_location(spark, batch_dir or book_dir, "settlements")
    run = Run(spark, f"settle_loans_{profile}", book_dir)
    decided = run.materialize(lifecycle.decide_settlements(settlements, book.loans, profile, as_of))
    run.change_table("loans", _accepted(decided, loan_id="loan_id"),
                     lambda loans: lifecycle.settled_loans(decided, loans, profile, now))
    postings = lifecycle.settlement_postings(decided, book.borrowers, profile, now)
    run.append_table("ledger", run.unposted(postings, f"settlement_{profile}", settlements, batch_id))
    _rejects(run, decided)
    run.commit()
    if profile == "flat":
        return decided.select("seq", "loan_id", "accepted", "reject_reason",
                             F.col("settled_amount").alias("posted_amount"))
    return decided.select("seq", "loan_id", "accepted", "reject_reason", "settle_date", "settled_amount")


def settle_loans_flat(spark: SparkSession, book_dir: str, as_of: str = SETTLE_DATE, now: str = NOW,
                      batch_dir: str | None = None, batch_id: str | None = None) -> DataFrame:
    """Mark active loans paid and post what each owes as income."""
    return settle_loans(spark, book_dir, "flat", as_of, now, batch_dir, batch_id)


def settle_loans_monthly(spark: SparkSession, book_dir: str, as_of: str = SETTLE_DATE, now: str = NOW,
                         batch_dir: str | None = None, batch_id: str | None = None) -> DataFrame:
    """Settle for the given sum or the monthly-interest payoff; post a linked expense."""
    return settle_loans(spark, book_dir, "monthly", as_of, now, batch_dir, batch_id)


LOAN_KEYS = {"user_id": "user_id", "loan_id": "loan_id"}


def _edit_loans(spark: SparkSession, book_dir: str, job: str, decide, fields, reprice: bool,
                now: str) -> tuple[Run, DataFrame]:
    book = read_book(spark, book_dir)
    run = Run(spark, job, book_dir)
    decided = run.materialize(decide(book))
    run.change_table("loans", _accepted(decided, loan_id="loan_id"),
                     lambda loans: lifecycle.apply_field_edits(loans, decided, fields, now, reprice))
    _rejects(run, decided)
    run.commit()
    return run, named_by(run.read_table("loans"), _accepted(decided, loan_id="loan_id"), LOAN_KEYS)


def restructure_loans(spark: SparkSession, book_dir: str, now: str = NOW,
                      batch_dir: str | None = None) -> DataFrame:
    """Replace what is owed and the notes; change due date, rate and status when given."""
    restructurings = read_table(spark, batch_dir or book_dir, "restructurings")
    _, changed = _edit_loans(
        spark, book_dir, "restructure_loans",
        lambda book: lifecycle.decide_restructurings(restructurings, book.loans),
        lifecycle.RESTRUCTURE_FIELDS, False, now)
    return changed.select("loan_id", "final_amount", "notes", "due_date", "interest_rate", "status")


def amend_loans(spark: SparkSession, book_dir: str, now: str = NOW,
                batch_dir: str | None = None) -> DataFrame:
    """Replace supplied loan terms in any status and reprice once; the ledger is untouched."""
    changes = read_table(spark, batch_dir or book_dir, "record_changes")
    _, changed = _edit_loans(
        spark, book_dir, "amend_loans",
        lambda book: lifecycle.decide_loan_edits(changes, book.loans, book.borrowers, repriced=True),
        lifecycle.AMEND_FIELDS, True, now)
    return changed.select("loan_id", "client_id", "amount", "interest_rate", "final_amount",
                          "due_date", "status", "notes")


def amend_loans_monthly(spark: SparkSession, book_dir: str, now: str = NOW,
                        batch_dir: str | None = None) -> DataFrame:
    """Per-month profile loan edits: replace supplied terms in any status without
    repricing, and copy a changed amount to every ledger row linked to the loan."""
    book = read_book(spark, book_dir)
    changes = read_table(spark, batch_dir or book_dir, "record_changes")
    run = Run(spark, "amend_loans_monthly", book_dir)
    decided = run.materialize(lifecycle.decide_loan_edits(changes, book.loans, book.borrowers))
    edited = _accepted(decided, loan_id="loan_id")
    run.change_table("loans", edited, lambda loans: lifecycle.apply_field_edits(loans, decided, lifecycle.AMEND_FIELDS, now))
    changed = named_by(run.read_table("loans"), edited, LOAN_KEYS)
    before = named_by(book.loans, edited, LOAN_KEYS).select("user_id", "loan_id", F.col("amount").alias("__before"))
    new_amounts = run.materialize(changed.join(before, ["user_id", "loan_id"]).where(~F.col("amount").eqNullSafe(F.col("__before")))
                                  .select("user_id", "loan_id", "amount"), "new_amounts")
    run.change_table("ledger", new_amounts.select("user_id", "loan_id"),
                     lambda ledger: lifecycle.copy_amounts_to_ledger(ledger, new_amounts, now))
    _rejects(run, decided)
    run.commit()
    return changed.select("loan_id", "client_id", "amount", "interest_rate", "final_amount",
                          "due_date", "status", "notes")


def apply_record_updates(spark: SparkSession, book_dir: str, now: str = NOW,
                         batch_dir: str | None = None) -> DataFrame:
    """Apply field edits to borrowers and ledger rows; later edits win."""
    book = read_book(spark, book_dir)
    changes = read_table(spark, batch_dir or book_dir, "record_changes")
    run = Run(spark, "apply_record_updates", book_dir)
    decided = run.materialize(lifecycle.decide_record_edits(changes, book.borrowers, book.ledger, book.loans))
    for table, target, key in (("borrowers", "borrower", "client_id"), ("ledger", "ledger", "txn_id")):
        edits = decided.where(F.col("target") == target)
        run.change_table(table, _accepted(edits, **{key: "record_id"}),
                         lambda rows: lifecycle.apply_record_edits(edits, rows, target, now))
    _rejects(run, decided)
    run.commit()
    return decided.select("seq", "target", "record_id", "accepted", "reject_reason")


def insert_borrowers(spark: SparkSession, book_dir: str, now: str = NOW,
                     batch_dir: str | None = None) -> DataFrame:
    """Add new borrowers after field checks and uniqueness of document and e-mail."""
    borrowers = read_table(spark, book_dir, "borrowers")
    changes = read_table(spark, batch_dir or book_dir, "record_changes")
    run = Run(spark, "insert_borrowers", book_dir)
    decided = run.materialize(lifecycle.decide_borrower_inserts(changes, borrowers))
    run.append_table("borrowers", lifecycle.new_borrowers(decided, now))
    _rejects(run, decided)
    run.commit()
    return decided.select("seq", "user_id", "record_id", "accepted", "reject_reason")


def delete_borrowers_guarded(spark: SparkSession, book_dir: str,
                             batch_dir: str | None = None) -> DataFrame:
    """Refuse borrowers with loans; delete the rest and unlink their ledger rows."""
    book = read_book(spark, book_dir)
    changes = read_table(spark, batch_dir or book_dir, "record_changes")
    run = Run(spark, "delete_borrowers_guarded", book_dir)
    decided = lifecycle.decide_borrower_deletes(changes, book.borrowers, book.loans, guarded=True)
    decided = run.materialize(lifecycle.count_linked(decided, book.ledger, "client_id",
                                                    "ledger_rows_unlinked"))
    gone = _accepted(decided, client_id="record_id")
    run.change_table("borrowers", gone, lambda borrowers: lifecycle.without(borrowers, decided, "client_id"))
    run.change_table("ledger", gone, lambda ledger: lifecycle.unlink_clients(ledger, decided))
    _rejects(run, decided)
    run.commit()
    return decided.select("seq", "record_id", "accepted", "reject_reason", "ledger_rows_unlinked")


def delete_borrowers_cascade(spark: SparkSession, book_dir: str,
                             batch_dir: str | None = None) -> DataFrame:
    """Delete borrowers with all their loans; the ledger stays as it is."""
    book = read_book(spark, book_dir)
    changes = read_table(spark, batch_dir or book_dir, "record_changes")
    run = Run(spark, "delete_borrowers_cascade", book_dir)
    decided = run.materialize(lifecycle.decide_borrower_deletes(changes, book.borrowers, book.loans,
                                                              guarded=False))
    gone = _accepted(decided, client_id="record_id")
    run.change_table("borrowers", gone, lambda borrowers: lifecycle.without(borrowers, decided, "client_id"))
    run.change_table("loans", gone, lambda loans: lifecycle.drop_linked(loans, decided, "client_id"))
    _rejects(run, decided)
    run.commit()
    return decided.select("seq", "record_id", "accepted", "reject_reason", "loans_deleted")


def delete_loans_monthly(spark: SparkSession, book_dir: str,
                         batch_dir: str | None = None) -> DataFrame:
    """Refuse active loans; delete the rest with their linked ledger rows."""
    book = read_book(spark, book_dir)
    changes = read_table(spark, batch_dir or book_dir, "record_changes")
    run = Run(spark, "delete_loans_monthly", book_dir)
    decided = lifecycle.decide_keyed_deletes(changes, book.loans, "loan", "loan_id",
                                           [(F.col("status") == "active", "loan.active")])
    decided = run.materialize(lifecycle.count_linked(decided, book.ledger, "loan_id",
                                                    "ledger_rows_deleted"))
    gone = _accepted(decided, loan_id="record_id")
    run.change_table("loans", gone, lambda loans: lifecycle.without(loans, decided, "loan_id"))
    run.change_table("ledger", gone, lambda ledger: lifecycle.drop_linked(ledger, decided, "loan_id"))
    _rejects(run, decided)
    run.commit()
    return decided.select("seq", "record_id", "accepted", "reject_reason", "ledger_rows_deleted")


def delete_loans_flat(spark: SparkSession, book_dir: str,
                      batch_dir: str | None = None) -> DataFrame:
    """Delete loans in any status; the ledger keeps its rows."""
    loans = read_table(spark, book_dir, "loans")
    changes = read_table(spark, batch_dir or book_dir, "record_changes")
    run = Run(spark, "delete_loans_flat", book_dir)
    decided = run.materialize(lifecycle.decide_keyed_deletes(changes, loans, "loan", "loan_id"))
    run.change_table("loans", _accepted(decided, loan_id="record_id"),
                     lambda rows: lifecycle.without(rows, decided, "loan_id"))
    _rejects(run, decided)
    run.commit()
    return decided.select("seq", "record_id", "accepted", "reject_reason")


def delete_ledger_entries(spark: SparkSession, book_dir: str,
                          batch_dir: str | None = None) -> DataFrame:
    """Delete manual ledger movements; rows linked to a loan are refused."""
    ledger = read_table(spark, book_dir, "ledger")
    changes = read_table(spark, batch_dir or book_dir, "record_changes")
    run = Run(spark, "delete_ledger_entries", book_dir)
    decided = run.materialize(lifecycle.decide_keyed_deletes(
        changes, ledger, "ledger", "txn_id", [(F.col("loan_id").isNotNull(), "loan_linked")]))
    run.change_table("ledger", _accepted(decided, txn_id="record_id"),
                     lambda rows: lifecycle.without(rows, decided, "txn_id"))
    _rejects(run, decided)
    run.commit()
    return decided.select("seq", "record_id", "accepted", "reject_reason")


def purge_tenants(spark: SparkSession, book_dir: str) -> DataFrame:
    """Remove every borrower, loan and ledger row of deleted tenants."""
    book = read_book(spark, book_dir, with_tenants=True)
    run = Run(spark, "purge_tenants", book_dir)
    counts = run.materialize(lifecycle.purge_counts(book.tenants, book.borrowers, book.loans, book.ledger))
    for name in ("borrowers", "loans", "ledger"):
        run.change_table(name, counts.select("user_id"), lambda rows: lifecycle.without_tenants(rows, book.tenants))
    run.commit()
    return counts


def seed_opening_balance(spark: SparkSession, book_dir: str, as_of: str = SETTLE_DATE,
                         now: str = NOW) -> DataFrame:
    """Post the opening deposit for every tenant whose ledger is empty."""
    tenants = read_table(spark, book_dir, "tenants")
    ledger = read_table(spark, book_dir, "ledger")
    run = Run(spark, "seed_opening_balance", book_dir)
    openings = run.materialize(lifecycle.opening_balances(tenants, ledger, as_of))
    run.append_table("ledger", lifecycle.opening_postings(openings, ledger, now))
    run.commit()
    return openings


def backfill_due_dates(spark: SparkSession, book_dir: str, now: str = NOW) -> DataFrame:
    """Repair missing due dates, and those on or before the start, to start + 30 days."""
    loans = read_table(spark, book_dir, "loans")
    run = Run(spark, "backfill_due_dates", book_dir)
    repairs = run.materialize(pricing.due_date_repairs(loans, repair=True))
    run.change_table("loans", repairs.select("loan_id"), lambda rows: pricing.fill_due_dates(rows, now, repair=True))
    run.commit()
    return repairs


def attach_documents(spark: SparkSession, book_dir: str, base_url: str = FILES_BASE_URL,
                     now: str = NOW, batch_dir: str | None = None) -> DataFrame:
    """Append uploaded attachments in arrival order, skipping keys a borrower holds."""
    borrowers = read_table(spark, book_dir, "borrowers")
    uploads = read_table(spark, batch_dir or book_dir, "uploads")
    run = Run(spark, "attach_documents", book_dir)
    decided = run.materialize(attachments.decide_uploads(uploads, borrowers, base_url))
    run.change_table("borrowers", _accepted(decided, client_id="client_id"),
                     lambda rows: attachments.apply_uploads(rows, decided, now))
    _rejects(run, decided)
    run.commit()
    return decided.select("seq", "client_id", "accepted", "reject_reason", "position")


def remove_documents(spark: SparkSession, book_dir: str, now: str = NOW,
                     batch_dir: str | None = None) -> DataFrame:
    """Remove attachments by stored position or by key, keeping the order of the rest."""
    borrowers = read_table(spark, book_dir, "borrowers")
    changes = read_table(spark, batch_dir or book_dir, "record_changes")
    run = Run(spark, "remove_documents", book_dir)
    decided = run.materialize(attachments.decide_removals(changes, borrowers), "requests")
    summary = run.materialize(attachments.removal_summary(decided, borrowers), "outcome")
    run.change_table("borrowers", summary.select("user_id", "client_id"),
                     lambda rows: attachments.apply_removals(rows, summary, now))
    run.write_side("rejects", decided.where(F.col("reject_reason").isNotNull()))
    run.commit()
    return summary.select("client_id", "removed", "remaining_keys")


def parse_ledger_feed(spark: SparkSession, book_dir: str,
                      batch_dir: str | None = None) -> DataFrame:
    """Parse the feed into text fields; lines that are not one JSON object are quarantined."""
    feed = read_table(spark, batch_dir or book_dir, "ledger_feed")
    run = Run(spark, "parse_ledger_feed", book_dir)
    parsed = run.materialize(parse_feed(feed))
    run.write_side("quarantine", parsed.where(~F.col("parsed")).join(
        feed.dropDuplicates(["seq"]).select("seq", "body", "received_at"), "seq"))
    return parsed


def ingest_ledger_feed(spark: SparkSession, book_dir: str, batch_dir: str | None = None,
                       batch_id: str | None = None) -> DataFrame:
    """Validate the feed, append accepted postings (ids stable across reruns), quarantine the rest."""
    book = read_book(spark, book_dir)
    feed = read_table(spark, batch_dir or book_dir, "ledger_feed")
    run = Run(spark, "ingest_ledger_feed", book_dir)
    decided = run.materialize(validate_feed(feed, book.borrowers, book.loans))
    batch_id = batch_id or batch_location(spark, batch_dir or book_dir, "ledger_feed")
    run.append_table("ledger", run.unposted(feed_postings(decided), "feed", feed, batch_id))
    run.write_side("quarantine", decided.where(~F.col("accepted")))
    run.commit()
    return decided.select(*INGEST_COLUMNS)


def insert_borrowers_flat(spark: SparkSession, book_dir: str, now: str = NOW,
                          batch_dir: str | None = None) -> DataFrame:
    """Add new borrowers of single-book lenders: an address is needed and only the
    document is unique."""
    borrowers = read_table(spark, book_dir, "borrowers")
    changes = read_table(spark, batch_dir or book_dir, "record_changes")
    run = Run(spark, "insert_borrowers_flat", book_dir)
    decided = run.materialize(intake.decide_flat_borrowers(changes, borrowers))
    run.append_table("borrowers", intake.new_flat_borrowers(decided, now))
    _rejects(run, decided)
    run.commit()
    return decided.select("seq", "user_id", "record_id", "accepted", "reject_reason")


def insert_cash_movements(spark: SparkSession, book_dir: str, batch_dir: str | None = None,
                          batch_id: str | None = None) -> DataFrame:
    """Post manual cash movements, of which a user types type, amount, description and date."""
    feed = read_table(spark, batch_dir or book_dir, "ledger_feed")
    run = Run(spark, "insert_cash_movements", book_dir)
    decided = run.materialize(intake.decide_cash_movements(feed))
    batch_id = batch_id or batch_location(spark, batch_dir or book_dir, "ledger_feed")
    run.append_table("ledger", run.unposted(intake.cash_postings(decided), "cash_movement", feed, batch_id))
    _rejects(run, decided)
    run.commit()
    return decided.select(*intake.MOVEMENT_COLUMNS)


def link_flat_postings(spark: SparkSession, book_dir: str) -> DataFrame:
    """Write the loan behind each unlinked posting as a table of links; the ledger stays as it is."""
    book = read_book(spark, book_dir)
    run = Run(spark, "link_flat_postings", book_dir)
    found = run.materialize(statements.link_flat_postings(book.ledger, book.loans, book.borrowers))
    run.write_side("links", found.where(F.col("loan_id").isNotNull())
                   .select("txn_id", "user_id", "loan_id", "client_id"))
    run.commit()
    return found


LINK_FLAT_POSTINGS_SQL = """
WITH p AS (
  SELECT txn_id, user_id, amount, txn_date, 'disbursement' AS kind,
         regexp_extract(description, '([0-9]+)$', 1) AS who
  FROM ledger WHERE client_id IS NULL AND loan_id IS NULL AND type = 'expense'
   AND regexp_full_match(description, 'Empréstimo para cliente ID: [0-9]+')
  UNION ALL
  SELECT txn_id, user_id, amount, txn_date, 'repayment',
         CASE WHEN starts_with(description, 'Pagamento de empréstimo - Cliente: ')
              THEN substr(description, length('Pagamento de empréstimo - Cliente: ') + 1)
              ELSE substr(description, length('Pagamento do empréstimo - ') + 1) END
  FROM ledger WHERE client_id IS NULL AND loan_id IS NULL AND type = 'income'
   AND (starts_with(description, 'Pagamento de empréstimo - Cliente: ')
        OR starts_with(description, 'Pagamento do empréstimo - '))),
f AS (
  SELECT p.txn_id, l.loan_id, l.client_id FROM p JOIN loans l ON l.user_id = p.user_id
   AND l.client_id = TRY_CAST(p.who AS BIGINT) AND l.amount = p.amount AND l.start_date = p.txn_date
  WHERE p.kind = 'disbursement'
  UNION ALL
  SELECT p.txn_id, l.loan_id, l.client_id FROM p JOIN loans l ON l.user_id = p.user_id
   AND l.payment_date = p.txn_date
  JOIN borrowers b ON b.user_id = l.user_id AND b.client_id = l.client_id AND b.name = p.who
  WHERE p.kind = 'repayment' AND (p.amount = l.payment_amount OR p.amount =
        CASE WHEN l.final_amount IS NULL OR l.final_amount = 0 THEN l.amount ELSE l.final_amount END))
SELECT p.txn_id, p.user_id, p.kind, count(f.loan_id) AS candidates,
       CASE WHEN count(f.loan_id) = 1 THEN min(f.loan_id) END AS loan_id,
       CASE WHEN count(f.loan_id) = 1 THEN min(f.client_id) END AS client_id
FROM p LEFT JOIN f USING (txn_id) GROUP BY p.txn_id, p.user_id, p.kind
"""


def run_lending_day(spark: SparkSession, book_dir: str, now: str = NOW, batch_dir: str | None = None,
                    batch_id: str | None = None) -> DataFrame:
    """A single-book lender's working day: take in payments, then cash movements, then
    fund new loans from the money in hand, and publish loans and ledger together."""
    book = read_book(spark, book_dir)
    payments, feed, requests = (read_table(spark, batch_dir or book_dir, name)
                                for name in ("loan_payments", "ledger_feed", "loan_requests"))
    run = Run(spark, "run_lending_day", book_dir)

    def posted(postings: DataFrame, kind: str, batch: DataFrame, name: str) -> DataFrame:
        source = batch_id or batch_location(spark, batch_dir or book_dir, name)
        return run.materialize(run.unposted(postings, kind, batch, source), f"{kind}_posted")

    paid = run.materialize(lifecycle.decide_payments(payments, book.loans), "payments_outcome")
    income = posted(lifecycle.payment_postings(paid, book.borrowers, now), "payment", payments, "loan_payments")

    moved = run.materialize(intake.decide_cash_movements(feed), "movements_outcome")
    movements = posted(intake.cash_postings(moved), "cash_movement", feed, "ledger_feed")

    in_hand = book.ledger.unionByName(income.select(*book.ledger.columns)).unionByName(movements.select(*book.ledger.columns))
    asked = run.materialize(lifecycle.decide_originations(requests, book.borrowers, book.loans, in_hand,
                                                          "flat"), "requests_outcome")
    new_loans, lent = lifecycle.apply_originations(asked, "flat", now)
    lent = posted(lent, "origination_flat", requests, "loan_requests")

    run.change_table("loans", _accepted(paid, loan_id="loan_id"), lambda loans: lifecycle.paid_loans(paid, loans, now))
    run.append_table("loans", new_loans)
    run.append_table("ledger", income.unionByName(movements).unionByName(lent))
    batches = {"loan_payments": paid, "ledger_feed": moved, "loan_requests": asked}
    rejects = None
    for name, decided in batches.items():
        refused = decided.where(~F.col("accepted")).select(F.lit(name).alias("batch"), "seq", "user_id",
                                                           "reject_reason")
        rejects = refused if rejects is None else rejects.unionByName(refused)
    run.write_side("rejects", rejects)
    summary = run.materialize(intake.day_summary(book.ledger, income, movements, lent,
                                                 list(batches.values())))
    run.commit()
    return summary


_OWED = "(CASE WHEN l.final_amount IS NULL OR l.final_amount = 0 THEN l.amount ELSE l.final_amount END)"

SETTLE_LOANS_FLAT_SQL = f"""
WITH s AS (
  SELECT s.seq, s.user_id, s.loan_id, l.loan_id IS NOT NULL AS found, l.status, {_OWED} AS owed,
         min(CASE WHEN l.loan_id IS NOT NULL THEN s.seq END)
           OVER (PARTITION BY s.user_id, s.loan_id) AS first_seq
  FROM settlements s LEFT JOIN loans l ON l.user_id = s.user_id AND l.loan_id = s.loan_id),
r AS (SELECT *, CASE WHEN NOT found THEN 'loan_id.not_found' WHEN seq > first_seq THEN 'loan_id.duplicate'
                     WHEN status IS DISTINCT FROM 'active' THEN 'loan.not_active' END AS reason FROM s)
SELECT seq, loan_id, reason IS NULL AS accepted, reason AS reject_reason,
       CAST(CASE WHEN reason IS NULL THEN owed END AS DECIMAL(15,2)) AS posted_amount
FROM r
"""

SETTLE_LOANS_MONTHLY_SQL = """
WITH s AS (
  SELECT s.seq, s.user_id, s.loan_id, s.payment_amount, l.loan_id IS NOT NULL AS found, l.status,
         coalesce(s.payment_date, DATE '2026-01-31') AS sd, l.amount, l.interest_rate, l.start_date,
         min(CASE WHEN l.loan_id IS NOT NULL THEN s.seq END)
           OVER (PARTITION BY s.user_id, s.loan_id) AS first_seq
  FROM settlements s LEFT JOIN loans l ON l.user_id = s.user_id AND l.loan_id = s.loan_id),
v AS (SELECT *, CASE WHEN payment_amount IS NULL OR payment_amount = 0
                     THEN round(amount * (100 + interest_rate * (12 * (year(sd) - year(start_date))
                                + month(sd) - month(start_date))) * 0.01, 2)
                     ELSE payment_amount END AS due FROM s),
r AS (SELECT *, CASE WHEN NOT found THEN 'loan_id.not_found' WHEN seq > first_seq THEN 'loan_id.duplicate'
                     WHEN status IS DISTINCT FROM 'active' THEN 'loan.not_active'
                     WHEN NOT (due > 0) THEN 'payment_amount.positive' END AS reason FROM v)
SELECT seq, loan_id, reason IS NULL AS accepted, reason AS reject_reason,
       CASE WHEN reason IS NULL THEN sd END AS settle_date,
       CAST(CASE WHEN reason IS NULL THEN due END AS DECIMAL(15,2)) AS settled_amount
FROM r
"""

APPLY_LOAN_PAYMENTS_SQL = f"""
WITH p AS (
  SELECT p.*, l.loan_id IS NOT NULL AS found, l.status, {_OWED} AS owed,
         CASE WHEN p.loan_id IS NULL THEN 'loan_id.required'
              WHEN p.payment_amount IS NULL OR p.payment_amount = 0 THEN 'payment_amount.required'
              WHEN p.payment_date IS NULL THEN 'payment_date.required' END AS field
  FROM (SELECT DISTINCT * FROM loan_payments) p
  LEFT JOIN loans l ON l.user_id = p.user_id AND l.loan_id = p.loan_id),
c AS (SELECT *, field IS NULL AND found AND status = 'active' AS cand,
             coalesce(payment_type = 'full' OR payment_amount >= owed, false) AS closes FROM p),
f AS (SELECT *, min(CASE WHEN cand AND closes THEN seq END)
                  OVER (PARTITION BY user_id, loan_id) AS close_seq FROM c),
r AS (SELECT *, CASE WHEN field IS NOT NULL THEN field WHEN NOT found THEN 'loan_id.not_found'
                     WHEN status IS DISTINCT FROM 'active' OR seq > close_seq THEN 'loan.not_active'
                END AS reason FROM f)
SELECT seq, loan_id, reason IS NULL AS accepted, reason AS reject_reason,
       reason IS NULL AND closes AS closes_loan,
       CAST(CASE WHEN reason IS NULL THEN payment_amount END AS DECIMAL(15,2)) AS posted_amount
FROM r
"""

RESTRUCTURE_LOANS_SQL = """
WITH r AS (
  SELECT r.* FROM restructurings r JOIN loans l ON l.user_id = r.user_id AND l.loan_id = r.loan_id
  WHERE r.loan_id IS NOT NULL AND r.remaining_amount IS NOT NULL AND r.remaining_amount <> 0
    AND (r.status IS NULL OR r.status IN ('active', 'paid', 'overdue', 'cancelled'))),
g AS (SELECT user_id, loan_id,
             arg_max(remaining_amount, seq) FILTER (WHERE remaining_amount IS NOT NULL) AS fa,
             arg_max(notes, seq) FILTER (WHERE notes IS NOT NULL) AS nt,
             arg_max(due_date, seq) FILTER (WHERE due_date IS NOT NULL) AS dd,
             arg_max(interest_rate, seq) FILTER (WHERE interest_rate IS NOT NULL) AS ir,
             arg_max(status, seq) FILTER (WHERE status IS NOT NULL) AS st
      FROM r GROUP BY user_id, loan_id)
SELECT l.loan_id, CAST(coalesce(g.fa, l.final_amount) AS DECIMAL(15,2)) AS final_amount,
       coalesce(g.nt, l.notes) AS notes, coalesce(g.dd, l.due_date) AS due_date,
       CAST(coalesce(g.ir, l.interest_rate) AS DECIMAL(5,2)) AS interest_rate,
       coalesce(g.st, l.status) AS status
FROM g JOIN loans l ON l.user_id = g.user_id AND l.loan_id = g.loan_id
"""

_DELETES = """
(SELECT DISTINCT seq, user_id, record_id FROM record_changes WHERE op = 'delete' AND target = '{0}')
"""

DELETE_LOANS_FLAT_SQL = f"""
WITH d AS (SELECT d.*, l.loan_id IS NOT NULL AS found FROM {_DELETES.format('loan')} d
           LEFT JOIN loans l ON l.user_id = d.user_id AND l.loan_id = d.record_id),
f AS (SELECT *, min(CASE WHEN found THEN seq END) OVER (PARTITION BY user_id, record_id) AS first_seq FROM d)
SELECT seq, record_id, found AND seq = first_seq AS accepted,
       CASE WHEN NOT (found AND seq = first_seq) THEN 'record_id.not_found' END AS reject_reason
FROM f
"""

DELETE_LOANS_MONTHLY_SQL = f"""
WITH d AS (SELECT d.*, l.loan_id IS NOT NULL AS found, l.status = 'active' AS active
           FROM {_DELETES.format('loan')} d
           LEFT JOIN loans l ON l.user_id = d.user_id AND l.loan_id = d.record_id),
f AS (SELECT *, min(CASE WHEN found AND NOT active THEN seq END)
                  OVER (PARTITION BY user_id, record_id) AS first_seq FROM d),
r AS (SELECT *, CASE WHEN NOT found OR (NOT active AND seq > first_seq) THEN 'record_id.not_found'
                     WHEN active THEN 'loan.active' END AS reason FROM f)
SELECT seq, record_id, reason IS NULL AS accepted, reason AS reject_reason,
       CAST(CASE WHEN reason IS NULL THEN (SELECT count(*) FROM ledger x
             WHERE x.user_id = r.user_id AND x.loan_id = r.record_id) ELSE 0 END AS BIGINT)
         AS ledger_rows_deleted
FROM r
"""

DELETE_LEDGER_ENTRIES_SQL = f"""
WITH d AS (SELECT d.*, x.txn_id IS NOT NULL AS found, x.loan_id IS NOT NULL AS linked
           FROM {_DELETES.format('ledger')} d
           LEFT JOIN ledger x ON x.user_id = d.user_id AND x.txn_id = d.record_id),
f AS (SELECT *, min(CASE WHEN found AND NOT linked THEN seq END)
                  OVER (PARTITION BY user_id, record_id) AS first_seq FROM d),
r AS (SELECT *, CASE WHEN NOT found OR (NOT linked AND seq > first_seq) THEN 'record_id.not_found'
                     WHEN linked THEN 'loan_linked' END AS reason FROM f)
SELECT seq, record_id, reason IS NULL AS accepted, reason AS reject_reason FROM r
"""

DELETE_BORROWERS_CASCADE_SQL = f"""
WITH d AS (SELECT d.*, b.client_id IS NOT NULL AS found FROM {_DELETES.format('borrower')} d
           LEFT JOIN borrowers b ON b.user_id = d.user_id AND b.client_id = d.record_id),
f AS (SELECT *, min(CASE WHEN found THEN seq END) OVER (PARTITION BY user_id, record_id) AS first_seq FROM d)
SELECT seq, record_id, found AND seq = first_seq AS accepted,
       CASE WHEN NOT (found AND seq = first_seq) THEN 'record_id.not_found' END AS reject_reason,
       CAST(CASE WHEN found AND seq = first_seq THEN (SELECT count(*) FROM loans l
             WHERE l.user_id = f.user_id AND l.client_id = f.record_id) ELSE 0 END AS BIGINT)
         AS loans_deleted
FROM f
"""

DELETE_BORROWERS_GUARDED_SQL = f"""
WITH d AS (SELECT d.*, b.client_id IS NOT NULL AS found,
                  (SELECT count(*) FROM loans l WHERE l.user_id = d.user_id AND l.client_id = d.record_id)
                    AS n_loans,
                  (SELECT count(*) FROM loans l WHERE l.user_id = d.user_id AND l.client_id = d.record_id
                     AND l.status = 'active') AS n_active
           FROM {_DELETES.format('borrower')} d
           LEFT JOIN borrowers b ON b.user_id = d.user_id AND b.client_id = d.record_id),
f AS (SELECT *, min(CASE WHEN found AND n_loans = 0 THEN seq END)
                  OVER (PARTITION BY user_id, record_id) AS first_seq FROM d),
r AS (SELECT *, CASE WHEN NOT found OR (n_loans = 0 AND seq > first_seq) THEN 'record_id.not_found'
                     WHEN n_active > 0 THEN 'has_active_loans' WHEN n_loans > 0 THEN 'has_loans' END AS reason
      FROM f)
SELECT seq, record_id, reason IS NULL AS accepted, reason AS reject_reason,
       CAST(CASE WHEN reason IS NULL THEN (SELECT count(*) FROM ledger x
             WHERE x.user_id = r.user_id AND x.client_id = r.record_id) ELSE 0 END AS BIGINT)
         AS ledger_rows_unlinked
FROM r
"""

PURGE_TENANTS_SQL = """
SELECT t.user_id,
       CAST((SELECT count(*) FROM borrowers b WHERE b.user_id = t.user_id) AS BIGINT) AS borrowers_removed,
       CAST((SELECT count(*) FROM loans l WHERE l.user_id = t.user_id) AS BIGINT) AS loans_removed,
       CAST((SELECT count(*) FROM ledger x WHERE x.user_id = t.user_id) AS BIGINT) AS ledger_removed
FROM (SELECT DISTINCT user_id FROM tenants WHERE deleted_at IS NOT NULL) t
"""

SEED_OPENING_BALANCE_SQL = """
SELECT DISTINCT t.user_id, 'income' AS type, CAST(10000.00 AS DECIMAL(15,2)) AS amount,
       'Saldo inicial do sistema' AS description, DATE '2026-01-31' AS txn_date, 'Sistema' AS responsible
FROM tenants t WHERE NOT EXISTS (SELECT 1 FROM ledger x WHERE x.user_id = t.user_id)
"""

BACKFILL_DUE_DATES_SQL = """
SELECT loan_id, due_date AS old_due_date, CAST(start_date + INTERVAL 30 DAY AS DATE) AS due_date
FROM loans WHERE due_date IS NULL OR due_date <= start_date
"""


def _origination_sql(profile: str) -> str:
    rules = FLAT_REQUEST_RULES_SQL if profile == "flat" else MONTHLY_REQUEST_RULES_SQL
    recursive = "RECURSIVE " if profile == "flat" else ""
    decided = f"""
WITH {recursive}v AS (SELECT *, {rules} AS field FROM {PARSED_REQUESTS_SQL}),
f AS (SELECT v.*, min(CASE WHEN field IS NULL THEN seq END) OVER (PARTITION BY loan_id) AS first_ok,
             EXISTS (SELECT 1 FROM loans l WHERE l.loan_id = v.loan_id) AS stored,
             EXISTS (SELECT 1 FROM borrowers b WHERE b.user_id = v.user_id AND b.client_id = v.client_id)
               AS client_ok
      FROM v),
j AS (SELECT *, CASE WHEN field IS NOT NULL THEN field
                     WHEN stored OR first_ok < seq THEN 'loan_id.duplicate'
                     WHEN NOT client_ok THEN 'client_id.not_found' END AS pre FROM f)"""
    if profile == "monthly":
        return decided + """
SELECT seq, user_id, loan_id, pre IS NULL AS accepted, pre AS reject_reason FROM j
"""
    return decided + """,
c AS (SELECT user_id, sum(CASE WHEN type = 'income' THEN amount ELSE -amount END) AS cash
      FROM ledger GROUP BY user_id),
q AS (SELECT user_id, seq, CAST(a AS DECIMAL(15,2)) AS a,
             row_number() OVER (PARTITION BY user_id ORDER BY seq) AS n FROM j WHERE pre IS NULL),
fold(user_id, n, seq, ok, cash) AS (
  SELECT q.user_id, q.n, q.seq, q.a <= coalesce(c.cash, 0),
         coalesce(c.cash, 0) - CASE WHEN q.a <= coalesce(c.cash, 0) THEN q.a ELSE 0 END
  FROM q LEFT JOIN c ON c.user_id = q.user_id WHERE q.n = 1
  UNION ALL
  SELECT q.user_id, q.n, q.seq, q.a <= fold.cash,
         fold.cash - CASE WHEN q.a <= fold.cash THEN q.a ELSE 0 END
  FROM fold JOIN q ON q.user_id = fold.user_id AND q.n = fold.n + 1),
r AS (SELECT j.*, CASE WHEN pre IS NOT NULL THEN pre
                       WHEN NOT fold.ok THEN 'amount.insufficient_funds' END AS reason
      FROM j LEFT JOIN fold ON fold.user_id = j.user_id AND fold.seq = j.seq)
SELECT seq, user_id, loan_id, reason IS NULL AS accepted, reason AS reject_reason,
       CAST(CASE WHEN reason IS NULL THEN round(CAST(a AS DECIMAL(15,2)) * (100 + CAST(r AS DECIMAL(5,2)))
            * 0.01, 2) END AS DECIMAL(15,2)) AS final_amount
FROM r
"""


ORIGINATE_LOANS_MONTHLY_SQL = _origination_sql("monthly")
ORIGINATE_LOANS_FLAT_SQL = _origination_sql("flat")


def _insert_sql() -> str:
    keys = "['name', 'email', 'phone', 'document', 'address', 'notes']"
    fields = ", ".join(f"json_extract_string(body, '$.{k}') AS {k}"
                       for k in ("name", "email", "phone", "document", "address", "notes"))
    return f"""
WITH e AS (SELECT seq, user_id, record_id, body,
                  coalesce(json_valid(body) AND json_type(body) = 'OBJECT', false) AS parsed
           FROM record_changes WHERE op = 'insert' AND target = 'borrower'),
x AS (SELECT *, CASE WHEN parsed THEN list_filter(json_keys(body), lambda k: NOT list_contains({keys}, k)) END
                  AS unknown, {fields} FROM e),
v AS (SELECT *, {borrower_rules_sql()} AS field FROM x),
w AS (SELECT *, parsed AND field IS NULL AS fields_ok FROM v),
t AS (SELECT w.*,
             EXISTS (SELECT 1 FROM borrowers b WHERE b.client_id = w.record_id)
               OR EXISTS (SELECT 1 FROM e WHERE e.record_id = w.record_id AND e.seq < w.seq) AS id_taken,
             EXISTS (SELECT 1 FROM borrowers b WHERE b.document = w.document)
               OR EXISTS (SELECT 1 FROM w o WHERE o.fields_ok AND o.document = w.document AND o.seq < w.seq)
               AS doc_taken,
             EXISTS (SELECT 1 FROM borrowers b WHERE b.email = w.email)
               OR EXISTS (SELECT 1 FROM w o WHERE o.fields_ok AND o.email = w.email AND o.seq < w.seq)
               AS mail_taken
      FROM w),
r AS (SELECT *, CASE WHEN NOT parsed THEN 'body.malformed'
                     WHEN len(unknown) > 0 THEN unknown[1] || '.unknown'
                     WHEN field IS NOT NULL THEN field
                     WHEN id_taken THEN 'record_id.duplicate'
                     WHEN doc_taken THEN 'document.duplicate'
                     WHEN mail_taken THEN 'email.duplicate' END AS reason FROM t)
SELECT seq, user_id, record_id, reason IS NULL AS accepted, reason AS reject_reason FROM r
"""


INSERT_BORROWERS_SQL = _insert_sql()

def _amend_sql(reprice: bool = True) -> str:
    return f"""
WITH e AS (SELECT DISTINCT seq, user_id, record_id, body,
                  coalesce(json_valid(body) AND json_type(body) = 'OBJECT', false) AS parsed
           FROM record_changes WHERE op = 'update' AND target = 'loan'),
x AS (SELECT e.*, l.loan_id IS NOT NULL AS found,
             CASE WHEN parsed THEN list_filter(json_keys(body), lambda k: NOT list_contains(
                  ['amount', 'interest_rate', 'due_date', 'status', 'client_id', 'notes'], k)) END AS unknown,
             json_extract_string(body, '$.amount') AS b_amount,
             json_extract_string(body, '$.interest_rate') AS b_rate,
             json_extract_string(body, '$.due_date') AS b_due,
             json_extract_string(body, '$.status') AS b_status,
             json_extract_string(body, '$.client_id') AS b_client,
             json_extract_string(body, '$.notes') AS b_notes
      FROM e LEFT JOIN loans l ON l.user_id = e.user_id AND l.loan_id = e.record_id),
p AS (SELECT *, {number_sql('b_amount')} AS n_amount, {number_sql('b_rate')} AS n_rate, {date_sql('b_due')} AS n_due,
             CASE WHEN regexp_matches(b_client, '^\\s*(-?[0-9]+)\\s*$')
                  THEN TRY_CAST(trim(b_client) AS BIGINT) END AS n_client FROM x),
q AS (SELECT p.*, EXISTS (SELECT 1 FROM borrowers b WHERE b.user_id = p.user_id AND b.client_id = p.n_client)
                    AS client_ok FROM p),
r AS (SELECT *, CASE WHEN NOT found THEN 'record_id.not_found'
                     WHEN NOT parsed THEN 'body.malformed'
                     WHEN len(unknown) > 0 THEN unknown[1] || '.unknown'
                     WHEN b_amount IS NOT NULL AND (n_amount IS NULL OR n_amount <= 0
                          OR TRY_CAST(n_amount AS DECIMAL(15,2)) IS NULL) THEN 'amount.invalid'
                     WHEN b_rate IS NOT NULL AND (n_rate IS NULL OR n_rate < 0 OR n_rate > 999.99)
                          THEN 'interest_rate.invalid'
                     WHEN b_due IS NOT NULL AND n_due IS NULL THEN 'due_date.invalid'
                     WHEN b_status IS NOT NULL AND b_status NOT IN ('active', 'paid', 'overdue', 'cancelled')
                          THEN 'status.invalid'
                     WHEN b_client IS NOT NULL AND NOT client_ok THEN 'client_id.not_found' END AS reason
      FROM q),
g AS (SELECT user_id, record_id AS loan_id,
             arg_max(n_amount, seq) FILTER (WHERE n_amount IS NOT NULL) AS amount,
             arg_max(n_rate, seq) FILTER (WHERE n_rate IS NOT NULL) AS rate,
             arg_max(n_due, seq) FILTER (WHERE n_due IS NOT NULL) AS due,
             arg_max(b_status, seq) FILTER (WHERE b_status IS NOT NULL) AS status,
             arg_max(n_client, seq) FILTER (WHERE n_client IS NOT NULL) AS client,
             arg_max(b_notes, seq) FILTER (WHERE b_notes IS NOT NULL) AS notes
      FROM r WHERE reason IS NULL GROUP BY 1, 2),
m AS (SELECT l.loan_id, coalesce(g.client, l.client_id) AS client_id,
             CAST(coalesce(g.amount, l.amount) AS DECIMAL(15,2)) AS amount,
             CAST(coalesce(g.rate, l.interest_rate) AS DECIMAL(5,2)) AS interest_rate,
             coalesce(g.due, l.due_date) AS due_date, coalesce(g.status, l.status) AS status,
             coalesce(g.notes, l.notes) AS notes, l.final_amount AS stored_final
      FROM g JOIN loans l ON l.user_id = g.user_id AND l.loan_id = g.loan_id)
SELECT loan_id, client_id, amount, interest_rate,
       {"CAST(round(amount * (100 + interest_rate) * 0.01, 2) AS DECIMAL(15,2))" if reprice
        else "stored_final"} AS final_amount,
       due_date, status, notes
FROM m
"""


AMEND_LOANS_SQL = _amend_sql()
AMEND_LOANS_MONTHLY_SQL = _amend_sql(reprice=False)

ATTACH_DOCUMENTS_SQL = """
WITH u AS (SELECT DISTINCT * FROM uploads),
j AS (SELECT u.*, b.client_id IS NOT NULL AS found, coalesce(len(b.documents), 0) AS n,
             coalesce(list_contains(list_transform(b.documents, lambda x: x.uuid), u.uuid), false) AS held
      FROM u LEFT JOIN borrowers b ON b.user_id = u.user_id AND b.client_id = u.client_id),
k AS (SELECT *, found AND NOT held AS cand FROM j),
r AS (SELECT *, CASE WHEN NOT found THEN 'client_id.not_found'
                     WHEN held OR row_number() OVER (PARTITION BY user_id, client_id, uuid, cand ORDER BY seq) > 1
                     THEN 'uuid.duplicate' END AS reason FROM k)
SELECT seq, client_id, reason IS NULL AS accepted, reason AS reject_reason,
       CAST(CASE WHEN reason IS NULL THEN n - 1 + row_number() OVER (
            PARTITION BY user_id, client_id, reason IS NULL ORDER BY seq) END AS INTEGER) AS position
FROM r
"""

_FEED_KEYS = "['type', 'amount', 'description', 'category', 'date', 'client_id', 'loan_id']"
_FEED_PARSED = f"""
(SELECT seq, user_id, parsed, CASE WHEN parsed THEN body END AS body
 FROM (SELECT seq, user_id, body,
              coalesce(json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT',
                       false) AS parsed
       FROM (SELECT DISTINCT seq, user_id, body FROM ledger_feed)))
"""

PARSE_LEDGER_FEED_SQL = f"""
SELECT seq, user_id, parsed,
       {", ".join(f"CASE WHEN parsed THEN json_extract_string(body, '$.{k}') END AS {k}"
                  for k in ("type", "amount", "description", "category", "date", "client_id", "loan_id"))},
       CASE WHEN parsed THEN list_filter(json_keys(body), lambda k: NOT list_contains({_FEED_KEYS}, k)) END
         AS unknown_keys
FROM {_FEED_PARSED}
"""


def _ingest_sql() -> str:
    int_re = "'^\\s*(-?[0-9]+)\\s*$'"
    return f"""
WITH p AS (SELECT *, {", ".join(f"CASE WHEN parsed THEN json_extract_string(body, '$.{k}') END AS {k}"
                                  for k in ("type", "amount", "description", "category", "date",
                                            "client_id", "loan_id"))},
                  CASE WHEN parsed THEN list_filter(json_keys(body), lambda k: NOT list_contains({_FEED_KEYS}, k))
                  END AS unknown
           FROM {_FEED_PARSED}),
n AS (SELECT *, TRY_CAST({number_sql('amount')} AS DECIMAL(15,2)) AS n_amount, {date_sql('date')} AS n_date,
             CASE WHEN regexp_matches(client_id, {int_re}) THEN TRY_CAST(trim(client_id) AS BIGINT) END AS n_client,
             CASE WHEN regexp_matches(loan_id, {int_re}) THEN TRY_CAST(trim(loan_id) AS BIGINT) END AS n_loan
      FROM p),
r AS (SELECT *, CASE
        WHEN NOT parsed THEN 'body.malformed'
        WHEN len(unknown) > 0 THEN unknown[1] || '.unknown'
        WHEN type IS NULL THEN 'type.required'
        WHEN type NOT IN ('income', 'expense') THEN 'type.invalid'
        WHEN amount IS NULL THEN 'amount.required'
        WHEN n_amount IS NULL THEN 'amount.invalid'
        WHEN n_amount <= 0 THEN 'amount.positive'
        WHEN description IS NULL OR description = '' THEN 'description.required'
        WHEN length(description) NOT BETWEEN 3 AND 200 THEN 'description.length'
        WHEN category IS NULL OR category = '' THEN 'category.required'
        WHEN length(category) > 50 THEN 'category.length'
        WHEN date IS NULL THEN 'date.required'
        WHEN n_date IS NULL THEN 'date.invalid'
        WHEN client_id IS NOT NULL AND n_client IS NULL THEN 'client_id.invalid'
        WHEN client_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM borrowers b
             WHERE b.user_id = n.user_id AND b.client_id = n.n_client) THEN 'client_id.not_found'
        WHEN loan_id IS NOT NULL AND n_loan IS NULL THEN 'loan_id.invalid'
        WHEN loan_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM loans l
             WHERE l.user_id = n.user_id AND l.loan_id = n.n_loan) THEN 'loan_id.not_found' END AS reason
      FROM n)
SELECT seq, user_id, reason IS NULL AS accepted, reason AS reject_reason,
       CASE WHEN reason IS NULL THEN type END AS type,
       CASE WHEN reason IS NULL THEN n_amount END AS amount,
       CASE WHEN reason IS NULL THEN description END AS description,
       CASE WHEN reason IS NULL THEN category END AS category,
       CASE WHEN reason IS NULL THEN n_date END AS txn_date,
       CASE WHEN reason IS NULL THEN n_client END AS client_id,
       CASE WHEN reason IS NULL THEN n_loan END AS loan_id
FROM r
"""


INGEST_LEDGER_FEED_SQL = _ingest_sql()


REMOVE_DOCUMENTS_SQL = """
WITH r AS (SELECT DISTINCT seq, user_id, record_id AS client_id, body FROM record_changes
           WHERE op = 'delete' AND target = 'attachment'),
v AS (SELECT *, coalesce(json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT',
                         false) AS parsed FROM r),
p AS (SELECT user_id, client_id,
             json_extract_string(CASE WHEN parsed THEN body END, '$.uuid') AS k,
             TRY_CAST(json_extract_string(CASE WHEN parsed THEN body END, '$.position') AS INTEGER) AS pos
      FROM v),
e AS (SELECT b.user_id, b.client_id, u.i - 1 AS pos,
             coalesce(b.documents[u.i].uuid, b.documents[u.i].name) AS key
      FROM borrowers b, LATERAL (SELECT unnest(range(1, len(b.documents) + 1)) AS i) u
      WHERE len(b.documents) > 0),
hit AS (SELECT DISTINCT e.user_id, e.client_id, e.pos FROM e JOIN p
        ON p.user_id = e.user_id AND p.client_id = e.client_id AND (p.pos = e.pos OR p.k = e.key)),
g AS (SELECT e.user_id, e.client_id, count(h.pos) AS removed,
             coalesce(list(e.key ORDER BY e.pos) FILTER (WHERE h.pos IS NULL), []) AS remaining
      FROM e LEFT JOIN hit h ON h.user_id = e.user_id AND h.client_id = e.client_id AND h.pos = e.pos
      GROUP BY 1, 2)
SELECT client_id, CAST(removed AS INTEGER) AS removed, remaining AS remaining_keys FROM g WHERE removed > 0
"""
