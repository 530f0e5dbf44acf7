"""Upkeep of books on small made-up tables, and the snapshots that it publishes."""

from __future__ import annotations

from decimal import Decimal as D

from pyspark.sql import functions as F

from builders import table
from loanlens.functions.money import monthly_total, month_count, owed
from loanlens.operators import metrics, upkeep
from loanlens.plans import upkeep as jobs
from loanlens.plans.snapshots import Run
from loanlens.sources.tables import read_book, read_table
from test_snapshots import _newest_run, _rows

NOW = "2026-01-31T00:00:00Z"


def test_ledger_changes(spark):
    row = {"user_id": "t", "type": "income", "amount": "10.00", "description": "x", "updated_at": "2025-01-01T00:00:00Z"}
    earlier = table(spark, "ledger", [row | {"txn_id": i} for i in (1, 2, 3, 4)])
    later = table(spark, "ledger", [row | {"txn_id": 1, "updated_at": NOW}, row | {"txn_id": 2, "type": "expense", "description": "X"},
                                    row | {"txn_id": 3, "category": "c"}, row | {"txn_id": 5, "type": "expense"}])
    found = upkeep.ledger_changes(earlier, later).orderBy("txn_id").collect()
    assert [(r.txn_id, r.change, r.changed_columns, r.cash_effect) for r in found] == [
        (2, "changed", ["description", "type"], D("-20.00")), (3, "changed", ["category"], D("0.00")),
        (4, "removed", None, D("-10.00")), (5, "added", None, D("-10.00"))]


def test_missing_postings_are_found_and_restored_once(spark, tmp_path):
    start, paid = "2025-01-10", "2025-03-01"
    flat = {"user_id": "t", "client_id": 7, "start_date": start, "final_amount": "11.00", "status": "active"}
    monthly = {"user_id": "t", "client_id": 7, "start_date": start, "status": "paid", "payment_amount": "12.00", "payment_date": paid}
    loans = [flat | {"loan_id": i, "amount": a} for i, a in ((1, "10.00"), (2, "20.00"), (3, "20.00"), (4, "30.00"))]
    loans += [monthly | {"loan_id": 5, "amount": "10.00"}, monthly | {"loan_id": 6, "amount": "10.00", "payment_amount": None},
              monthly | {"loan_id": 7, "amount": "10.00", "status": "active"}, flat | {"loan_id": 8, "amount": "9.00", "client_id": None}]
    spent = {"user_id": "t", "type": "expense", "txn_date": start}
    # One posting of 20 serves loan 2; the one of 99 serves the first loan left, which is loan 1.
    ledger = [spent | {"txn_id": 1, "amount": "20.00", "description": "Empréstimo para cliente ID: 7"},
              spent | {"txn_id": 2, "amount": "99.00", "description": "Empréstimo para cliente ID: 7 (parcial)"},
              spent | {"txn_id": 3, "amount": "20.00", "description": "Empréstimo para cliente ID: 77"},
              {"txn_id": 4, "user_id": "t", "type": "income", "amount": "10.00", "loan_id": 7, "txn_date": start, "description": "x"}]
    for name, rows in (("loans", loans), ("ledger", ledger), ("borrowers", [{"client_id": 7, "user_id": "t", "name": "Ana"}])):
        table(spark, name, rows).write.parquet(f"{tmp_path}/{name}.parquet")
    found = jobs.restore_missing_postings(spark, str(tmp_path)).orderBy("loan_id", "kind").collect()
    assert [(r.loan_id, r.kind, r.type, str(r.amount)) for r in found] == [
        (3, "disbursement", "expense", "20.00"), (4, "disbursement", "expense", "30.00"), (5, "disbursement", "income", "10.00"),
        (5, "repayment", "expense", "12.00"), (6, "disbursement", "income", "10.00")]
    book = _newest_run(spark, "restore_missing_postings")
    new = read_table(spark, book, "ledger").where("txn_id > 4").orderBy("loan_id", "amount").collect()
    assert [(r.description, r.category, r.loan_id) for r in new] == [
        ("Empréstimo para cliente ID: 7", None, None), ("Empréstimo para cliente ID: 7", None, None),
        ("Empréstimo para Ana", "Empréstimos", 5), ("Pagamento do empréstimo - Ana", "Pagamentos", 5), ("Empréstimo para Ana", "Empréstimos", 6)]
    assert jobs.restore_missing_postings(spark, book).count() == 0


def test_borrowers_of_one_person_are_merged(spark, tmp_path):
    def person(i, document, email, *keys, user="t"):
        return {"client_id": i, "user_id": user, "name": f"P{i}", "document": document, "email": email,
                "documents": [{"uuid": k, "name": f"{k or i}.pdf", "size": None, "type": None, "cdn_url": None, "uploaded_at": None,
                               "is_local": None} for k in keys] or None}

    people = [person(1, "111.222.333-44", "a@example.com", "k1", "k1"), person(2, "11122233344", " B@Example.com", "k1", "k2", user="u"),
              person(3, "999", " b@example.com ", "k2", "k3"), person(4, "999", "no mail"), person(5, "999", "no mail"),
              person(6, "55566677788", "c@example.com"), person(7, "555 666 777 88 ", "d@example.com", "k9")]
    loans = [{"loan_id": i, "user_id": u, "client_id": c} for i, (u, c) in enumerate([("u", 2), ("t", 2), ("t", 3), ("t", 1)])]
    ledger = [{"txn_id": i, "user_id": "t", "client_id": c} for i, c in enumerate([3, 3, None, 7])]
    for name, rows in (("borrowers", people), ("loans", loans), ("ledger", ledger)):
        table(spark, name, rows).write.parquet(f"{tmp_path}/{name}.parquet")
    found = jobs.merge_duplicate_borrowers(spark, str(tmp_path)).orderBy("client_id").collect()
    assert [tuple(r) for r in found] == [(2, "u", 1, 1, 0), (3, "t", 1, 1, 2), (7, "t", 6, 0, 1)]
    book = read_book(spark, _newest_run(spark, "merge_duplicate_borrowers"))
    kept = {r.client_id: [d.uuid for d in r.documents or []] for r in book.borrowers.collect()}
    assert kept == {1: ["k1", "k1", "k2", "k3"], 4: [], 5: [], 6: ["k9"]}
    assert [(r.user_id, r.client_id) for r in book.loans.orderBy("loan_id").collect()] == [("t", 1), ("t", 2), ("t", 1), ("t", 1)]
    assert [r.client_id for r in book.ledger.orderBy("txn_id").collect()] == [1, 1, None, 6]


def test_moved_books_keep_rows_amounts_and_debts(spark, small_dir):
    before = read_book(spark, small_dir)
    moved = jobs.move_books_to_monthly(spark, small_dir)
    after = read_book(spark, _newest_run(spark, "move_books_to_monthly"))
    lenders = {r.user_id for r in before.loans.where("final_amount IS NOT NULL").select("user_id").distinct().collect()}
    theirs = F.col("user_id").isin(lenders)
    assert _rows(after.ledger.select("txn_id", "amount", "txn_date", "description")) == _rows(before.ledger.select("txn_id", "amount", "txn_date", "description"))
    assert moved.count() == before.ledger.where(theirs).count() > 0
    for name, rows in after.tables().items():
        assert _rows(rows.where(~theirs)) == _rows(before.tables()[name].where(~theirs)), name
    owing = before.loans.where(theirs & (F.col("status") == "active")).select("loan_id", owed())
    for day in ("2025-06-30", "2027-01-01"):
        payoff = monthly_total("amount", "interest_rate", month_count("start_date", F.lit(day).cast("date")))
        assert _rows(after.loans.where(theirs & (F.col("status") == "active")).select("loan_id", payoff)) == _rows(owing)
    assert after.loans.where(theirs & (F.col("final_amount").isNotNull() | F.col("due_date").isNull())).count() == 0
    assert after.borrowers.where(theirs & F.col("status").isNull()).count() == 0


def test_vintages_by_hand(spark):
    loan = {"user_id": "t", "amount": "100.00", "status": "active"}
    loans = table(spark, "loans", [
        loan | {"loan_id": 1, "start_date": "2025-10-31", "status": "paid", "payment_date": "2025-12-01", "payment_amount": "110.00"},
        loan | {"loan_id": 2, "start_date": "2025-10-01", "payment_date": "2025-09-15", "final_amount": "0"},
        loan | {"loan_id": 3, "start_date": "2025-10-02", "status": "paid"},
        loan | {"loan_id": 4, "start_date": "2025-12-31", "status": "paid", "payment_date": "2026-01-05"},
        loan | {"loan_id": 5, "start_date": "2026-01-01"}])
    found = metrics.loan_vintages(loans, "2025-12-31").orderBy("cohort", "age").collect()
    assert [(str(r.cohort), r.age, r.loans, r.closed_loans, str(r.received), r.received_share) for r in found] == [
        ("2025-10-01", 0, 3, 0, "100.00", 100 / 300), ("2025-10-01", 1, 3, 0, "100.00", 100 / 300),
        ("2025-10-01", 2, 3, 1, "210.00", 210 / 300), ("2025-12-01", 0, 1, 0, "0.00", 0.0)]
