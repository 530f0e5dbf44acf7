"""Number, date and JSON texts at the edge of what the rules allow."""

from __future__ import annotations

from decimal import Decimal
from loanlens.operators import lifecycle
from loanlens.plans import book, changes
from loanlens.sources.tables import read_table
from builders import table
from test_snapshots import _newest_run


def test_requests_too_large_to_store_are_refused(spark):
    borrowers = table(spark, "borrowers", [{"client_id": 1, "user_id": "t", "name": "Ana"}])
    requests = table(spark, "loan_requests", [
        {"user_id": "t", "seq": 1, "loan_id": 1, "client_id": 1, "amount": "99999999999999999", "interest_rate": "1",
         "start_date": "2025-01-01", "due_date": "2025-02-01"}])
    empty = [table(spark, name, []) for name in ("loans", "ledger")]
    for profile, reason in (("flat", "amount.insufficient_funds"), ("monthly", "amount.invalid")):
        row = lifecycle.decide_originations(requests, borrowers, *empty, profile).first()
        assert (row.accepted, row.reject_reason) == (False, reason)


def test_csv_keeps_line_breaks_and_quotes(spark, tmp_path):
    texts = ["two\nlines", 'a "quoted", text', "plain"]
    rows = [{"txn_id": i, "user_id": "t", "type": "income", "amount": "1.00", "description": text, "txn_date": "2025-02-01"}
            for i, text in enumerate(texts)]
    for name, content in (("borrowers", []), ("loans", []), ("ledger", rows)):
        table(spark, name, content).write.parquet(f"{tmp_path}/{name}.parquet")
    assert sorted(r["Descrição"] for r in book.export_ledger_csv(spark, str(tmp_path)).collect()) == sorted(texts)


def test_an_edit_of_the_notes_leaves_the_ledger_alone(spark, tmp_path):
    loans = [{"loan_id": i, "user_id": "t", "client_id": 1, "amount": "100.00", "interest_rate": "1.00", "status": "active"} for i in (1, 2)]
    ledger = [{"txn_id": i, "user_id": "t", "type": "expense", "amount": "130.00", "loan_id": i} for i in (1, 2)]
    edits = [{"seq": 1, "user_id": "t", "op": "update", "target": "loan", "record_id": 1, "body": '{"notes":"called"}'},
             {"seq": 2, "user_id": "t", "op": "update", "target": "loan", "record_id": 2, "body": '{"amount":90}'}]
    for name, rows in (("borrowers", [{"client_id": 1, "user_id": "t"}]), ("loans", loans), ("ledger", ledger), ("record_changes", edits)):
        table(spark, name, rows).write.parquet(f"{tmp_path}/{name}.parquet")
    changes.amend_loans_monthly(spark, str(tmp_path))
    after = read_table(spark, _newest_run(spark, "amend_loans_monthly"), "ledger")
    assert {r.txn_id: r.amount for r in after.collect()} == {1: Decimal("130.00"), 2: Decimal("90.00")}
