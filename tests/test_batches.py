"""Batches against large tables, and edits whose price is too large, on made-up rows."""

from __future__ import annotations

import json

from builders import table
from loanlens.operators import lifecycle
from loanlens.operators.common import named_by
from test_plans import plan


def test_small_batch_does_not_shuffle_the_ledger(spark, tmp_path):
    rows = [{"txn_id": i, "user_id": "t", "type": "income", "amount": "1.00", "description": "x" * 50}
            for i in range(2000)]
    table(spark, "ledger", rows).write.parquet(str(tmp_path / "ledger"))
    table(spark, "record_changes", [{"seq": 1, "op": "delete", "target": "ledger", "user_id": "t", "record_id": 5}]
          ).write.parquet(str(tmp_path / "changes"))
    ledger, batch = (spark.read.parquet(str(tmp_path / n)) for n in ("ledger", "changes"))
    text = plan(named_by(ledger, batch, {"user_id": "user_id", "txn_id": "record_id"}))
    assert "BroadcastHashJoin" in text and "LeftSemi" in text and "hashpartitioning" not in text


def test_edits_with_a_price_too_large_are_refused(spark):
    loans = table(spark, "loans", [{"loan_id": i, "user_id": "t", "amount": "100.00", "interest_rate": "5.00",
                                    "final_amount": "105.00"} for i in (1, 2, 3)])
    borrowers = table(spark, "borrowers", [])
    edits = [(1, {"amount": "9999999999999.99"}), (1, {"amount": "200"}), (2, {"amount": "5000000000000"}),
             (2, {"interest_rate": "150"}), (2, {"notes": "n"}), (3, {"interest_rate": "10"})]
    batch = table(spark, "record_changes", [
        {"seq": i, "op": "update", "target": "loan", "user_id": "t", "record_id": loan, "body": json.dumps(body)}
        for i, (loan, body) in enumerate(edits)])
    decided = lifecycle.decide_loan_edits(batch, loans, borrowers, repriced=True)
    assert [r.reject_reason for r in decided.orderBy("seq").collect()] == [
        "amount.invalid", None, "amount.invalid", "amount.invalid", None, None]
    after = lifecycle.apply_field_edits(loans, decided, lifecycle.AMEND_FIELDS, "2026-01-31", reprice=True)
    assert [str(r.final_amount) for r in after.orderBy("loan_id").collect()] == ["210.00", "105.00", "110.00"]
