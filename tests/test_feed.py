"""Feed parsing and validation rules on hand-written lines.
Every feed line here is made up for the test."""

from __future__ import annotations

from decimal import Decimal

import pytest

from builders import table
from loanlens.operators.feed import parse_ledger_feed, validate_feed

LINES = {
    1: '{"type": "income", "amount": "1234.50", "description": "Aporte", "category": "Aporte", "date": "2025-03-01"}',
    2: '{"type": "income", "amount": "1.234,56", "description": "Aporte", "category": "Aporte", "date": "2025-03-01"}',
    3: '{"type": "income", "amount": 0.004, "description": "Aporte", "category": "Aporte", "date": "2025-03-01"}',
    4: '{"type": "income", "amount": 10, "description": "Aporte", "category": "Aporte", "date": "01/03/2025"}',
    5: '{"type": "", "amount": 10, "description": "Aporte", "category": "Aporte", "date": "2025-03-01"}',
    6: '{"type": "expense", "amount": 10, "description": "", "category": "Aporte", "date": "2025-03-01"}',
    7: '{"type": "expense", "amount": 10, "description": "Aporte", "category": "A", "date": "2025-03-01T10:00:00Z"}',
    8: '{"type": "expense", "amount": 10, "description": "Aporte", "obs": "x", "date": "2025-03-01"}',
    9: '{"type": "expense", "amount": 10, "description": "Ap',
    10: '{"type": "expense", "amount": 10, "description": "Aporte", "category": "A", "date": "2025-03-01", '
        '"client_id": "7"}',
    11: '{"type": "expense", "amount": 10, "description": "Aporte", "category": "A", "date": "2025-03-01", '
        '"client_id": 8}',
    12: '{"type": "expense", "amount": 10, "description": "Aporte", "category": "A", "date": "2025-03-01", '
        '"loan_id": "x1"}',
    13: '{"type": "expense", "amount": 10, "description": "Aporte", "category": "", "date": "2025-03-01"}',
}


def _feed(spark):
    rows = [{"seq": s, "user_id": "t1", "received_at": "2025-03-02T00:00:00Z", "body": b} for s, b in LINES.items()]
    rows.append(dict(rows[0]))  # a redelivered line
    return table(spark, "ledger_feed", rows)


def test_rules_in_order(spark):
    borrowers = table(spark, "borrowers", [{"client_id": 7, "user_id": "t1", "name": "A"}])
    loans = table(spark, "loans", [])
    got = {r.seq: r for r in validate_feed(_feed(spark), borrowers, loans).collect()}
    assert len(got) == len(LINES)
    reasons = {s: r.reject_reason for s, r in got.items()}
    assert reasons == {1: None, 2: "amount.invalid", 3: "amount.positive", 4: "date.invalid",
                       5: "type.invalid", 6: "description.required", 7: None, 8: "obs.unknown",
                       9: "body.malformed", 10: None, 11: "client_id.not_found", 12: "loan_id.invalid",
                       13: "category.required"}
    assert got[1].amount == Decimal("1234.50") and got[7].category == "A"
    assert got[7].txn_date.isoformat() == "2025-03-01" and got[10].client_id == 7
    assert got[9].type is None and got[9].amount is None


def test_parse_keeps_text_and_lists_unknown_keys(spark):
    got = {r.seq: r for r in parse_ledger_feed(_feed(spark)).collect()}
    assert got[1].amount == "1234.50" and got[4].amount == "10" and got[3].amount == "0.004"
    assert got[8].unknown_keys == ["obs"] and got[1].unknown_keys == []
    assert got[9].parsed is False and got[9].unknown_keys is None and got[9].type is None


def test_numbers_keep_the_text_of_the_body(spark):
    # Made-up bodies: numbers that a JSON parser would rewrite, and a text that looks like a member.
    bodies = {1: ('{"description": "a \\"amount\\": 7, b", "amount": 1.50}', "1.50"), 2: ('{"amount":1e3}', "1e3"),
              3: ('{"type": null, "amount" : 12345678901234567890.10 , "loan_id": 2}', "12345678901234567890.10"),
              4: ('{"amount": "1.50"}', "1.50"), 5: ('{"loan_id": 3}', None), 6: ('{"amount": -0}', "-0")}
    feed = table(spark, "ledger_feed", [{"seq": s, "user_id": "t1", "body": b} for s, (b, _) in bodies.items()])
    got = {r.seq: r.amount for r in parse_ledger_feed(feed).collect()}
    assert got == {s: text for s, (_, text) in bodies.items()}
