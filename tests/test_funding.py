"""In-order funding against a plain sequential fold."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest

from loanlens.operators import lifecycle
from builders import table


def sequential(requests, opening):
    """requests: (user_id, seq, amount); opening: {user_id: cash}."""
    cash = dict(opening)
    out = {}
    for user_id, seq, amount in sorted(requests, key=lambda r: (r[0], r[1])):
        left = cash.get(user_id, Decimal("0"))
        ok = amount <= left
        if ok:
            cash[user_id] = left - amount
        out[seq] = (ok, cash.get(user_id, left))
    return out


def test_example_accept_refuse_accept(spark):
    ledger = table(spark, "ledger", [{"txn_id": 1, "user_id": "t1", "type": "income", "amount": "100.00",
                                      "description": "abc", "txn_date": "2025-01-01"}])
    requests = table(spark, "loan_requests", [
        {"user_id": "t1", "seq": s, "loan_id": s, "amount": a} for s, a in ((1, "80"), (2, "50"), (3, "20"))])
    got = {r.seq: (r.accepted, r.cash_after) for r in lifecycle.check_funding(requests, ledger).collect()}
    assert got == {1: (True, Decimal("20.00")), 2: (False, Decimal("20.00")), 3: (True, Decimal("0.00"))}
