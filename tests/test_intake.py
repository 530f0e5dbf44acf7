"""Borrower intake, cash movements, posting ids and the lending day, on made-up rows."""

from __future__ import annotations

import json
from decimal import Decimal

from pyspark.sql import functions as F

from builders import table
from loanlens.operators import intake, statements
from loanlens.operators.feed import new_postings
from loanlens.plans import changes


def _borrower(**fields):
    full = {"name": "Ana", "document": "111", "email": "a", "phone": "1", "address": "Rua A"}
    return json.dumps({k: v for k, v in (full | fields).items() if v is not None})


def test_flat_borrowers_are_checked_in_order(spark):
    bodies = [(10, _borrower()), (11, _borrower()), (12, _borrower(address=None)), (13, _borrower(name=5)),
              (14, _borrower(document="1" * 15)), (1, _borrower(document="222")), (15, "{broken"),
              (16, _borrower(document="900")), (12, _borrower(document="333")), (17, _borrower(phone=""))]
    batch = table(spark, "record_changes", [
        {"seq": i, "op": "insert", "target": "borrower", "user_id": "t", "record_id": key, "body": body}
        for i, (key, body) in enumerate(bodies)])
    stored = table(spark, "borrowers", [{"client_id": 1, "user_id": "t", "document": "900"}])
    decided = intake.decide_flat_borrowers(batch, stored)
    assert [r.reject_reason for r in decided.orderBy("seq").collect()] == [
        None, "document.duplicate", "address.required", "name.required", "document.length",
        "record_id.duplicate", "body.malformed", "document.duplicate", "record_id.duplicate", "phone.required"]
    new = intake.new_flat_borrowers(decided, "2026-01-31T00:00:00Z").collect()
    assert [(r.client_id, r.status, r.notes, r.documents) for r in new] == [(10, None, None, [])]


def _movements(spark, bodies):
    return table(spark, "ledger_feed", [
        {"seq": i + 1, "user_id": "t", "received_at": "2026-01-31T10:00:00Z", "body": body}
        for i, body in enumerate(bodies)])


def _move(amount="10.005", **fields):
    return json.dumps({"type": "income", "amount": amount, "description": " x ", "date": "2026-01-30T09:00"} | fields)


def test_cash_movements_read_four_fields(spark):
    feed = _movements(spark, [_move(category="ignored"), _move(type=""), _move(type="Income"), _move(amount="abc"),
                              _move(amount="99999999999999"), _move(amount="0.004"), _move(description=None),
                              _move(date="2026-02-30"), "[]"])
    rows = intake.decide_cash_movements(feed).orderBy("seq").collect()
    assert [r.reject_reason for r in rows] == [
        None, "type.required", "type.invalid", "amount.invalid", "amount.invalid", "amount.positive",
        "description.required", "date.invalid", "body.malformed"]
    assert (rows[0].amount, rows[0].description, str(rows[0].txn_date)) == (Decimal("10.01"), " x ", "2026-01-30")


def test_every_batch_is_posted_once(spark):
    ledger = table(spark, "ledger", [{"txn_id": 1, "user_id": "t", "amount": "5.00"}])
    posted = table(spark, "posted", [])
    first, second = ([_move("1.00"), _move("2.00")], [_move("3.00"), _move("2.00")])
    # The second batch repeats a row of the first, the fourth is the first with another name,
    # and the fifth is the second with a row more.
    batches = [("a", first, 2), ("b", second, 2), ("a", first, 0), ("c", first, 2), ("b", [*second, _move("9.00")], 1)]
    for name, bodies, added in batches:
        feed = _movements(spark, bodies)
        new = new_postings(intake.cash_postings(intake.decide_cash_movements(feed)), feed, name, posted, ledger,
                           "cash_movement").checkpoint()
        assert new.count() == added
        posted = posted.unionByName(new.select(*posted.columns)).checkpoint()
        # Posted rows may be edited or deleted afterwards.
        ledger = ledger.where("amount != 2").unionByName(new.select(*ledger.columns)).checkpoint()
    assert posted.select("txn_id").distinct().count() == posted.count() == 7


def test_link_needs_exactly_one_loan(spark):
    loans = table(spark, "loans", [
        {"loan_id": i, "user_id": "t", "client_id": c, "amount": a, "final_amount": "110.00",
         "start_date": "2026-01-01", "payment_date": "2026-01-20"}
        for i, c, a in ((1, 7, "100.00"), (2, 8, "50.00"), (3, 8, "50.00"))])
    borrowers = table(spark, "borrowers", [{"client_id": c, "user_id": "t", "name": n}
                                           for c, n in ((7, "Ana"), (8, "Bia "))])
    moves = [("expense", "100.00", "2026-01-01", "Empréstimo para cliente ID: 7"),
             ("expense", "50.00", "2026-01-01", "Empréstimo para cliente ID: 8"),
             ("income", "110.00", "2026-01-20", "Pagamento do empréstimo - Ana"),
             ("income", "110.00", "2026-01-20", "Pagamento do empréstimo - Bia"),
             ("income", "110.00", "2026-01-20", "Outro")]
    ledger = table(spark, "ledger", [{"txn_id": i, "user_id": "t", "type": t, "amount": a, "txn_date": d,
                                      "description": x} for i, (t, a, d, x) in enumerate(moves)])
    found = statements.link_flat_postings(ledger, loans, borrowers).orderBy("txn_id").collect()
    assert [(r.candidates, r.loan_id, r.client_id) for r in found] == [
        (1, 1, 7), (2, None, None), (1, 1, 7), (0, None, None)]


def test_lending_day_balances_and_posts_once(spark, small_dir):
    day = changes.run_lending_day(spark, small_dir)
    off = day.where(F.col("closing_cash") != F.col("opening_cash") + F.col("payments_received")
                    + F.col("net_movements") - F.col("amount_lent"))
    assert off.count() == 0
    assert day.agg(F.sum("loans_made")).first()[0] > 0
    run_dir = day.inputFiles()[0].rsplit("/outcome.parquet", 1)[0]
    again = changes.run_lending_day(spark, run_dir, batch_dir=small_dir)
    same = again.where((F.col("closing_cash") == F.col("opening_cash")) & (F.col("loans_made") == 0))
    assert same.count() == again.count() == day.count()
    closing = {r.user_id: r.closing_cash for r in day.collect()}
    assert {r.user_id: r.opening_cash for r in again.collect()} == closing
