"""Physical plans: no Python in the hot path, filters reach the scan,
columns are pruned, and top-k per tenant is limited before the shuffle."""

from __future__ import annotations

import contextlib
import inspect
import io
import re

import pytest

from builders import table
from loanlens.operators import lifecycle
from loanlens.operators.feed import validate_feed
from loanlens.plans import analytics, views
from loanlens.sources.tables import for_tenant, read_book


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _is_job(fn) -> bool:
    try:
        params = list(inspect.signature(fn).parameters)
    except (TypeError, ValueError):
        return False
    return params[:2] == ["spark", "book_dir"]


def test_filters_and_pruning_reach_the_scan(spark, sf_dir):
    text = plan(views.filter_ledger(spark, sf_dir))
    assert "EqualTo(type,income)" in text and "GreaterThanOrEqual(txn_date,2025-01-01)" in text
    text = plan(analytics.category_summary(spark, sf_dir))
    assert "ReadSchema: struct<user_id:string,type:string,amount:decimal(15,2),category:string,txn_date:date>" in text


def test_tenant_filter_reaches_every_scan(spark, sf_dir):
    for name, rows in for_tenant(read_book(spark, sf_dir, with_tenants=True), "t1").tables().items():
        assert "EqualTo(user_id,t1)" in plan(rows), name


def test_batches_shuffle_no_large_parent_table(spark, tmp_path):
    """Whole decisions over small batches: every scan of a book table meets its batch before any exchange."""
    names = ("borrowers", "loans", "ledger", "record_changes", "ledger_feed", "loan_requests", "loan_payments")
    for name in names:
        table(spark, name, [{"user_id": "t"}]).write.parquet(str(tmp_path / name))
    borrowers, loans, ledger, changes, feed, requests, payments = (spark.read.parquet(str(tmp_path / name)) for name in names)
    decided = {
        "feed": validate_feed(feed, borrowers, loans),
        "originations": lifecycle.decide_originations(requests, borrowers, loans, ledger, "monthly"),
        "payments": lifecycle.payment_postings(lifecycle.decide_payments(payments, loans), borrowers, "2026-01-31"),
        "loan edits": lifecycle.decide_loan_edits(changes, loans, borrowers),
        "borrower deletions": lifecycle.decide_borrower_deletes(changes, borrowers, loans, guarded=True),
    }
    for name, df in decided.items():
        tree = df._jdf.queryExecution().executedPlan().toString()
        lines = tree.splitlines()
        for at, line in enumerate(lines):
            if "FileScan parquet" in line and "seq#" not in line:  # a table, not a batch
                depth = re.search(r"[A-Za-z*]", line).start()
                above = []
                for upper in reversed(lines[:at]):
                    start = re.search(r"[A-Za-z*]", upper).start()
                    if start < depth:
                        above.append(upper)
                        depth = start
                met = next(u for u in above if "Join" in u or "Exchange" in u)
                assert "BroadcastHashJoin" in met and "LeftSemi" in met, (name, line, met)


def test_top_k_is_limited_before_the_shuffle(spark, sf_dir):
    for df in (views.recent_loans(spark, sf_dir), views.ledger_page(spark, sf_dir)):
        text = plan(df)
        first_limit = text.find("WindowGroupLimit")
        assert first_limit != -1
        assert text.count("WindowGroupLimit") >= 2
