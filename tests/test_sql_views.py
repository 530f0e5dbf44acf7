"""The book as SQL users see it."""

from __future__ import annotations

from decimal import Decimal

import pytest

from loanlens.operators import metrics, reports
from loanlens.plans import book
from loanlens.plans.analytics import AS_OF
from loanlens.sources.tables import read_book
from test_snapshots import _rows


def test_views_equal_their_queries(spark, small_dir):
    stored = read_book(spark, small_dir)
    expected = {
        "borrowers": stored.borrowers, "loans": stored.loans, "ledger": stored.ledger,
        "loans_report": reports.loans_report(stored.loans, stored.borrowers),
        "overdue_loans": reports.overdue_loans(stored.loans, stored.borrowers, AS_OF),
        "dashboard_summary": metrics.dashboard_summary(stored.borrowers, stored.loans, stored.ledger),
        "financial_summary": metrics.financial_summary(stored.ledger),
    }
    assert set(book.register_sql(spark, small_dir)) == set(expected)
    for name, df in expected.items():
        found = spark.sql(f"SELECT * FROM {name}")
        assert found.columns == df.columns and _rows(found) == _rows(df), name


@pytest.mark.parametrize("amount, rate, start, end, total", [
    ("1000.00", "5.00", "2025-01-15", "2025-03-15", "1100.00"),
    ("1000.00", "5.00", "2025-01-31", "2025-02-01", "1050.00"),  # calendar months count, not days
    ("1000.00", "5.00", "2025-01-01", "2025-01-31", "1000.00"),
    ("333.33", "3.33", "2024-12-01", "2025-01-01", "344.43"),
    ("100.00", "0.00", "2020-01-01", "2025-01-01", "100.00"),
])
def test_loan_total_function(spark, small_dir, amount, rate, start, end, total):
    book.register_sql(spark, small_dir)
    found = spark.sql(f"SELECT calculate_loan_total({amount}, {rate}, DATE '{start}', DATE '{end}')").first()[0]
    assert found == Decimal(total)


def test_overdue_totals_per_tenant(spark, small_dir):
    found = {r.user_id: r for r in book.register_sql_views(spark, small_dir).collect()}
    stored = read_book(spark, small_dir)
    overdue = reports.overdue_loans(stored.loans, stored.borrowers, AS_OF).collect()
    assert set(found) == {r.user_id for r in overdue}
    for user_id, row in found.items():
        mine = [r for r in overdue if r.user_id == user_id]
        assert (row.overdue_loans, row.total_due) == (len(mine), sum(r.total_amount for r in mine))
