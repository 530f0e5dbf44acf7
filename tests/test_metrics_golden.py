"""Measures over a small single-book lender with known answers."""

from __future__ import annotations

from decimal import Decimal

from builders import golden_book
from loanlens.operators import attachments, metrics, pricing, reports


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_counts_balance_and_receivable(spark):
    borrowers, loans, ledger = golden_book(spark)
    counts = one(metrics.table_counts(borrowers, loans, ledger))
    assert (counts.total_clients, counts.total_loans, counts.total_movements) == (5, 5, 8)
    assert one(metrics.cash_balance(ledger)).cash_balance == Decimal("4500.00")
    assert one(metrics.total_receivable(loans)).total_receivable == Decimal("14410.00")


def test_statistics_and_dashboard(spark):
    borrowers, loans, ledger = golden_book(spark)
    stats = one(metrics.loan_statistics(loans))
    assert stats.total_loans == 5
    assert abs(stats.average_interest_rate - 6.40) < 1e-9
    assert stats.total_interest == Decimal("910.00")
    board = one(metrics.dashboard(borrowers, loans, ledger))
    assert board.interest_received == Decimal("0.00")
    assert board.average_active_rate == Decimal("6.40")
    assert board.cash_balance == Decimal("4500.00")


def test_row_counts_of_lists(spark):
    borrowers, loans, ledger = golden_book(spark)
    assert reports.borrowers_with_loans(borrowers, loans).count() == 5
    assert reports.cash_history(ledger).count() == 8
    assert attachments.list_documents(borrowers).count() == 7


def test_backfill_gives_start_plus_30(spark):
    _, loans, _ = golden_book(spark)
    fixed = {r.due_date.isoformat() for r in pricing.due_date_repairs(loans).collect()}
    assert fixed == {"2025-02-26"}


def test_empty_tables_give_no_tenant_rows(spark):
    borrowers, loans, ledger = golden_book(spark)
    none = ledger.limit(0)
    assert metrics.financial_summary(none).count() == 0
    assert metrics.category_summary(none).count() == 0
    assert metrics.cash_balance(none).count() == 0


def test_laws_between_measures(spark, sf_dir):
    from loanlens.sources.tables import read_table
    ledger = read_table(spark, sf_dir, "ledger")
    months = metrics.financial_summary(ledger).groupBy("user_id").agg({"net_amount": "sum"})
    balances = {r.user_id: r.cash_balance for r in metrics.cash_balance(ledger).collect()}
    assert {r[0]: r[1] for r in months.collect()} == balances
    closing = metrics.monthly_closing_balance(ledger)
    last = {r.user_id: r.closing_balance for r in closing.orderBy("month").collect()}
    assert last == balances
    overview = {r.user_id: r.total_income
                for r in metrics.ledger_overview(ledger, "2025-01-01", "2025-06-30").collect()}
    per_cat = metrics.category_summary(ledger, "2025-01-01", "2025-06-30").groupBy("user_id").agg(
        {"income": "sum"}).collect()
    for user_id, income in per_cat:
        assert overview[user_id] == income


def test_one_book_gives_one_row_of_zeros_when_empty(spark):
    borrowers, loans, ledger = golden_book(spark)
    nb, nl, nx = borrowers.limit(0), loans.limit(0), ledger.limit(0)
    one_book = ()
    assert one(metrics.cash_balance(nx, one_book)).cash_balance == Decimal("0.00")
    assert one(metrics.total_receivable(nl, one_book)).total_receivable == Decimal("0.00")
    assert one(metrics.interest_received(nl, one_book)).interest_received == Decimal("0.00")
    assert one(metrics.average_active_rate(nl, one_book)).average_active_rate == Decimal("0.00")
    counts = one(metrics.table_counts(nb, nl, nx, one_book))
    assert (counts.total_clients, counts.total_loans, counts.total_movements) == (0, 0, 0)
    board = one(metrics.dashboard(nb, nl, nx, by=one_book))
    assert board.total_loans == 0 and board.cash_balance == Decimal("0.00")
    summary = one(metrics.dashboard_summary(nb, nl, nx, by=one_book))
    assert summary.total_clients == 0 and summary.average_interest_rate == 0.0
    overview = one(metrics.ledger_overview(nx, by=one_book))
    assert overview.transaction_count == 0


def test_one_book_matches_single_tenant(spark):
    borrowers, loans, ledger = golden_book(spark)
    per_tenant = one(metrics.dashboard(borrowers, loans, ledger))
    whole = one(metrics.dashboard(borrowers, loans, ledger, by=()))
    assert tuple(per_tenant)[1:] == tuple(whole)
