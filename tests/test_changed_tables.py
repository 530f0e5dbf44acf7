"""Edits, deletions and appends cost the files they touch, and streams follow them."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from builders import table
from loanlens.operators import metrics
from loanlens.plans import changes, streams
from loanlens.plans.snapshots import FAN_IN, Run
from loanlens.sources.tables import read_book, read_table, table_paths
from test_snapshots import _newest_run, _rows


def _ledger_folder(spark, folder, rows_per_file, n_files):
    for i in range(n_files):
        rows = [{"txn_id": i * rows_per_file + j, "user_id": f"t{j % 3}", "type": "income" if j % 4 else "expense",
                 "amount": f"{i + j}.50", "description": "x", "txn_date": f"2025-0{1 + j % 9}-01"} for j in range(rows_per_file)]
        table(spark, "ledger", rows).coalesce(1).write.mode("append").parquet(f"{folder}/ledger.parquet")


def _deletion(spark, folder, *ids):
    table(spark, "record_changes", [{"seq": i, "op": "delete", "target": "ledger", "user_id": f"t{x % 10 % 3}", "record_id": x}
                                    for i, x in enumerate(ids)]).write.mode("overwrite").parquet(f"{folder}/record_changes.parquet")
    return folder


def test_deleting_one_row_leaves_other_files_alone(spark, tmp_path):
    book = str(tmp_path / "a book, with odd %20 name")
    _ledger_folder(spark, book, 10, 5)
    before = {f for f in os.listdir(f"{book}/ledger.parquet") if f.startswith("part-")}
    out = changes.delete_ledger_entries(spark, book, batch_dir=_deletion(spark, str(tmp_path / "one"), 23))
    assert [r.accepted for r in out.collect()] == [True]
    first = _newest_run(spark, "delete_ledger_entries")
    paths = table_paths(spark, first, "ledger")
    kept = {os.path.basename(p) for p in paths if "part-" in p}
    assert len(kept) == 4 and kept < before and len(paths) == 5
    assert {r.txn_id for r in read_table(spark, first, "ledger").collect()} == set(range(50)) - {23}
    # Another deletion, from the rewritten file and from an untouched one.
    changes.delete_ledger_entries(spark, first, batch_dir=_deletion(spark, str(tmp_path / "two"), 24, 31))
    second = _newest_run(spark, "delete_ledger_entries")
    assert {r.txn_id for r in read_table(spark, second, "ledger").collect()} == set(range(50)) - {23, 24, 31}
    assert len([p for p in table_paths(spark, second, "ledger") if os.path.basename(p) in before]) == 3
    # A request that names no row changes no file.
    changes.delete_ledger_entries(spark, second, batch_dir=_deletion(spark, str(tmp_path / "none"), 999))
    assert table_paths(spark, _newest_run(spark, "delete_ledger_entries"), "ledger") == table_paths(spark, second, "ledger")


def test_many_appends_keep_few_paths(spark, tmp_path):
    book = str(tmp_path / "book")
    _ledger_folder(spark, book, 4, 1)
    appends = FAN_IN * FAN_IN // 4
    for i in range(appends):
        run = Run(spark, "append", book)
        run.append_table("ledger", table(spark, "ledger", [{"txn_id": 100 + i, "user_id": "t0", "type": "income", "amount": "1.00"}]))
        book = run.commit()
    assert len(table_paths(spark, book, "ledger")) < 2 * FAN_IN
    assert sorted(r.txn_id for r in read_table(spark, book, "ledger").collect()) == [*range(4), *range(100, 100 + appends)]


BATCH_QUERIES = {
    streams.stream_cash_balance: lambda book: metrics.cash_balance(book.ledger),
    streams.stream_financial_summary: lambda book: metrics.financial_summary(book.ledger),
    streams.stream_monthly_closing_balance: lambda book: metrics.monthly_closing_balance(book.ledger),
    streams.stream_dashboard: lambda book: metrics.dashboard(book.borrowers, book.loans, book.ledger),
}


@pytest.mark.parametrize("stream", BATCH_QUERIES, ids=lambda job: job.__name__)
def test_resumed_streams_equal_batch_queries_after_any_job(spark, small_dir, tmp_path, stream):
    run_dir, book = str(tmp_path / "run"), small_dir
    jobs = (None, changes.delete_ledger_entries, changes.apply_loan_payments, changes.apply_record_updates,
            changes.amend_loans_monthly, changes.delete_loans_monthly, changes.purge_tenants)
    for job in jobs:
        if job is not None:
            batch = {} if job is changes.purge_tenants else {"batch_dir": small_dir}
            job(spark, book, **batch)
            book = _newest_run(spark, job.__name__)
        expected = BATCH_QUERIES[stream](read_book(spark, book))
        assert _rows(stream(spark, book, run_dir).select(*expected.columns)) == _rows(expected)
    # It went on in one place all along, and read the whole table once.
    assert not [f for f in os.listdir(run_dir) if f.startswith("restart")]
    first, *later = (open(f"{run_dir}/checkpoint/sources/0/{i}").read()
                     for i in range(len([f for f in os.listdir(f"{run_dir}/checkpoint/sources/0") if f.isdigit()])))
    assert "/ledger.parquet" in first and later and not any("/ledger.parquet" in text for text in later)


def test_stream_starts_again_where_a_snapshot_does_not_follow(spark, small_dir, tmp_path):
    run_dir = str(tmp_path / "run")
    changes.delete_ledger_entries(spark, small_dir)
    one = _newest_run(spark, "delete_ledger_entries")
    changes.apply_loan_payments(spark, small_dir)
    other = _newest_run(spark, "apply_loan_payments")
    for book in (one, other, small_dir, other):
        expected = metrics.cash_balance(read_table(spark, book, "ledger"))
        assert _rows(streams.stream_cash_balance(spark, book, run_dir)) == _rows(expected)


def test_a_rerun_posts_nothing_even_after_edits(spark, small_dir, tmp_path):
    changes.insert_cash_movements(spark, small_dir)
    first = _newest_run(spark, "insert_cash_movements")
    made = read_table(spark, first, "ledger").where(F.col("responsible") == "Usuário").where("txn_id > 1000000000")
    victim = made.orderBy("txn_id").first()
    table(spark, "record_changes", [{"seq": 1, "op": "delete", "target": "ledger", "user_id": victim.user_id,
                                     "record_id": victim.txn_id}]).write.parquet(str(tmp_path / "batch" / "record_changes.parquet"))
    changes.delete_ledger_entries(spark, first, batch_dir=str(tmp_path / "batch"))
    edited = _newest_run(spark, "delete_ledger_entries")
    changes.insert_cash_movements(spark, edited, batch_dir=small_dir)
    again = _newest_run(spark, "insert_cash_movements")
    assert read_table(spark, again, "ledger").count() == read_table(spark, edited, "ledger").count()
    # The same rows as another batch are all posted once more.
    changes.insert_cash_movements(spark, again, batch_dir=small_dir, batch_id="the day after")
    ledger = read_table(spark, _newest_run(spark, "insert_cash_movements"), "ledger")
    assert ledger.count() == read_table(spark, again, "ledger").count() + made.count()
    assert ledger.count() == ledger.select("txn_id").distinct().count()
