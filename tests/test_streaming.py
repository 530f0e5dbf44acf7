"""Streams equal their batch versions, however rows arrive and across a restart."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from loanlens.operators import metrics
from loanlens.operators.feed import validate_feed
from loanlens.plans import streams as stream_jobs
from loanlens.session import output_root
from loanlens.sources.tables import read_book, read_table
from loanlens.streaming import ledger_streams as streams
from oracle import norm


def _rows(df):
    return sorted(tuple(norm(v) for v in r) for r in df.collect())


def _land(df, folder, parts):
    """Write ``df`` as ``parts`` separate files, one call each, in arrival order."""
    ordered = df.withColumn("__part", F.abs(F.xxhash64(*df.columns)) % parts)
    for i in range(parts):
        ordered.where(F.col("__part") == i).drop("__part").coalesce(1).write.mode("append").parquet(folder)


def test_balance_and_months_survive_restart(spark, sf_dir):
    ledger = read_table(spark, sf_dir, "ledger")
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    landing, out, ckpt = (os.path.join(scratch, n) for n in ("landing", "out", "ckpt"))
    first, second = ledger.randomSplit([0.6, 0.4], seed=7)
    _land(first, landing, 3)
    streams.run_cash_balance(spark, landing, out, ckpt, max_files=1)
    # Stop, more files land (back-dated rows among them), then restart.
    _land(second, landing, 2)
    balances = streams.run_cash_balance(spark, landing, out, ckpt, max_files=1)
    assert _rows(balances) == _rows(metrics.cash_balance(ledger))

    m_out, m_ckpt = os.path.join(scratch, "m_out"), os.path.join(scratch, "m_ckpt")
    months = streams.run_monthly_summary(spark, landing, m_out, m_ckpt, max_files=2)
    assert _rows(months) == _rows(metrics.financial_summary(ledger))


def test_dashboard_stream_equals_batch(spark, sf_dir):
    from loanlens.sources.tables import table_path
    ledger = read_table(spark, sf_dir, "ledger")
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    landing = os.path.join(scratch, "landing")
    _land(ledger, landing, 3)
    board = streams.run_dashboard(spark, landing, [table_path(sf_dir, "borrowers")],
                                  [table_path(sf_dir, "loans")], os.path.join(scratch, "out"),
                                  os.path.join(scratch, "ckpt"), max_files=1)
    batch = metrics.dashboard(read_table(spark, sf_dir, "borrowers"), read_table(spark, sf_dir, "loans"),
                              ledger)
    assert _rows(board.select(*batch.columns)) == _rows(batch)


def test_feed_redelivery_in_later_batch_is_ignored(spark, sf_dir):
    from loanlens.sources.tables import table_path
    feed = read_table(spark, sf_dir, "ledger_feed")
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    landing = os.path.join(scratch, "landing")
    _land(feed, landing, 2)
    borrowers, loans = [table_path(sf_dir, "borrowers")], [table_path(sf_dir, "loans")]
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    streams.run_feed_ingest(spark, landing, borrowers, loans, out, ckpt, max_files=1)
    # The same lines are delivered again after a restart.
    _land(feed.limit(300), landing, 1)
    got = streams.run_feed_ingest(spark, landing, borrowers, loans, out, ckpt, max_files=1)
    expected = validate_feed(feed, read_table(spark, sf_dir, "borrowers"), read_table(spark, sf_dir, "loans"))
    assert got.count() == expected.count()
    assert _rows(got) == _rows(expected.select(*got.columns))
    postings = spark.read.parquet(os.path.join(out, "ledger"))
    assert postings.count() == postings.select("txn_id").distinct().count()


def test_streamed_closing_balances_equal_batch(spark, sf_dir):
    got = stream_jobs.stream_monthly_closing_balance(spark, sf_dir)
    expected = metrics.monthly_closing_balance(read_table(spark, sf_dir, "ledger"))
    assert _rows(got) == _rows(expected)


def _newest_snapshot(spark, job):
    folder = output_root(spark).removeprefix("file:") + "/" + job
    runs = [os.path.join(folder, run) for run in os.listdir(folder)]
    return max((run for run in runs if os.path.exists(os.path.join(run, "_manifest"))), key=os.path.getmtime)


def test_streams_go_on_with_the_next_snapshot(spark, small_dir):
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    jobs = {stream_jobs.stream_cash_balance: lambda book: metrics.cash_balance(book.ledger),
            stream_jobs.stream_dashboard: lambda book: metrics.dashboard(book.borrowers, book.loans, book.ledger)}
    for job in jobs:
        job(spark, small_dir, os.path.join(scratch, job.__name__))
    stream_jobs.stream_ingest_ledger_feed(spark, small_dir)
    snapshot = _newest_snapshot(spark, "stream_ingest_ledger_feed")
    book = read_book(spark, snapshot)
    added = book.ledger.count() - read_table(spark, small_dir, "ledger").count()
    assert added == validate_feed(read_table(spark, small_dir, "ledger_feed"), book.borrowers,
                                  book.loans).where("accepted").count() > 0
    for job, batch in jobs.items():
        run = os.path.join(scratch, job.__name__)
        expected = batch(book)
        assert _rows(job(spark, snapshot, run).select(*expected.columns)) == _rows(expected)
        # The second run has read the new postings only.
        sources = os.path.join(run, "checkpoint", "sources", "0")
        assert "_appended" not in open(os.path.join(sources, "0")).read()
        assert "_appended" in open(os.path.join(sources, "1")).read()
        assert "/ledger.parquet" not in open(os.path.join(sources, "1")).read()
