"""Streaming jobs over a book folder or a published snapshot.

Each job processes everything its source holds and returns the resulting state.
State and progress live in ``run_dir``: called again with the same folder, a job
goes on where it stopped and reads only files that are new, whether they landed in
the same folder or belong to a later snapshot of the book.  Of ledger rows that a job
edited or deleted since, it reads the change.  Where a snapshot doesn't follow from the
last one read, the job starts over by itself.  Without ``run_dir`` it starts in a fresh
folder.
"""

from __future__ import annotations

import os
import re
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from loanlens.operators import metrics
from loanlens.plans.snapshots import Run
from loanlens.session import new_run_dir
from loanlens.sources.schemas import SCHEMAS
from loanlens.sources.tables import batch_location, read_table, table_files, table_paths
from loanlens.streaming import ledger_streams as streams


def stream_source(name: str, feed: list[str]) -> str:
    """One glob for all paths that feed the stream of table ``name``, since a file stream takes a single path.

    The paths must lie in one file system.
    """
    paths = [re.sub("^file:/+", "/", path) for path in feed]
    if len({urlsplit(path)[:2] for path in paths}) > 1:
        raise ValueError(f"the paths of {name} lie in different file systems: {paths}")
    shared = os.path.commonprefix(paths).rpartition("/")[0]
    return f"{shared}/{{{','.join(path[len(shared) + 1:] for path in paths)}}}"


def _follow_ledger(spark: SparkSession, book_dir: str, job: str, run_dir: str | None) -> tuple[str, str, str]:
    """The source, state folder and checkpoint of a stream over the ledger."""
    feed = table_files(spark, book_dir, "ledger").feed
    state = streams.state_dir(spark, run_dir or new_run_dir(spark, job), feed)
    return stream_source("ledger", feed), state, f"{state}/checkpoint"


def stream_cash_balance(spark: SparkSession, book_dir: str, run_dir: str | None = None) -> DataFrame:
    """Every tenant's cash balance, kept by a stateful stream over the ledger."""
    return streams.run_cash_balance(spark, *_follow_ledger(spark, book_dir, "stream_cash_balance", run_dir))


def stream_financial_summary(spark: SparkSession, book_dir: str, run_dir: str | None = None) -> DataFrame:
    """Monthly cash flow per tenant, kept current as movements stream in."""
    return streams.run_monthly_summary(spark, *_follow_ledger(spark, book_dir, "stream_financial_summary", run_dir))


def stream_dashboard(spark: SparkSession, book_dir: str, run_dir: str | None = None) -> DataFrame:
    """Dashboards refreshed after each batch of streamed movements."""
    source, state, checkpoint = _follow_ledger(spark, book_dir, "stream_dashboard", run_dir)
    return streams.run_dashboard(spark, source, table_paths(spark, book_dir, "borrowers"),
                                 table_paths(spark, book_dir, "loans"), state, checkpoint)


def stream_ingest_ledger_feed(spark: SparkSession, book_dir: str, run_dir: str | None = None,
                              feed_dir: str | None = None) -> DataFrame:
    """The posting feed ingested as a stream, redeliveries dropped across batches.

    Accepted postings that the book doesn't hold yet are appended to its ledger in a
    new snapshot.
    """
    run = run_dir or new_run_dir(spark, "stream_ingest_ledger_feed")
    source = feed_dir or book_dir
    decided = streams.run_feed_ingest(spark, stream_source("ledger_feed", table_paths(spark, source, "ledger_feed")),
                                      table_paths(spark, book_dir, "borrowers"), table_paths(spark, book_dir, "loans"),
                                      run, f"{run}/checkpoint")
    snapshot = Run(spark, "stream_ingest_ledger_feed", book_dir)
    postings = streams.accepted_postings(spark, run).select(*SCHEMAS["ledger"].fieldNames())
    snapshot.append_table("ledger", snapshot.unposted(postings, "feed", read_table(spark, source, "ledger_feed"),
                                                      batch_location(spark, source, "ledger_feed")))
    snapshot.commit()
    return decided


def stream_monthly_closing_balance(spark: SparkSession, book_dir: str, run_dir: str | None = None) -> DataFrame:
    """Month-end balances per tenant kept current by the streamed monthly summary:
    a back-dated movement updates its month's net and every later closing balance."""
    months = streams.run_monthly_summary(
        spark, *_follow_ledger(spark, book_dir, "stream_monthly_closing_balance", run_dir))
    return metrics.closing_balances(months.select("user_id", "month", "net_amount"))
