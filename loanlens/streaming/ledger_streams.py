"""Structured Streaming jobs over the ledger and the posting feed.

Sources are file streams with declared schemas: new Parquet files landing
in the source folder are new micro-batches.  Where a job edits or deletes ledger rows,
the stream gets the old rows once more, marked as removed, and takes them away.
No job sets a watermark: a
back-dated movement always counts, so state is kept per key (one running
sum per tenant, or per tenant and month) for the life of the query.  State
and progress live in the checkpoint folder, so a stopped query restarts
where it left off without losing or double-counting rows.

Sinks are idempotent: each micro-batch writes folders named by its batch id and
a retried batch writes them again.  The current state is kept as versions: each
is the one before with the batch's changed keys replaced, and older ones are
removed, so reading the state costs its size, not the length of the stream's
history.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from loanlens.functions.money import signed_amount
from loanlens.operators import metrics
from loanlens.operators.feed import INGEST_COLUMNS, feed_postings, validate_feed
from loanlens.sources.schemas import LEDGER, MONEY_SUM, SCHEMAS

# Set on ledger rows that a change took away; files of plain rows lack it.
REMOVED = "_removed"


def read_stream(spark: SparkSession, source: str, name: str, max_files: int | None = None) -> DataFrame:
    """A file stream of table ``name`` from ``source`` (a folder or glob).

    Files count however old they are: by default the stream would leave out those
    written a week before the newest one it has seen.
    """
    schema = T.StructType([*SCHEMAS[name].fields, T.StructField(REMOVED, T.BooleanType())]) if name == "ledger" else SCHEMAS[name]
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def _times() -> Column:
    """1 for a row that the ledger gained, -1 for one that was taken away."""
    return F.when(F.col(REMOVED), -1).otherwise(1)


def cash_balance_updates(ledger_stream: DataFrame) -> DataFrame:
    """Running cash balance per tenant and its number of movements; in update mode each
    batch emits the tenants it changed."""
    return ledger_stream.groupBy("user_id").agg(
        F.sum(signed_amount() * _times()).cast(MONEY_SUM).alias("cash_balance"),
        F.sum(_times()).alias("transaction_count"))


def monthly_summary_updates(ledger_stream: DataFrame) -> DataFrame:
    """Monthly cash flow per tenant; a back-dated row updates its old month."""
    income, expense = F.col("type") == "income", F.col("type") == "expense"
    amount = F.col("amount") * _times()
    return (ledger_stream.groupBy("user_id", F.trunc("txn_date", "month").alias("month"))
            .agg(F.coalesce(F.sum(F.when(income, amount)), F.lit(0)).cast(MONEY_SUM)
                 .alias("total_income"),
                 F.coalesce(F.sum(F.when(expense, amount)), F.lit(0)).cast(MONEY_SUM)
                 .alias("total_expenses"),
                 F.sum(signed_amount() * _times()).cast(MONEY_SUM).alias("net_amount"),
                 F.sum(_times()).alias("transaction_count")))


class Versions:
    """A table of which a stream writes a new version with each batch, ``<folder>/version=<batch id>``.

    The newest complete version is found by listing the folder.  The one before it
    stays as well, since a batch that is tried again starts from there; still older
    ones that this object wrote are removed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.written: list[int] = []

    def _path(self, version: int) -> str:
        return f"{self.folder}/version={version}"

    def _storage(self, path: str):
        """The Hadoop file system of ``path`` and the path as that names it."""
        where = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return where.getFileSystem(self.spark._jsc.hadoopConfiguration()), where

    def last(self, below: int | None = None) -> int | None:
        """The number of the newest complete version, or of the newest older than ``below``."""
        files, folder = self._storage(self.folder)
        if not files.exists(folder):
            return None
        found = [int(f.getPath().getName().removeprefix("version=")) for f in files.listStatus(folder)]
        for version in sorted(found, reverse=True):
            if (below is None or version < below) and files.exists(self._storage(f"{self._path(version)}/_SUCCESS")[1]):
                return version
        return None

    def newest(self, below: int | None = None) -> DataFrame | None:
        """The version of that number; None if there is none."""
        version = self.last(below)
        return None if version is None else self.spark.read.parquet(self._path(version))

    def write(self, table: DataFrame, version: int) -> None:
        table.write.mode("overwrite").parquet(self._path(version))
        self.written.append(version)
        while len(self.written) > 2:
            files, old = self._storage(self._path(self.written.pop(0)))
            files.delete(old, True)


def merge_state(state: Versions, keys: list[str], updates: DataFrame, batch_id: int) -> None:
    """Write version ``batch_id`` of the state: the one before with this batch's keys replaced."""
    updates = updates.persist()
    before = state.newest(below=batch_id)
    merged = updates if before is None else (
        before.join(updates.select(*keys), keys, "left_anti").unionByName(updates))
    state.write(merged, batch_id)
    updates.unpersist()


def current_state(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """The newest version of the state, empty before the first batch, without keys all of whose movements are gone."""
    newest = Versions(spark, folder).newest()
    if newest is None:
        return spark.createDataFrame([], schema)
    return newest.where(F.col("transaction_count") > 0).select(*schema.fieldNames())


def state_dir(spark: SparkSession, run_dir: str, feed: list[str]) -> str:
    """Where a stream over ``feed`` keeps its state and progress in ``run_dir``.

    A feed that begins with all that the stream followed before goes on there.  Any
    other one, such as that of a table written anew, an earlier snapshot or another
    book, starts again from nothing in a folder of its own.
    """
    log = Versions(spark, f"{run_dir}/followed")
    version = log.last()
    folder, before = run_dir, []
    if version is not None:
        folder, before = log.newest().first()
        if feed[:len(before)] != before:
            folder = f"{run_dir}/restart-{version + 1}"
    if feed != before:
        # Recorded first: from here on the stream may have read any of these files.
        row = spark.createDataFrame([(folder, feed)], "folder string, feed array<string>")
        log.write(row, 0 if version is None else version + 1)
    return folder


def start_updates(updates: DataFrame, out: str, keys: list[str], checkpoint: str,
                  available_now: bool = True, on_batch=None) -> StreamingQuery:
    """Run a stateful aggregate in update mode; each micro-batch's changed rows
    are merged into the current state under ``out``."""
    state = Versions(updates.sparkSession, out)

    def sink(batch: DataFrame, batch_id: int) -> None:
        merge_state(state, keys, batch, batch_id)
        if on_batch is not None:
            on_batch(batch_id)

    writer = (updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(sink))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def cash_balance_schema() -> T.StructType:
    return T.StructType([T.StructField("user_id", T.StringType()),
                         T.StructField("cash_balance", MONEY_SUM)])


def monthly_summary_schema() -> T.StructType:
    return T.StructType([T.StructField("user_id", T.StringType()), T.StructField("month", T.DateType()),
                         T.StructField("total_income", MONEY_SUM),
                         T.StructField("total_expenses", MONEY_SUM),
                         T.StructField("net_amount", MONEY_SUM),
                         T.StructField("transaction_count", T.LongType())])


def run_cash_balance(spark: SparkSession, source: str, out: str, checkpoint: str,
                     max_files: int | None = None) -> DataFrame:
    """Process everything available in ``source`` and return current balances."""
    q = start_updates(cash_balance_updates(read_stream(spark, source, "ledger", max_files)),
                      f"{out}/balances", ["user_id"], checkpoint)
    q.awaitTermination()
    return current_state(spark, f"{out}/balances", cash_balance_schema())


def run_monthly_summary(spark: SparkSession, source: str, out: str, checkpoint: str,
                        max_files: int | None = None) -> DataFrame:
    q = start_updates(monthly_summary_updates(read_stream(spark, source, "ledger", max_files)),
                      f"{out}/months", ["user_id", "month"], checkpoint)
    q.awaitTermination()
    return current_state(spark, f"{out}/months", monthly_summary_schema())


def dashboard_from(balances: DataFrame, static_parts: DataFrame) -> DataFrame:
    """The dashboard with the cash balance taken from the streamed state and
    every other measure from the pre-aggregated loans and borrowers."""
    cash = balances.select("user_id", F.col("cash_balance").cast(MONEY_SUM).alias("cash_balance"))
    return metrics.combine_dashboard(cash.unionByName(static_parts, allowMissingColumns=True))


def run_dashboard(spark: SparkSession, source: str, borrowers_paths: list[str], loans_paths: list[str], out: str,
                  checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Stream the ledger; after each batch rebuild every tenant's dashboard from
    the streamed balances and the current borrowers and loans, and publish it
    as the newest dashboard version.

    Borrowers and loans are read again at every batch, but they are only
    re-aggregated when their file listing has changed: the per-tenant partial
    rows are written once per listing, so a refresh costs the number of
    tenants, not the size of the loan book.
    """
    balances_dir, boards = f"{out}/balances", Versions(spark, f"{out}/dashboard")
    static: dict[tuple, str] = {}

    def static_parts() -> DataFrame:
        borrowers = spark.read.schema(SCHEMAS["borrowers"]).parquet(*borrowers_paths)
        loans = spark.read.schema(SCHEMAS["loans"]).parquet(*loans_paths)
        listing = (tuple(sorted(borrowers.inputFiles())), tuple(sorted(loans.inputFiles())))
        if listing not in static:
            folder = f"{out}/book_parts/{uuid.uuid4().hex}"
            metrics.book_parts(borrowers, loans).write.parquet(folder)
            static[listing] = folder
        return spark.read.parquet(static[listing])

    def refresh(batch_id: int) -> None:
        balances = current_state(spark, balances_dir, cash_balance_schema())
        boards.write(dashboard_from(balances, static_parts()), batch_id)

    before = boards.last()
    q = start_updates(cash_balance_updates(read_stream(spark, source, "ledger", max_files)),
                      balances_dir, ["user_id"], checkpoint, on_batch=refresh)
    q.awaitTermination()
    if boards.last() == before:
        # Without new movements there was no batch, yet borrowers and loans may have changed.
        refresh(0 if before is None else before + 1)
    return boards.newest()


def run_feed_ingest(spark: SparkSession, source: str, borrowers_paths: list[str], loans_paths: list[str], out: str,
                    checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Ingest the posting feed as it arrives.

    Redeliveries are dropped by streaming deduplication on ``seq`` with no
    watermark, so a line delivered again in any later batch, however late,
    is ignored.  Each batch is decided against the borrowers and loans read at
    that batch; accepted postings are appended to the ledger folder and
    rejects quarantined, both in folders named by the batch id.
    """
    feed = read_stream(spark, source, "ledger_feed", max_files).dropDuplicates(["seq"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        borrowers = spark.read.schema(SCHEMAS["borrowers"]).parquet(*borrowers_paths)
        loans = spark.read.schema(SCHEMAS["loans"]).parquet(*loans_paths)
        decided = validate_feed(batch, borrowers, loans).persist()
        feed_postings(decided).write.mode("overwrite").parquet(f"{out}/ledger/batch_id={batch_id}")
        decided.where(~F.col("accepted")).select(*INGEST_COLUMNS, "body").write.mode("overwrite").parquet(
            f"{out}/quarantine/batch_id={batch_id}")
        decided.where(F.col("accepted")).select(*INGEST_COLUMNS).write.mode("overwrite").parquet(
            f"{out}/accepted/batch_id={batch_id}")
        decided.unpersist()

    q = (feed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    schema = T.StructType([_INGEST_TYPES[c] for c in INGEST_COLUMNS])
    accepted = _read_or_empty(spark, f"{out}/accepted", schema)
    return accepted.unionByName(_read_or_empty(spark, f"{out}/quarantine", schema))


def accepted_postings(spark: SparkSession, out: str) -> DataFrame:
    """The ledger rows of all lines that :func:`run_feed_ingest` has accepted so far."""
    return _read_or_empty(spark, f"{out}/ledger", SCHEMAS["ledger"])


_INGEST_TYPES = {**{f.name: f for f in LEDGER.fields}, "seq": T.StructField("seq", T.LongType()),
                 "accepted": T.StructField("accepted", T.BooleanType()),
                 "reject_reason": T.StructField("reject_reason", T.StringType())}


def _read_or_empty(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(folder).select(*schema.fieldNames())
    except AnalysisException:
        return spark.createDataFrame([], schema)
