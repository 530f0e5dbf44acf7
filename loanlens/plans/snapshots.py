"""Publishing book snapshots.

A job never overwrites what it read.  It writes into a fresh run folder
under the output root (``loanlens.output.root``, else the shared
``spark.checkpoint.dir``):

* ``outcome.parquet``  the decided batch, materialized once; everything else
  the job writes is derived from this copy, so the decision (joins, windows)
  runs once and its lineage is cut;
* ``<table>.parquet``  each table the job changed;
* ``rejects.parquet`` / ``quarantine.parquet``  refused input with reasons;
* ``_manifest``        written last: one JSON row per table with the paths
  that make it up and its row count.  A snapshot without a manifest is
  incomplete and is never read.

A change costs the files it touches, not the table.  A table that only gains rows
keeps its files, and the manifest lists them with the folder of new rows; many small
such folders are merged into fewer larger ones.  An edit or a deletion rewrites the
files that hold the rows it names and leaves all others as they are.

Streams over the ledger follow its ``feed``: beside the rewritten files, such a job
writes which rows it took away and which it put in their place.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.operators.common import named_by
from loanlens.operators.feed import new_postings
from loanlens.session import new_run_dir
from loanlens.sources.schemas import POSTED, SCHEMAS
from loanlens.sources.tables import (MANIFEST_SCHEMA, Book, TableFiles, manifest_path, manifest_tables, read_table,
                                     remember_manifest, table_files, table_path)
from loanlens.streaming.ledger_streams import REMOVED

# Tables that a snapshot holds where its source does.
KEPT = ("borrowers", "loans", "ledger", "tenants", "posted")
# Tables that streams follow.
STREAMED = ("ledger",)
# So many folders of appended rows are merged into one, and so many of those again.
FAN_IN = 16
# A longer feed starts again from the table itself, and so do the streams over it.
LONGEST_FEED = 256


def _plain(path: str) -> str:
    return re.sub("^file:/+", "/", path)


def _reported(file: str) -> str:
    """A file's path as Spark takes it, from its name as Spark reports it."""
    return _plain(unquote(file))


def table_paths(spark: SparkSession, book_dir: str) -> dict[str, list[str]]:
    """Paths making up each table of a book folder: from its manifest when it
    has one, else ``<book_dir>/<name>.parquet``."""
    listed = manifest_tables(spark, book_dir)
    return {name: table_files(spark, book_dir, name).paths for name in listed or SCHEMAS}


def read_snapshot_table(spark: SparkSession, book_dir: str, name: str) -> DataFrame:
    return read_table(spark, book_dir, name)


@dataclass
class Run:
    """One run folder being filled by a job."""

    spark: SparkSession
    job: str
    source_dir: str
    run_dir: str = ""
    written: dict[str, TableFiles] = field(default_factory=dict)
    counted: set[str] = field(default_factory=set)
    changes: int = 0
    committed: bool = False

    def __post_init__(self):
        if not self.run_dir:
            self.run_dir = new_run_dir(self.spark, self.job)

    def path(self, name: str) -> str:
        return table_path(self.run_dir, name)

    def files(self, name: str) -> TableFiles:
        """The table as this run has left it so far."""
        return self.written.get(name) or table_files(self.spark, self.source_dir, name)

    def materialize(self, df: DataFrame, name: str = "outcome") -> DataFrame:
        """Write ``df`` once and return a DataFrame reading the written copy."""
        df.write.mode("errorifexists").parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def write_table(self, name: str, df: DataFrame) -> None:
        """A new full version of table ``name``."""
        df.select(*SCHEMAS[name].fieldNames()).write.mode("errorifexists").parquet(self.path(name))
        self.written[name] = TableFiles([self.path(name)], [self.path(name)])
        self.counted.add(name)

    def append_table(self, name: str, new_rows: DataFrame) -> None:
        """Table ``name`` as it was plus ``new_rows``, without copying the old rows.

        Postings from :meth:`unposted` also enter the record of what has been posted.
        """
        old, folder = self.files(name), self.path(f"{name}_appended0")
        origin = [c for c in POSTED.fieldNames() if c in new_rows.columns and c not in SCHEMAS[name].fieldNames()]
        new_rows.select(*SCHEMAS[name].fieldNames(), *origin).write.mode("errorifexists").parquet(folder)
        self.written[name] = TableFiles(self._merged(name, [*old.paths, folder]), [*old.feed, folder])
        self.counted.discard(name)
        if origin:
            before = manifest_tables(self.spark, self.source_dir).get("posted")
            paths = self._merged("posted", [*(before.paths if before else []), folder])
            self.written["posted"] = TableFiles(paths, paths)

    def _merged(self, name: str, paths: list[str]) -> list[str]:
        """``paths`` with every ``FAN_IN`` folders of appended rows of one level merged into one of the next."""
        level = 0
        while True:
            alike = [path for path in paths if f"_appended{level}.parquet" in path]
            if len(alike) < FAN_IN:
                return paths
            level += 1
            folder = self.path(f"{name}_appended{level}")
            self.spark.read.schema(SCHEMAS[name]).parquet(*alike).write.mode("errorifexists").parquet(folder)
            paths = [path for path in paths if path not in alike] + [folder]

    def change_table(self, name: str, named: DataFrame, change: Callable[[DataFrame], DataFrame]) -> None:
        """Table ``name`` after ``change``, which edits or drops rows one by one.

        It leaves alone every row whose values in the columns of ``named`` aren't among
        that table's, so only files holding such rows are written again.
        """
        old, schema = self.files(name), SCHEMAS[name]
        table = self.spark.read.schema(schema).parquet(*old.paths)
        keys = {c: c for c in named.columns}
        holding = named_by(table.select(*keys, F.col("_metadata.file_path").alias("__file")), named, keys)
        touched = {_reported(row[0]) for row in holding.select("__file").distinct().collect()}
        if not touched:
            return
        rest = []
        for path in old.paths:
            inside = {file for file in touched if file == _plain(path) or file.startswith(_plain(path).rstrip("/") + "/")}
            if not inside:
                rest.append(path)
            elif _plain(path) not in inside:
                rest += sorted({_reported(file) for file in self.spark.read.schema(schema).parquet(path).inputFiles()} - inside)
        before = self.spark.read.schema(schema).parquet(*sorted(touched))
        # A job may change a table more than once.
        self.changes += 1
        folder, moved = self.path(f"{name}_changed{self.changes}"), self.path(f"{name}_changes{self.changes}")
        change(before).select(*schema.fieldNames()).write.mode("errorifexists").parquet(folder)
        feed = [folder]
        if name in STREAMED:
            gone = named_by(before, named, keys)
            moves = (gone.withColumn(REMOVED, F.lit(True))
                     .unionByName(change(gone).select(*schema.fieldNames()).withColumn(REMOVED, F.lit(False))))
            moves.write.mode("errorifexists").parquet(moved)
            feed = [*old.feed, moved]
        self.written[name] = TableFiles([*rest, folder], feed)
        self.counted.discard(name)

    def unposted(self, postings: DataFrame, kind: str, batch: DataFrame, batch_id: str) -> DataFrame:
        """Postings of a batch that no earlier run over the same batch has made; see :func:`new_postings`."""
        known = manifest_tables(self.spark, self.source_dir).get("posted")
        posted = (read_table(self.spark, self.source_dir, "posted") if known
                  else self.spark.createDataFrame([], POSTED))
        ledger = read_table(self.spark, self.source_dir, "ledger")
        return new_postings(postings, batch, batch_id, posted, ledger, kind)

    def write_side(self, name: str, df: DataFrame) -> None:
        """Rejects, quarantines and other outputs that are not book tables."""
        df.write.mode("errorifexists").parquet(self.path(name))

    def commit(self, keep: tuple[str, ...] = KEPT) -> str:
        """Write the manifest (the completion marker) last.

        Tables in ``keep`` that the job did not change are listed with their
        source paths, so the snapshot is a whole book.  Row counts are given
        for tables written in full; others get none, since counting them would
        scan the whole table.
        """
        listed = manifest_tables(self.spark, self.source_dir) or {
            name: table_files(self.spark, self.source_dir, name) for name in SCHEMAS if name != "posted"}
        tables = {**{name: listed[name] for name in keep if name in listed}, **self.written}
        rows = []
        for name, files in tables.items():
            feed = files.feed if len(files.feed) <= LONGEST_FEED else files.paths
            tables[name] = TableFiles(files.paths, feed)
            n = self.spark.read.schema(SCHEMAS[name]).parquet(*files.paths).count() if name in self.counted else None
            rows.append((name, files.paths, n, feed))
        manifest = self.spark.createDataFrame(rows, MANIFEST_SCHEMA)
        manifest.coalesce(1).write.mode("errorifexists").json(manifest_path(self.run_dir))
        remember_manifest(self.run_dir, tables)
        self.committed = True
        return self.run_dir

    def read_table(self, name: str) -> DataFrame:
        """A table of this run, as it has written it so far."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(*self.files(name).paths)

    def manifest(self) -> DataFrame:
        return self.spark.read.schema(MANIFEST_SCHEMA).json(manifest_path(self.run_dir))


def write_book(spark: SparkSession, book: Book, job: str, source_dir: str = "") -> Run:
    """Write every table of ``book`` as a new snapshot and commit it."""
    run = Run(spark, job, source_dir or "")
    for name, df in book.tables().items():
        run.write_table(name, df)
    run.commit(keep=())
    return run


def counts_by_table(run: Run, tables: tuple[str, ...]) -> DataFrame:
    """(table, rows) for the listed tables of a committed run, from its manifest."""
    return (run.manifest().where(F.col("table").isin(*tables))
            .select("table", "rows"))
