"""Readers for the book and the change batches.

A table named ``name`` lives at ``<book_dir>/<name>.parquet`` (a file or a
folder of part files, as Spark writes it).  A snapshot published by a job
lists the paths of each of its tables in ``<book_dir>/_manifest`` instead;
readers follow it, so any job can read another job's output.  Every read
declares its schema, so scans prune columns and push filters down to
Parquet, and a loans file written before ``due_date``/``payment_date``/
``payment_amount`` existed reads with those columns as NULL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from loanlens.sources.schemas import SCHEMAS


MANIFEST = "_manifest"
MANIFEST_SCHEMA = "table string, paths array<string>, rows bigint, feed array<string>"


@dataclass(frozen=True)
class TableFiles:
    """Where a table lies: ``paths`` hold its rows, and a stream reads ``feed``.

    The rows of ``feed`` add up to the table once those marked as removed are taken
    away.  It only ever gains paths at its end, until a job writes the table anew.
    """

    paths: list[str]
    feed: list[str]


# A committed snapshot never changes and a folder never gains a manifest after
# it was first read (jobs commit into fresh folders and record their own), so
# each folder is probed once per process.
_manifests: dict[str, dict[str, TableFiles]] = {}


def table_path(book_dir: str, name: str) -> str:
    return f"{book_dir.rstrip('/')}/{name}.parquet"


def manifest_path(book_dir: str) -> str:
    return f"{book_dir.rstrip('/')}/{MANIFEST}"


def manifest_tables(spark: SparkSession, book_dir: str) -> dict[str, TableFiles]:
    """The files of each table listed in the folder's manifest; empty without one."""
    key = book_dir.rstrip("/")
    if key not in _manifests:
        try:
            rows = spark.read.schema(MANIFEST_SCHEMA).json(manifest_path(key)).collect()
        except AnalysisException:
            rows = []
        _manifests[key] = {r["table"]: TableFiles(list(r["paths"]), list(r["feed"] or r["paths"])) for r in rows}
    return _manifests[key]


def remember_manifest(book_dir: str, tables: dict[str, TableFiles]) -> None:
    """Record the manifest a job has just committed to ``book_dir``."""
    _manifests[book_dir.rstrip("/")] = dict(tables)


def table_files(spark: SparkSession, book_dir: str, name: str) -> TableFiles:
    path = [table_path(book_dir, name)]
    return manifest_tables(spark, book_dir).get(name) or TableFiles(path, path)


def table_paths(spark: SparkSession, book_dir: str, name: str) -> list[str]:
    return table_files(spark, book_dir, name).paths


def batch_location(spark: SparkSession, batch_dir: str, name: str) -> str:
    """The full path of a batch table, by which the batch is known unless the caller names it."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(batch_dir, name))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()


def read_table(spark: SparkSession, book_dir: str, name: str) -> DataFrame:
    """Read one table of a book, snapshot or batch folder with its declared schema."""
    schema = SCHEMAS[name]
    return spark.read.schema(schema).parquet(*table_paths(spark, book_dir, name))


@dataclass(frozen=True)
class Book:
    """The three source tables of a loan book, plus the tenant list when known."""

    borrowers: DataFrame
    loans: DataFrame
    ledger: DataFrame
    tenants: DataFrame | None = None

    def tables(self) -> dict[str, DataFrame]:
        out = {"borrowers": self.borrowers, "loans": self.loans, "ledger": self.ledger}
        if self.tenants is not None:
            out["tenants"] = self.tenants
        return out

    def replace(self, **changes: DataFrame) -> "Book":
        values = {**self.tables(), **changes}
        return Book(values["borrowers"], values["loans"], values["ledger"], values.get("tenants"))


def read_book(spark: SparkSession, book_dir: str, with_tenants: bool = False) -> Book:
    tenants = read_table(spark, book_dir, "tenants") if with_tenants else None
    return Book(
        borrowers=read_table(spark, book_dir, "borrowers"),
        loans=read_table(spark, book_dir, "loans"),
        ledger=read_table(spark, book_dir, "ledger"),
        tenants=tenants,
    )


def conform(df: DataFrame, name: str) -> DataFrame:
    """Bring a DataFrame of table ``name`` to its declared schema: columns it
    lacks (such as the later loan columns) are added as NULL, and every column
    is cast to its declared type, in declared order."""
    from pyspark.sql import functions as F

    schema = SCHEMAS[name]
    present = set(df.columns)
    return df.select(*[
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields])


def for_tenant(book: Book, user_id: str) -> Book:
    """One tenant's rows of every table of the book (a filter, not access control)."""
    from pyspark.sql import functions as F

    keep = F.col("user_id") == F.lit(user_id)
    return Book(book.borrowers.where(keep), book.loans.where(keep), book.ledger.where(keep),
                book.tenants.where(keep) if book.tenants is not None else None)
