"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.session import checkpoint_dir

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"

# A table of at most this many narrow rows may be sent to every executor.
BROADCAST_ROWS = 200_000


def read_corpus(spark: SparkSession, corpus_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir.rstrip('/')}/{table}.parquet")


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared checkpoint folder, its lineage cut."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def small_batches(spark: SparkSession) -> None:
    """Send at most 1000 rows or 16 MB at a time to Python from now on, since rows hold whole texts."""
    rows = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if int(spark.conf.get(rows)) > 1000:
        spark.conf.set(rows, "1000")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "16m")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """``df``, which must be settled, marked for broadcast if its counted rows are few."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def ascii_lower(text: Column) -> Column:
    """``text`` with A to Z in lower case and every other character as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def with_text(documents: DataFrame, text: Column) -> DataFrame:
    """``documents`` with a new text, and with ``n_chars`` following it where there is one."""
    changed = documents.withColumn("text", text)
    if "n_chars" in documents.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return changed


def in_parts(batches: Iterator[pd.DataFrame], rows: int = 1000) -> Iterator[pd.DataFrame]:
    """The batches cut into parts of at most ``rows`` rows, to bound what a Python worker holds."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.iloc[start:start + rows].reset_index(drop=True)
