"""Line dedup: drop lines that several documents share, against levelled sorted runs.

The lines seen so far are kept as runs, each with one row for a line's hash: in
how many documents it was found, and the last (largest) of these documents.  A
new batch adds its own run; runs of equal size are compacted into one.  A batch
is then merged with the runs, and lines that another document keeps are left out.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from loanlens.llm.common import SPACES, ascii_lower, settled, small_batches, with_text

HASH = ["line_hash", "line_check"]


def line_hashes(documents: DataFrame, min_chars: int) -> DataFrame:
    """A row for each line long enough to count: its document, its place and 128 bits of its key.

    The key is the line without white space at its ends, A to Z in lower case.
    """
    key = ascii_lower(F.btrim("line", F.lit(SPACES)))
    return (documents.where(F.col("doc_id").isNotNull())
            .select("doc_id", F.xxhash64("text").alias("text_hash"),
                    F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
            .where(F.length(key) >= min_chars)
            .select("doc_id", "text_hash", "line_no", F.xxhash64(key).alias("line_hash"),
                    F.xxhash64(F.lit(1), key).alias("line_check")))


@dataclass
class LineRuns:
    """Runs of (line hash, documents, last document), the largest first."""

    runs: list[tuple[int, DataFrame]] = field(default_factory=list)

    def add(self, lines: DataFrame) -> None:
        """Add the run of a new batch, whose documents are in no earlier one, and compact equal runs."""
        size, run = 1, (lines.select("doc_id", *HASH).distinct().groupBy(*HASH)
                        .agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc")))
        while self.runs and self.runs[-1][0] == size:
            older, rows = self.runs.pop()
            size, run = size + older, self._merged([rows, run])
        self.runs.append((size, run))
        if size > 1:
            self.runs[-1] = (size, settled(run.sortWithinPartitions(*HASH)))

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        union = runs[0]
        for run in runs[1:]:
            union = union.unionByName(run)
        return union.groupBy(*HASH).agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))

    def shared(self, min_docs: int) -> DataFrame:
        """The lines found in at least ``min_docs`` documents, over all runs."""
        runs = [rows for _, rows in self.runs]
        return (runs[0] if len(runs) == 1 else self._merged(runs)).where(F.col("n_docs") >= min_docs)


@F.pandas_udf(StringType())
def _without_lines(text: pd.Series, dropped: pd.Series) -> pd.Series:
    def keep(value, numbers):
        if value is None:
            return None
        gone = set(numbers)
        return "\n".join(line for i, line in enumerate(value.split("\n")) if i not in gone)
    return pd.Series([keep(*row) for row in zip(text, dropped)], dtype=object)


def dedup_lines(documents: DataFrame, min_chars: int = 20, min_docs: int = 3, batches: int = 4) -> DataFrame:
    """``documents`` without the lines that a document with a larger ``doc_id`` keeps.

    A line counts if its key (see :func:`line_hashes`) has ``min_chars`` code
    points and lies in ``min_docs`` documents.  Adds ``n_lines``, before
    dropping, and ``n_dropped``.  A null text stays null and has one empty line;
    rows without a ``doc_id`` stay as they are; rows that repeat one another are
    one document, and each of them is returned.
    """
    small_batches(documents.sparkSession)
    lines = settled(line_hashes(documents, min_chars))
    seen = LineRuns()
    for batch in range(batches):
        seen.add(lines.where(F.pmod(F.hash("doc_id"), F.lit(batches)) == batch))
    dropped = (lines.join(seen.shared(min_docs), HASH).where(F.col("doc_id") < F.col("last_doc"))
               .groupBy("doc_id", "text_hash").agg(F.collect_set("line_no").alias("__dropped"))
               .select(F.col("doc_id").alias("__doc"), F.col("text_hash").alias("__hash"), "__dropped"))
    marked = documents.join(dropped, (documents["doc_id"] == F.col("__doc"))
                            & (F.xxhash64(documents["text"]) == F.col("__hash")), "left")
    some = F.col("__dropped").isNotNull()
    n_lines = F.coalesce(F.length("text") - F.length(F.translate("text", "\n", "")), F.lit(0)) + 1
    # Only texts that lose a line travel to Python.
    kept = _without_lines(F.when(some, F.col("text")), F.col("__dropped"))
    return (with_text(marked.withColumn("n_lines", n_lines.cast("long"))
                      .withColumn("n_dropped", F.coalesce(F.size("__dropped"), F.lit(0)).cast("long"))
                      .withColumn("__kept", kept), F.when(some, F.col("__kept")).otherwise(F.col("text")))
            .drop("__doc", "__hash", "__dropped", "__kept"))
