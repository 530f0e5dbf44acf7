"""Bounded, repeatable samples of labelled documents for training."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.llm.common import settled

FOLDS = 5
HASH_BITS, RANGE_BITS = 64, 16


def held_out(doc_id: F.Column) -> F.Column:
    """Whether a document is kept from training: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def labelled_sample(documents: DataFrame, labels: DataFrame, per_label: int) -> DataFrame:
    """(text, label, place) of up to ``per_label`` documents of each label, in a random but fixed order.

    ``labels`` has ``doc_id`` and ``label``.  Labelled ids are first counted in ranges
    of their hashes, so that only the ranges that the sample needs are ranked: about
    ``per_label`` ids of each label, however many there are.  The chosen ids, whose
    number is bounded by ``per_label`` times the labels, are then sent to the documents.
    """
    known = (labels.where(F.col("doc_id").isNotNull() & F.col("label").isNotNull())
             .withColumn("place", F.xxhash64(F.lit(11), "doc_id")).withColumn("__range", F.shiftright("place", HASH_BITS - RANGE_BITS)))
    before = F.sum("count").over(Window.partitionBy("label").orderBy("__range")) - F.col("count")
    needed = (known.groupBy("label", "__range").count().withColumn("__before", before).where(F.col("__before") < per_label)
              .groupBy(F.col("label").alias("__label")).agg(F.max("__range").alias("__last")))
    chosen = (known.join(F.broadcast(needed), (F.col("label") == F.col("__label")) & (F.col("__range") <= F.col("__last")))
              .withColumn("__rank", F.row_number().over(Window.partitionBy("label").orderBy("place", "doc_id")))
              .where(F.col("__rank") <= per_label).select("doc_id", "label", "place"))
    return settled(documents.where(F.col("text").isNotNull()).select("doc_id", "text")
                   .join(F.broadcast(chosen), "doc_id").select("text", "label", "place"))
