"""Drawing documents that resemble a target collection.

Every run of one or two words is a feature, hashed into a fixed number of buckets.
A bucket gains where the target texts use it more than the documents do, a document
weighs the mean gain of its features, and random noise on the weights turns taking
the highest scores into a weighted draw without repeats.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.llm.common import broadcast_if_small, settled, small_batches

BUCKETS = 10_000
# Words are runs of digits, letters and bytes above 127; A to Z turn into lower case, all else into blanks.
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
# A long text is split into words this many bytes at a time.
_BLOCK = 1 << 20


def feature_codes(text: str, longest: int = 2) -> Iterator[tuple[int, list[np.ndarray]]]:
    """For each block of ``text``: its number of words, and checksums of the runs of 1 to ``longest`` words ending in it."""
    data = text.encode().translate(_WORD_BYTES)
    start, before = 0, []
    while start < len(data):
        end = data.find(b" ", start + _BLOCK)
        end = len(data) if end < 0 else end
        new = data[start:end].split()
        words = before + new
        # The checksum of a run goes on from that of the run without its last word.
        codes = list(map(crc32, words))
        found = [np.array(codes[len(before):], "u4")]
        following = [b" " + word for word in words]
        for length in range(2, longest + 1):
            codes = list(map(crc32, following[length - 1:], codes[:-1]))
            found.append(np.array(codes[max(0, len(before) - length + 1):], "u4"))
        yield len(new), found
        start, before = end, words[len(words) - longest + 1:] if len(words) >= longest else words


def bucket_counts(texts: DataFrame, longest: int = 2) -> np.ndarray:
    """How many features of all of ``texts`` fall into each bucket; only these sums reach the driver."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = Counter()
        for batch in batches:
            for text in batch["text"]:
                for _, codes in feature_codes(text, longest):
                    counts.update((np.concatenate(codes) % BUCKETS).tolist())
        yield pd.DataFrame({"bucket": list(counts), "n": list(counts.values())}, dtype="int64")

    small_batches(texts.sparkSession)
    sums = (texts.where(F.col("text").isNotNull()).select("text").mapInPandas(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    counts = np.zeros(BUCKETS, "i8")
    for row in sums:
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much more the target uses each bucket, rounded down."""
    all_documents, all_target = float(documents.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1) * all_documents / ((s + 1) * all_target)))
                     for s, t in zip(documents.tolist(), target.tolist())], "i8")


def with_weights(documents: DataFrame, gains: np.ndarray, longest: int = 2) -> DataFrame:
    """Add ``n_words``, ``n_features`` and ``weight``, the mean gain of a document's features rounded down.

    A null text has no words, and a text without words weighs 0.
    """
    @F.pandas_udf("n_words long, n_features long, weight long")
    def measure(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            n_words = n_features = total = 0
            for words, codes in feature_codes(text or "", longest):
                n_words += words
                for code in codes:
                    n_features += len(code)
                    total += int(gains[code % BUCKETS].sum())
            rows.append((n_words, n_features, total // max(1, n_features)))
        return pd.DataFrame(rows, columns=["n_words", "n_features", "weight"])

    small_batches(documents.sparkSession)
    return documents.withColumn("__measured", measure("text")).select(
        *documents.columns, "__measured.n_words", "__measured.n_features", "__measured.weight")


def noise(doc_id: Column, seed: int = 7) -> Column:
    """Gumbel noise in thousandths, the same on every run for a document's id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / F.lit(2.0 ** 32)
    return F.floor(-1000 * F.log(-F.log(uniform))).cast("long")


def draw(weighted: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7) -> DataFrame:
    """Add ``score`` and ``rank``: from 1 on for the drawn ``percent`` of all documents of ``min_words`` words, else null.

    ``weighted`` comes from :func:`with_weights` and should not carry texts.  Higher scores
    come first, then smaller ids; rows that repeat an id are ranked one after another.
    Scores are whole numbers in a narrow range, so the documents above each are known from
    a small table of counts, and only documents of one score are ordered together.
    """
    scored = settled(weighted.withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed)))
    able = F.col("n_words") >= min_words
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    places = settled(scored.where(able).groupBy("score").agg(F.count(F.lit(1)).alias("n"))
                     .select(F.col("score").alias("__score"), F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("__higher"),
                             F.floor(F.sum("n").over(Window.partitionBy()) * percent / 100).alias("__drawn"))
                     .where(F.col("__higher") < F.col("__drawn")))
    placed = scored.join(broadcast_if_small(places), able & (F.col("score") == F.col("__score")), "left")
    alike = Window.partitionBy("score").orderBy("doc_id")
    rank = F.col("__higher") + F.row_number().over(alike)
    ranked = placed.where(F.col("__score").isNotNull()).withColumn("rank", rank)
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= F.col("__drawn"), F.col("rank")))
    rest = placed.where(F.col("__score").isNull()).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(rest).select(*weighted.columns, "score", F.col("rank").cast("long").alias("rank"))


def resample(documents: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7) -> DataFrame:
    """``percent`` of the ``documents`` (doc_id, text, ...), drawn so that they resemble the texts of ``target``.

    All columns stay as they are.  Null and short texts are never drawn; without
    target texts every document is as likely as another, and an empty table stays empty.
    ``doc_id`` should be unique: a drawn id brings all its rows.
    """
    gains = bucket_gains(bucket_counts(documents), bucket_counts(target))
    weighted = with_weights(documents.select("doc_id", "text"), gains).drop("text")
    drawn = draw(weighted, percent, min_words, seed).where(F.col("rank").isNotNull())
    return documents.join(drawn.select("doc_id"), "doc_id", "left_semi")
