"""Quality rules: rules on a document's own words, and on lines that fill a host's documents.

Everything here is column expressions, so no row leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.llm.common import SPACES, WORD

SIGNS = "#*$%&|<>"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` reads it for each element of an array."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """How many words lie in a window of three words that the list holds twice or more.

    Windows are equal if their 64-bit hashes are.  Plain numbers sort much faster than
    pairs, so each window first becomes one number: its hash, cut short to hold the
    window's place in the low bits.  Only windows that look repeated there are sorted as
    pairs of the full hash and the place.
    """
    def shift(way: str, x: Column, bits: Column) -> Column:
        return F.call_function(f"shift{way}", x, bits)

    def beside(ordered: Column, same: Callable[[Column, Column], Column]) -> Column:
        return _once(ordered, lambda o: F.filter(o, lambda x, i: same(x, F.get(o, i - 1)) | same(x, F.get(o, i + 1))))

    def window(i: Column) -> Column:
        return F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))

    def count(bits: Column) -> Column:
        def pair(x: Column) -> Column:
            at = (x - shift("left", shift("right", x, bits), bits)).cast("int")
            return F.struct(window(at).alias("hash"), at.alias("at"))

        numbers = F.transform(F.sequence(F.lit(0), F.size(words) - 3),
                              lambda i: F.coalesce(shift("left", window(i), bits) + i, F.lit(0).cast("long")))
        alike = beside(F.sort_array(numbers), lambda x, y: shift("right", x, bits) == shift("right", y, bits))
        twice = beside(F.sort_array(F.transform(alike, pair)), lambda x, y: x["hash"] == y["hash"])
        starts = F.sort_array(F.transform(twice, lambda x: x["at"]))
        steps = _once(starts, lambda s: F.transform(s, lambda x, i: F.least(F.lit(3), F.get(s, i + 1) - x)))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    places = F.ceil(F.log2(F.size(words) + F.lit(1.0))).cast("int")
    return F.when(F.size(words) < 4, 0).otherwise(_once(places, count))


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def text_measures(documents: DataFrame) -> DataFrame:
    """``documents`` with word and line counts and ``base_failed``, whether they alone reject the text.

    A text fails with fewer than 50 words, or with over half of its words in repeated
    windows of three.  A null text has no words and fails.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    measured = documents.withColumn("__m", _once(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), _repeated_words(w).cast("long").alias("n_repeat_words"))))
    own = [c for c in documents.columns if c not in
           ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")]
    words, repeated = F.col("__m.n_words"), F.col("__m.n_repeat_words")
    return measured.select(
        *own, words.alias("n_words"), F.length(_without(text, SPACES)).cast("long").alias("word_chars"),
        (F.length(text) - F.length(_without(text, SIGNS))).cast("long").alias("n_symbols"),
        _once(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated.alias("n_repeat_words"), ((words < 50) | (100 * repeated > 50 * words)).alias("base_failed"))


def host_lines(documents: DataFrame, host: str) -> DataFrame:
    """(doc_id, host, line hash, characters) for each line with a word; case, spacing and the digits of a number don't tell lines apart."""
    key = _without(F.regexp_replace(F.lower("line"), "[0-9]+", "0"), SPACES)
    return (documents.where(F.col("doc_id").isNotNull())
            .select("doc_id", F.col(host).alias("host"), F.explode(F.split("text", "\n")).alias("line"))
            .select("doc_id", "host", key.alias("key"), F.length(_without(F.col("line"), SPACES)).alias("chars")).where(F.col("key") != "")
            .groupBy("doc_id", "host", F.xxhash64("key").alias("line_hash")).agg(F.sum("chars").alias("chars")))


def depleted_documents(documents: DataFrame, host: str = "source", max_docs: int = 10, max_share: float = 0.05,
                       min_left: float = 0.3) -> DataFrame:
    """(doc_id) of the documents that mostly repeat lines of their host.

    A line found in more than ``max_share`` of a host's documents, and in more than
    ``max_docs`` of them, is removed there.  A document is depleted if under
    ``min_left`` of its characters are left.  Documents without a host share one; rows
    that repeat a ``doc_id`` are one document.
    """
    lines = host_lines(documents, host)
    sizes = documents.groupBy(F.col(host).alias("__host")).agg(F.count_distinct("doc_id").alias("docs"))
    common = (lines.groupBy("host", "line_hash").agg(F.count("*").alias("n")).where(F.col("n") > max_docs)
              .join(sizes, F.col("host").eqNullSafe(F.col("__host"))).where(F.col("n") > max_share * F.col("docs"))
              .select("__host", F.col("line_hash").alias("__hash")))
    marked = lines.join(common, F.col("host").eqNullSafe(F.col("__host")) & (F.col("line_hash") == F.col("__hash")), "left")
    left = F.sum(F.when(F.col("__hash").isNull(), F.col("chars")).otherwise(0))
    return (marked.groupBy("doc_id").agg(left.alias("left"), F.sum("chars").alias("all"))
            .where(F.col("left") < min_left * F.col("all")).select("doc_id"))


def apply_quality_rules(documents: DataFrame, host: str = "source", max_docs: int = 10, max_share: float = 0.05,
                        min_left: float = 0.3) -> DataFrame:
    """:func:`text_measures` and ``kept``: false if they reject the document or it is depleted."""
    depleted = depleted_documents(documents, host, max_docs, max_share, min_left).withColumnRenamed("doc_id", "__depleted")
    measured = text_measures(documents)
    return (measured.join(depleted, F.col("doc_id") == F.col("__depleted"), "left")
            .withColumn("kept", ~F.col("base_failed") & F.col("__depleted").isNull()).drop("__depleted"))
