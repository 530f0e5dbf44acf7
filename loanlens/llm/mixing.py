"""Mixing sources to target weights, repeating or cutting each source to its budget.

Documents get a key from a hash of their id.  Within a source they are taken in
the order of these keys: a first sum over ranges of keys finds the range in which
the budget ends, and a running sum inside that range finds the document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.llm.common import WORD, broadcast_if_small, settled, with_text

# Ranges of keys for the first of the two running sums: a source's keys are spread
# evenly over them, so each holds about a thousandth of its documents.
RANGE_BITS = 10


def document_sizes(documents: DataFrame, seed: int = 7) -> DataFrame:
    """(doc_id, source, size in words, random key) of each document; a null text has no words."""
    return documents.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
                            .cast("long").alias("size"), F.xxhash64(F.lit(seed), "doc_id").alias("key"))


def source_targets(sources: DataFrame, max_repeats: float = 3.0) -> DataFrame:
    """Add ``target``: each source's share of all words by ``weight``, at most ``max_repeats`` times its own.

    What a full source can't take is shared again by weight.  Sources fill up in
    the order of limit over weight, so one pass over them finds the level at which
    the others stop.  There is one row for each source.
    """
    limit = F.col("source_size") * F.lit(max_repeats)
    order = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    ranked = (sources.withColumn("fills_at", limit / F.col("weight"))
              .withColumn("level", (F.sum("source_size").over(Window.partitionBy())
                                    - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / F.sum("weight").over(after)))
    level = F.min(F.when(F.col("level") <= F.col("fills_at"), F.struct("fills_at", "level"))).over(Window.partitionBy())
    return (ranked.withColumn("target", F.least(limit, F.coalesce(level["level"] * F.col("weight"), limit)))
            .drop("fills_at", "level"))


def mixing_plan(sizes: DataFrame, weights: DataFrame, max_repeats: float = 3.0) -> DataFrame:
    """One row for each source: its size, its target, and where the mix cuts it.

    ``sizes`` is a settled :func:`document_sizes`; ``weights`` has ``source`` (null
    for documents without one) and ``weight``.  A source is taken ``rounds`` times
    whole, then once more up to the document (``cut_key``, ``cut_doc``), of which the
    mix takes ``cut_words`` words.  Rows that repeat a ``doc_id`` are cut alike.
    """
    ranged = sizes.withColumn("range", F.shiftright("key", 64 - RANGE_BITS))
    by_range = ranged.groupBy("source", "range").agg(F.sum("size").alias("words"))
    by_source = by_range.groupBy("source").agg(F.sum("words").alias("source_size"))
    weighted = (by_source.join(weights.select(F.col("source").alias("__source"), "weight"),
                               F.col("source").eqNullSafe(F.col("__source"))).drop("__source"))
    empty = F.col("source_size") == 0
    plan = (source_targets(weighted, max_repeats)
            .withColumn("rounds", F.when(empty, 0).otherwise(F.floor(F.col("target") / F.col("source_size"))))
            .withColumn("rest", F.when(empty, 0).otherwise(
                F.round(F.col("target") - F.col("rounds") * F.col("source_size"))).cast("long"))
            # A rest that rounds up to the whole source is one more round.
            .withColumn("rounds", F.col("rounds") + F.when(~empty & (F.col("rest") >= F.col("source_size")), 1).otherwise(0))
            .withColumn("rest", F.when(F.col("rest") >= F.col("source_size"), 0).otherwise(F.col("rest"))))
    plan = settled(plan)
    rests = plan.select(F.col("source").alias("__source"), "rest")
    same = F.col("source").eqNullSafe(F.col("__source"))
    running = Window.partitionBy("source").orderBy("range")
    ends = (F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("words"))
    cut_ranges = (by_range.withColumn("before", F.sum("words").over(running) - F.col("words")).join(rests, same)
                  .where(ends).select("__source", F.col("range").alias("__range"), (F.col("rest") - F.col("before")).alias("rest")))
    inside = Window.partitionBy("source", "range").orderBy("key", "doc_id")
    cuts = (ranged.join(cut_ranges, same & (F.col("range") == F.col("__range")))
            .groupBy("source", "range", "rest", "key", "doc_id").agg(F.sum("size").alias("words"), F.count("*").alias("copies"))
            .withColumn("before", F.sum("words").over(inside) - F.col("words")).where(ends)
            .select(F.col("source").alias("__source"), F.col("key").alias("cut_key"), F.col("doc_id").alias("cut_doc"),
                    F.floor((F.col("rest") - F.col("before")) / F.col("copies")).alias("cut_words")))
    return settled(plan.join(cuts, same, "left").drop("__source", "weight", "rest"))


def _placed(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``rows`` (with source, doc_id and __key) and their source's plan; ``__place`` is -1, 0 or 1: before, at or after the cut."""
    # Sent to the rows where its size allows, so that texts of a large source don't meet in one task.
    plan = broadcast_if_small(plan).select(*[F.col(c).alias(f"__{c}") for c in plan.columns])
    here, cut = F.struct(F.col("__key"), F.col("doc_id")), F.struct(F.col("__cut_key"), F.col("__cut_doc"))
    place = F.when(F.col("__cut_key").isNull() | (here > cut), 1).when(here < cut, -1).otherwise(0)
    return rows.join(plan, F.col("source").eqNullSafe(F.col("__source"))).withColumn("__place", place)


def words_taken(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """How many words of each document the mix takes, repeats counted."""
    last = F.when(F.col("__place") < 0, F.col("size")).when(
        F.col("__place") == 0, F.least("size", "__cut_words")).otherwise(0)
    return (_placed(sizes.withColumnRenamed("key", "__key"), plan)
            .select("doc_id", "source", "size", F.col("__source_size").alias("source_size"),
                    F.col("__target").alias("target"), (F.col("__rounds") * F.col("size") + last).cast("long").alias("taken")))


def mixed_documents(documents: DataFrame, plan: DataFrame, seed: int = 7) -> DataFrame:
    """The mix itself: a row for each time a document is taken, with the document's columns.

    The document in which its source's budget ends keeps the words up to there.
    """
    placed = _placed(documents.withColumn("__key", F.xxhash64(F.lit(seed), "doc_id")), plan)
    partly = (F.col("__place") == 0) & (F.col("__cut_words") > 0)
    times = (F.col("__rounds") + F.when((F.col("__place") < 0) | partly, 1).otherwise(0)).cast("int")
    taken = (placed.withColumn("__times", times).where(F.col("__times") > 0)
             .withColumn("__time", F.explode(F.sequence(F.lit(1), F.col("__times")))))
    start = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(rf"{WORD}[\x20\x09-\x0D]*"), F.lit(0)),
                                 F.lit(1), F.greatest(F.col("__cut_words"), F.lit(0)).cast("int")), "")
    cut = partly & (F.col("__time") == F.col("__times"))
    return with_text(taken, F.when(cut, start).otherwise(F.col("text"))).select(*documents.columns)


def weights_in_order(sizes: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """Give the sources, by name with null last, the ``weights`` in turn."""
    turn = F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(weights)))
    return (sizes.select("source").distinct()
            .select("source", F.element_at(F.array(*map(F.lit, weights)), turn + 1).alias("weight")))
