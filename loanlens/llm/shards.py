"""A uniform random shuffle of rows into shards whose sizes differ by one at most.

Rows lie in partitions by a hash.  How many rows each partition sends to each shard is
drawn first, from the distribution that a true shuffle gives these counts.  Each
partition then orders its rows at random and deals them out by its counts, and each
shard orders what it receives at random again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.llm.common import settled

# Partitions of either exchange; a task orders about a thousandth of all rows.
PART_BITS = 10


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed only once."""
    return F.transform(F.array(value), use)[0]


def _uniform(*parts: Column) -> Column:
    """A repeatable random number from 0 up to 1."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11).cast("double") / F.lit(2.0 ** 53)


def marked_among_drawn(pool: Column, marked: Column, drawn: Column, uniform: Column) -> Column:
    """How many marked rows there are among ``drawn`` of a ``pool`` of rows, by the hypergeometric distribution.

    The number at which the summed likelihood passes ``uniform``.  Numbers more than ten
    standard deviations from the mean, which come up less than once in 10**20 draws, are not tried.
    """
    share = marked / F.greatest(pool, F.lit(1))
    mean = drawn * share
    around = 10 * F.sqrt(mean * (1 - share)) + 10
    first = F.greatest(F.lit(0), drawn + marked - pool, F.floor(mean - around)).cast("long")
    last = F.least(marked, drawn, F.ceil(mean + around)).cast("long")

    def following(likelihood: Column, k: Column) -> Column:
        return likelihood * (marked - k) * (drawn - k) / ((k + 1) * (pool - marked - drawn + k + 1)).cast("double")

    def pick(ends: Column) -> Column:
        numbers = F.sequence(ends["first"], ends["last"])
        summed = F.aggregate(numbers, F.struct(F.lit(1.0).alias("likelihood"), F.lit(0.0).alias("sum")),
                             lambda to, k: F.struct(following(to["likelihood"], k).alias("likelihood"),
                                                    (to["sum"] + to["likelihood"]).alias("sum")))["sum"]
        start = F.struct(F.lit(1.0).alias("likelihood"), F.lit(0.0).alias("sum"), (uniform * summed).alias("goal"), ends["first"].alias("found"))
        found = F.aggregate(numbers, start, lambda to, k: F.struct(
            following(to["likelihood"], k).alias("likelihood"), (to["sum"] + to["likelihood"]).alias("sum"), to["goal"].alias("goal"),
            F.when(to["sum"] + to["likelihood"] <= to["goal"], k + 1).otherwise(to["found"]).alias("found")))["found"]
        return F.least(found, ends["last"])

    return _let(F.struct(first.alias("first"), last.alias("last")), pick)


def _dealt(part: Column, free: Column, seed: int) -> Column:
    """How many rows of ``part`` (part, n) go to each shard, given the ``free`` places of each."""
    start = F.struct(part["n"].alias("left"), F.aggregate(free, F.lit(0).cast("long"), lambda a, b: a + b).alias("pool"),
                     F.array().cast("array<long>").alias("sent"))

    def one_shard(to: Column, places: Column) -> Column:
        uniform = _uniform(F.lit(seed), part["part"], F.size(to["sent"]))
        return _let(marked_among_drawn(to["pool"], places, to["left"], uniform),
                    lambda n: F.struct((to["left"] - n).alias("left"), (to["pool"] - places).alias("pool"),
                                       F.concat(to["sent"], F.array(n)).alias("sent")))

    return F.aggregate(free, start, one_shard)["sent"]


def communication_matrix(parts: DataFrame, n_shards: int, seed: int = 7) -> DataFrame:
    """(part, sent): how many of the ``n`` rows of each ``part`` go to each shard.

    Every shard receives the same number of rows, or one more.  One row holds all
    partitions while the counts are drawn, so there should be no more than some thousands.
    """
    row = parts.agg(F.sort_array(F.collect_list(F.struct("part", "n"))).alias("parts"), F.coalesce(F.sum("n"), F.lit(0)).alias("rows"))
    shard = F.sequence(F.lit(0), F.lit(n_shards - 1))
    free = F.transform(shard, lambda s: F.floor(F.col("rows") / n_shards) + F.when(s < F.col("rows") % n_shards, 1).otherwise(0))
    empty = F.array().cast("array<struct<part:long,sent:array<long>>>")

    def one_part(to: Column, part: Column) -> Column:
        return _let(_dealt(part, to["free"], seed), lambda sent: F.struct(
            F.zip_with(to["free"], sent, lambda places, n: places - n).alias("free"),
            F.concat(to["rows"], F.array(F.struct(part["part"].alias("part"), sent.alias("sent")))).alias("rows")))

    drawn = F.aggregate("parts", F.struct(free.alias("free"), empty.alias("rows")), one_part)["rows"]
    return row.select(F.inline(drawn))


def shuffle_into_shards(rows: DataFrame, n_shards: int, seed: int = 7) -> DataFrame:
    """Add ``shard``, from 0 on, and ``slot``, the row's place in its shard, from 0 on without gaps.

    ``rows`` should be narrow (ids, not texts), since they are exchanged twice.  The result
    depends on their values alone, not on how they are stored, and rows equal in all columns
    are dealt like any others.  Fewer rows than shards leave some shards empty.
    """
    columns = [F.col(f"`{c}`") for c in rows.columns]
    part = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 64 - PART_BITS)
    keyed = settled(rows.withColumn("__part", part))
    sent = communication_matrix(keyed.groupBy(F.col("__part").alias("part")).agg(F.count(F.lit(1)).alias("n")), n_shards, seed)
    ends = F.transform(F.sequence(F.lit(1), F.lit(n_shards)), lambda s: F.aggregate(F.slice("sent", F.lit(1), s), F.lit(0).cast("long"), lambda a, b: a + b))

    def at_random(step: int, *within: str) -> Column:
        return F.row_number().over(Window.partitionBy(*within).orderBy(F.xxhash64(F.lit(seed + step), *columns), *columns)) - 1

    # One row for each of the 2**PART_BITS partitions.
    ends = F.broadcast(sent.select(F.col("part").alias("__of"), ends.alias("__ends")))
    dealt = (keyed.withColumn("__turn", at_random(1, "__part")).join(ends, F.col("__part") == F.col("__of"))
             .withColumn("shard", F.size(F.filter("__ends", lambda end: end <= F.col("__turn")))))
    # A shard is put in order a range of random keys at a time.
    dealt = settled(dealt.withColumn("__part", F.shiftrightunsigned(F.xxhash64(F.lit(seed + 2), *columns), 64 - PART_BITS))
                    .select(*columns, "shard", "__part"))
    before = Window.partitionBy("shard").orderBy("__part")
    starts = (dealt.groupBy("shard", "__part").agg(F.count(F.lit(1)).alias("n"))
              .select(F.col("shard").alias("__shard"), F.col("__part").alias("__of"), (F.sum("n").over(before) - F.col("n")).alias("__start")))
    return (dealt.withColumn("__turn", at_random(3, "shard", "__part"))
            .join(F.broadcast(starts), (F.col("shard") == F.col("__shard")) & (F.col("__part") == F.col("__of")))
            .select(*columns, "shard", (F.col("__start") + F.col("__turn")).alias("slot")))
