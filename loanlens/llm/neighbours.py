"""Approximate nearest neighbours by cosine: a forest of random-projection trees, then exact scores.

Trees are fitted on a bounded sample and then file every vector in leaves of bounded
size, so a larger table has deeper trees.  A query walks all trees through one priority
queue and opens the leaves that lie nearest, whichever tree they are in.  How many it
opens is measured: a few queries are first answered exactly, and the number is set so
that the forest finds what they found.  The vectors of opened leaves are scored exactly.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from loanlens.llm.common import broadcast_if_small, settled

TREES = 12
LEAF = 64
SAMPLE = 8192
# The queries answered exactly beforehand, and the share of their neighbours that the forest must find.
CHECKED, RECALL = 200, 0.95
# Neighbouring leaves travel together, as a branch of about this many vectors.
BRANCH = 8192
# Vectors and queries of a branch that one task scores against each other.
BLOCK_VECTORS, BLOCK_QUERIES = 20_000, 20_000
FOUND = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class Forest:
    """Complete trees of one depth, with a direction for each level and a median for each node.

    ``directions`` is (tree, level, dimension) and ``medians`` (tree, level, node).
    Nodes below level ``fitted`` split at the median of their ancestor on that level,
    so the medians stay few however deep the trees are.
    """

    directions: np.ndarray
    medians: np.ndarray
    fitted: int

    @property
    def depth(self) -> int:
        return self.directions.shape[1]

    def median(self, tree: int, level: int, node):
        return self.medians[tree, level, node >> max(0, level - self.fitted)]

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree; leaves of all trees are numbered in one row."""
        out = np.zeros((len(vectors), len(self.directions)), "i8")
        for tree, directions in enumerate(self.directions):
            along, node = vectors @ directions.T, out[:, tree]
            for level in range(self.depth):
                node = 2 * node + (along[:, level] > self.median(tree, level, node))
            out[:, tree] = node + (tree << self.depth)
        return out

    def nearest_leaves(self, query: np.ndarray) -> Iterator[int]:
        """All leaves, those first whose splits agree most with where the query lies.

        A leaf's agreement is the sum of the query's distances from the splits above it,
        counted against the leaf where it lies on the other side.
        """
        along = self.directions @ query
        queue = []
        for tree in range(len(along)):
            node, best = 0, 0.0
            for level in range(self.depth):
                away = along[tree, level] - self.median(tree, level, node)
                node, best = 2 * node + int(away > 0), best + abs(away)
            queue.append((-best, tree, 0, 0))
        heapq.heapify(queue)
        while queue:
            cost, tree, level, node = heapq.heappop(queue)
            if level == self.depth:
                yield (tree << self.depth) + node
                continue
            away = along[tree, level] - self.median(tree, level, node)
            near = 2 * node + int(away > 0)
            heapq.heappush(queue, (cost, tree, level + 1, near))
            heapq.heappush(queue, (cost + 2 * abs(away), tree, level + 1, near ^ 1))


def fit_forest(sample: np.ndarray, n_vectors: int, trees: int = TREES, leaf: int = LEAF, seed: int = 7) -> Forest:
    """Trees that divide ``n_vectors`` vectors like those of the sample into leaves of about ``leaf``."""
    sample = np.unique(sample, axis=0)  # copies would leave one side of a split empty
    depth = max(0, round(np.log2(max(n_vectors, 1) / leaf)))
    fitted = min(depth, max(0, int(np.log2(max(len(sample), 1) / 8))))
    directions = np.random.default_rng(seed).normal(size=(trees, depth, sample.shape[1]))
    directions /= np.linalg.norm(directions, axis=2, keepdims=True)
    forest = Forest(directions, np.zeros((trees, depth, 2 ** fitted)), fitted)
    for tree in range(trees):
        node = np.zeros(len(sample), int)
        for level in range(depth):
            along = pd.Series(sample @ directions[tree, level])
            found = along.groupby(node >> max(0, level - fitted)).median()
            forest.medians[tree, level, found.index] = found
            node = 2 * node + (along.to_numpy() > forest.median(tree, level, node))
    return forest


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """(vec_id, vector) of the rows whose vector isn't null or zero and holds finite numbers only."""
    vector = F.col("embedding")
    if embeddings.schema["embedding"].dataType.simpleString() != ArrayType(FloatType()).simpleString():
        vector = vector.cast("array<double>")
    limit = F.lit(float("inf"))
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < limit)) & F.exists(vector, lambda x: x != 0)
    return embeddings.where(F.col("vec_id").isNotNull() & fine).select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"))


def _units(vectors: pd.Series) -> np.ndarray:
    """The vectors as rows of length one."""
    rows = np.stack(vectors.to_numpy()).astype("f8", copy=False)
    scaled = rows / np.abs(rows).max(axis=1, keepdims=True)  # keeps squares of extreme numbers finite
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def _best(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest vectors to each query in the leaves that it opens, ties to the smaller id."""
    out = {"query_id": [np.zeros(0, "i8")], "vec_id": [np.zeros(0, "i8")], "score": [np.zeros(0)]}
    if len(queries) and len(vectors):
        vectors = vectors.drop_duplicates(["leaf", "vec_id"]).sort_values("leaf")
        filed, ids, rows = vectors["leaf"].to_numpy(), vectors["vec_id"].to_numpy("i8"), _units(vectors["vector"])
        for query_id, unit, leaves in zip(queries["vec_id"], _units(queries["vector"]), queries["leaves"]):
            spans = zip(np.searchsorted(filed, leaves), np.searchsorted(filed, leaves, "right"))
            some = np.concatenate([np.arange(*span) for span in spans])
            some = some[ids[some] != query_id]
            near = rows[some] @ unit
            if len(some) > k:
                some = some[near >= np.partition(near, -k)[-k] - 1e-9]
            # One by one, equal vectors get equal scores; a matrix product may differ in the last bit.
            score = (rows[some] * unit).sum(axis=1)
            first = np.lexsort((ids[some], -score))[:k]
            out["query_id"].append(np.full(len(first), query_id))
            out["vec_id"].append(ids[some][first])
            out["score"].append(score[first])
    return pd.DataFrame({name: np.concatenate(parts) for name, parts in out.items()})


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def leaves_to_open(forest: Forest, vectors: DataFrame, checked: pd.DataFrame, k: int, recall: float) -> int:
    """How many leaves a query must open to find this share of its ``k`` nearest vectors.

    Measured on the ``checked`` queries, which are compared with every vector.
    """
    checked = checked.assign(leaves=[[0]] * len(checked))
    units = dict(zip(checked["vec_id"], _units(checked["vector"])))
    shared = vectors.sparkSession.sparkContext.broadcast((forest, checked, units))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            best = _best(shared.value[1], batch.assign(leaf=0), k)
            yield best.merge(batch.drop_duplicates("vec_id"), on="vec_id")

    @F.pandas_udf("long")
    def opened_before(query_id: pd.Series, rows: pd.Series) -> pd.Series:
        trees, _, queries = shared.value
        mine = trees.leaves(_units(rows)) if len(rows) else []
        return pd.Series([next(n for n, leaf in enumerate(trees.nearest_leaves(queries[query]), 1) if leaf in wanted)
                          for query, wanted in zip(query_id, map(set, np.asarray(mine).tolist()))], dtype="i8")

    kind = vectors.schema["vector"].dataType.simpleString()
    nearest = _ranked(vectors.mapInPandas(compare, f"{FOUND}, vector {kind}"), k)
    places = nearest.select(opened_before("query_id", "vector").alias("place")).toPandas()["place"]
    return int(places.quantile(recall, "higher")) if len(places) else 1


def nearest_neighbours(embeddings: DataFrame, queries: DataFrame, k: int = 5, trees: int = TREES, leaf: int = LEAF,
                       recall: float = RECALL, sample: int = SAMPLE, checked: int = CHECKED) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest vectors found for each query, itself left out.

    Both tables have ``vec_id`` and ``embedding``; see :func:`usable_vectors` for the
    rows that take part.  Of vectors of several lengths, only those of the commonest
    take part (ties: the longest).  Rows that repeat one another count once; other rows
    must differ in ``vec_id``.  The trees are fitted on about ``sample`` vectors and file
    all of them.  Queries open as many leaves as about ``checked`` of them need to find
    the share ``recall`` of their true neighbours.
    """
    spark = embeddings.sparkSession
    vectors, asked = usable_vectors(embeddings), usable_vectors(queries)
    common = vectors.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    asked = asked.where(F.size("vector") == (common["length"] if common else 0))
    n_asked = asked.count()
    if not n_asked:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    vectors = vectors.where(F.size("vector") == common["length"])

    def some(rows: DataFrame, n: int, of: int) -> pd.DataFrame:
        """About ``n`` rows by the hashes of their ids; where few ids repeat so often that none is hit, any ``n``."""
        drawn = rows.where(F.pmod(F.xxhash64(F.lit(5), "vec_id"), F.lit(of)) < n).dropDuplicates(["vec_id"]).toPandas()
        return drawn if len(drawn) else rows.limit(n).toPandas().drop_duplicates("vec_id")

    forest = fit_forest(_units(some(vectors, sample, common["count"])["vector"]), common["count"], trees, leaf)
    n_opened = leaves_to_open(forest, vectors, some(asked, checked, n_asked), k, recall)
    shared = spark.sparkContext.broadcast(forest)
    low_bits = min(forest.depth, max(0, round(np.log2(BRANCH / leaf))))

    @F.pandas_udf("array<long>")
    def leaves(rows: pd.Series) -> pd.Series:
        return pd.Series(list(shared.value.leaves(_units(rows))) if len(rows) else [], dtype=object)

    @F.pandas_udf("array<array<long>>")
    def opened(rows: pd.Series) -> pd.Series:
        def by_branch(unit: np.ndarray) -> list[np.ndarray]:
            found = np.sort([leaf for leaf, _ in zip(shared.value.nearest_leaves(unit), range(n_opened))])
            return np.split(found, np.flatnonzero(np.diff(found >> low_bits)) + 1)
        return pd.Series([by_branch(unit) for unit in (_units(rows) if len(rows) else [])], dtype=object)

    filed = (vectors.withColumn("leaf", F.explode(leaves("vector")))
             .withColumn("branch", F.shiftright("leaf", low_bits)))
    opens = (asked.withColumn("leaves", F.explode(opened("vector")))
             .withColumn("branch", F.shiftright(F.col("leaves")[0], low_bits)))
    # A branch with many vectors or queries is scored in blocks.
    blocks = broadcast_if_small(settled(
        filed.groupBy("branch").agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias("v_blocks"))
        .join(opens.groupBy("branch").agg(F.ceil(F.count("*") / BLOCK_QUERIES).alias("q_blocks")), "branch")))

    def block(n: str) -> F.Column:
        return F.pmod(F.xxhash64("vec_id"), F.col(n))

    def every(n: str) -> F.Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))

    filed = filed.join(blocks, "branch").withColumn("v_block", block("v_blocks")).withColumn("q_block", every("q_blocks"))
    opens = opens.join(blocks, "branch").withColumn("q_block", block("q_blocks")).withColumn("v_block", every("v_blocks"))
    at = ["branch", "v_block", "q_block"]
    found = (opens.select(*at, "vec_id", "vector", "leaves").groupBy(at)
             .cogroup(filed.select(*at, "vec_id", "vector", "leaf").groupBy(at))
             .applyInPandas(lambda q, v: _best(q, v, k), FOUND))
    return _ranked(found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")), k).select("query_id", "rank", "vec_id", "score")
