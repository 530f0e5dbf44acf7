"""SimHash near-dedup over a hierarchical index in Gray order.

Two fingerprints that differ in few bits agree in most blocks of bits, so each
fingerprint is filed under the few choices of blocks that can agree.  Inside a
choice the fingerprints are sorted by Gray rank, which puts shared leading bits
next to each other: runs of one leading pattern become the upper nodes of a tree.
Pairs of nodes are followed downwards while the bits in which their patterns
differ add up to the allowed distance at most; all below a wider pair is left out
at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.common import settled, small_batches
from loanlens.operators.groups import connected_components

SEED = 42
# Bits compared at one level of the tree, and node pairs followed at once.
LEVEL_BITS = 8
PAIRS_AT_ONCE = 1 << 20


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The 64-bit SimHash of a UTF-8 text; 0 if it has no words.

    Words end at ASCII white space, A to Z count as lower case, and every shingle
    counts each time it occurs.  A text of fewer words is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(width))))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    votes, n = np.zeros(64, "i8"), len(words) - width + 1
    while len(some := np.fromiter(islice(hashes, 1 << 14), "<u8")):
        votes += np.unpackbits(some.view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype="u4")
    return int(np.packbits(votes * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint) of each document, the fingerprint as a signed long; a null text is an empty one."""
    small_batches(documents.sparkSession)

    @F.pandas_udf("long")
    def of(text: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(x or b"", shingle_words) for x in text], "u8").view("i8"))

    return documents.select("doc_id", of(F.col("text").cast("binary")).alias("fingerprint"))


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each 64-bit code in the Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _close_pairs(codes: np.ndarray, first_bits: int, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of distinct ``codes``, in Gray order, that share ``first_bits`` leading bits and differ in ``distance`` at most."""
    depths = [first_bits, *range(first_bits + LEVEL_BITS, 64, LEVEL_BITS), 64]
    # The nodes of a level: where each run of one leading pattern starts, and after all the end.
    levels = []
    for depth in depths:
        pattern = codes >> np.uint64(64 - depth)
        levels.append(np.flatnonzero(np.concatenate(([True], pattern[1:] != pattern[:-1], [True]))))
    top = np.arange(len(levels[0]) - 1)
    waiting = [(0, top, top, np.zeros(len(top), "u1"))]
    while waiting:
        level, a, b, differ = waiting.pop()
        if level == len(depths) - 1:
            apart = a != b
            yield a[apart], b[apart]
            continue
        if len(a) > 1:
            below = np.searchsorted(levels[level + 1], levels[level])
            many = (below[a + 1] - below[a]) * (below[b + 1] - below[b])
            if (many.sum() > PAIRS_AT_ONCE):
                half = len(a) // 2
                waiting += [(level, x[:half], y[:half], d[:half]) for x, y, d in [(a, b, differ)]]
                waiting += [(level, x[half:], y[half:], d[half:]) for x, y, d in [(a, b, differ)]]
                continue
        else:
            below = np.searchsorted(levels[level + 1], levels[level])
            many = (below[a + 1] - below[a]) * (below[b + 1] - below[b])
        pair = np.repeat(np.arange(len(a)), many)
        nth = np.arange(len(pair)) - np.repeat(np.cumsum(many) - many, many)
        wide = (below[b + 1] - below[b])[pair]
        left, right = below[a][pair] + nth // wide, below[b][pair] + nth % wide
        once = left <= right
        pair, left, right = pair[once], left[once], right[once]
        shift, bits = np.uint64(64 - depths[level + 1]), depths[level + 1] - depths[level]
        start = levels[level + 1]
        other = ((codes[start[left]] ^ codes[start[right]]) >> shift) & np.uint64((1 << bits) - 1)
        total = differ[pair] + np.bitwise_count(other)
        near = total <= distance
        waiting.append((level + 1, left[near], right[near], total[near]))


def _local_links(codes: np.ndarray, nodes: np.ndarray, first_bits: int, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """One link for each node that reaches a smaller one: to the least that it reaches here."""
    order = np.argsort(gray_rank(codes))
    codes, nodes = codes[order], nodes[order]
    pairs = list(_close_pairs(codes, first_bits, distance))
    a, b = (np.concatenate(side) for side in zip(*pairs)) if pairs else (np.zeros(0, int),) * 2
    least = nodes.copy()
    while True:
        before = least.copy()
        low = np.minimum(least[a], least[b])
        np.minimum.at(least, a, low)
        np.minimum.at(least, b, low)
        if (before == least).all():
            moved = least != nodes
            return nodes[moved], least[moved]


def _blocks(distance: int) -> list[tuple[int, int]]:
    """(shift, width) of twice as many blocks of bits as may differ; at least half of them agree in a close pair."""
    edges = np.linspace(0, 64, 2 * max(1, distance) + 1).astype(int)
    return [(int(a), int(b - a)) for a, b in zip(edges, edges[1:])]


def close_links(distinct: DataFrame, distance: int) -> DataFrame:
    """Links (node, low) that join the ``fingerprint`` rows within ``distance`` bits into the components they form."""
    blocks = _blocks(distance)
    choices = [(chosen, [b for b in blocks if b not in chosen]) for chosen in combinations(blocks, len(blocks) - max(1, distance))]

    def placed(parts: list[tuple[int, int]]) -> tuple[F.Column, int]:
        """The chosen blocks' bits side by side, and how many they are."""
        code, width = F.lit(0).cast("long"), 0
        for shift, bits in parts:
            part = F.shiftrightunsigned("fingerprint", shift).bitwiseAND(F.lit((1 << bits) - 1).cast("long"))
            code, width = code.bitwiseOR(F.shiftleft(part, width)), width + bits
        return code, width

    filed = []
    for number, (chosen, rest) in enumerate(choices):
        (head, head_bits), (tail, tail_bits) = placed(list(chosen)), placed(rest)
        filed.append(F.struct(F.lit(number).alias("choice"), head.alias("head"),
                              F.shiftleft(head, tail_bits).bitwiseOR(tail).alias("code")))
    first_bits = min(sum(width for _, width in chosen) for chosen, _ in choices)

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def linked(part: pd.DataFrame) -> pd.DataFrame:
            node, low = zip(*(_local_links(rows["code"].to_numpy("i8").view("u8"), rows["node"].to_numpy("i8"), first_bits, distance)
                              for _, rows in part.groupby("choice")))
            return pd.DataFrame({"node": np.concatenate(node), "low": np.concatenate(low)})

        held = None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            # Rows arrive by choice and head; the last of them may go on in the next batch.
            last = (rows["choice"] == rows["choice"].iat[-1]) & (rows["head"] == rows["head"].iat[-1])
            held = rows[last]
            if not last.all():
                yield linked(rows[~last])
        if held is not None:
            yield linked(held)

    return (distinct.select("node", F.explode(F.array(*filed)).alias("filed")).select("node", "filed.*")
            .repartition("choice", "head").sortWithinPartitions("choice", "head").mapInPandas(links, "node long, low long"))


def near_duplicates(documents: DataFrame, shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) of each document.

    Documents whose fingerprints differ in at most ``distance`` bits are linked;
    ``component_id`` is the smallest id that links reach.  Texts without words have
    the fingerprint 0 and are linked like any other.  A row without a ``doc_id``
    takes the component of its fingerprint, null if it is alone there.
    """
    marked = settled(fingerprints(documents, shingle_words))
    distinct = settled(marked.where(F.col("doc_id").isNotNull()).groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    joined = connected_components(close_links(distinct, distance))
    component = (distinct.join(joined, "node", "left")
                 .select("fingerprint", F.coalesce("low", "node").alias("component_id")))
    return marked.join(component, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def one_of_each(documents: DataFrame, shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """``documents`` with one document, that of the smallest id, left of each near-duplicate group.

    Rows without a ``doc_id`` can't be told apart and stay.
    """
    groups = near_duplicates(documents, shingle_words, distance)
    gone = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    return documents.join(gone, "doc_id", "left_anti").select(*documents.columns)
