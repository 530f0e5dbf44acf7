"""Remove every long byte string that occurs more than once, as a suffix array would find them.

A suffix array sorts all suffixes of a text, so that equal beginnings become
neighbours.  Here suffixes are grouped by hashes instead of sorted, and only some are
listed: of any ``length`` bytes at least one, chosen by the content alone, so equal
strings list it at the same place.  The hashes are those of a suffix's first bytes
(``lead``) and of all that a string of ``length`` bytes around them could hold
(``around``).

The groups of each batch are counted, and the counts of equally many batches merge.
When all batches are in, the counts become one table and all texts are joined with it:
where ``around`` is known twice, every string there is a repeat; where only ``lead``
is, the bytes around it are compared string by string.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.llm.common import in_parts, settled, small_batches
from loanlens.llm.rolling import SliceHashes, scramble

LEAD_BYTES = 40
# A lead with more different surroundings than this is compared by shuffling hashes, not inside one task.
HOT_LEAD = 2_000
DOC = ["doc_id", "text_hash"]
SUFFIX = "doc_id long, text_hash long, at int, lead long, around long"


def _least_in_each(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo("u8").max, "u8")
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    to_here = np.minimum.accumulate(blocks, axis=1).ravel()
    from_here = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(from_here[:len(values) - width + 1], to_here[width - 1:len(values)])


def _around(at: np.ndarray, n: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The bytes that strings of ``length`` holding the lead at ``at`` can cover."""
    return np.maximum(at - (length - LEAD_BYTES), 0), np.minimum(at + length, n)


def _suffixes(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place, lead and surroundings of the listed suffixes: those with the least lead hash of some ``length`` bytes."""
    if len(text) < length:
        return (np.zeros(0, "i4"),) + (np.zeros(0, "u8"),) * 2
    hashes = SliceHashes(np.frombuffer(text, "u1"))
    leads, width = hashes.every(LEAD_BYTES), length - LEAD_BYTES + 1
    least = _least_in_each(leads, width)
    edge = np.full(width - 1, np.iinfo("u8").max, "u8")
    greatest_least = ~_least_in_each(np.concatenate((edge, ~least, edge)), width)
    at = np.flatnonzero(leads == greatest_least)
    start, end = _around(at, len(text), length)
    return at.astype("i4"), leads[at], scramble(hashes.between(start, end) + (at - start).astype("u8"))


def suffix_array(texts: DataFrame, length: int) -> DataFrame:
    """The listed suffixes of each text (doc_id, text_hash, text as bytes), not yet in order."""
    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_parts(batches):
            found = [_suffixes(text, length) for text in batch["text"]]
            many = [len(at) for at, _, _ in found]
            at, lead, around = (np.concatenate(column) for column in zip(*found)) if found else (np.zeros(0),) * 3
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64").repeat(many).array,
                                "text_hash": batch["text_hash"].to_numpy("i8").repeat(many),
                                "at": at, "lead": lead.view("i8"), "around": around.view("i8")})
    return texts.mapInPandas(listed, SUFFIX)


def _witness() -> F.Column:
    return F.xxhash64(*DOC, "at")


@dataclass
class SuffixArrays:
    """Tables of (lead, around, how often, one witness), in no order inside; the table of the most batches first."""

    arrays: list[tuple[int, DataFrame]] = field(default_factory=list)

    def add(self, suffixes: DataFrame) -> None:
        """Add the table of a new batch; tables of equally many batches merge."""
        size, array = 1, suffixes.groupBy("lead", "around").agg(F.count("*").alias("n"), F.min(_witness()).alias("witness"))
        while self.arrays and self.arrays[-1][0] == size:
            older, rows = self.arrays.pop()
            size, array = size + older, self._merged([rows, array])
        self.arrays.append((size, array))

    @staticmethod
    def _merged(arrays: list[DataFrame]) -> DataFrame:
        union = arrays[0]
        for array in arrays[1:]:
            union = union.unionByName(array)
        return union.groupBy("lead", "around").agg(F.sum("n").alias("n"), F.min("witness").alias("witness"))

    def repeated(self) -> DataFrame:
        """The entries whose lead occurs more than once, with ``kinds``, how many surroundings it has."""
        arrays = [rows for _, rows in self.arrays]
        lead = Window.partitionBy("lead")
        return ((arrays[0] if len(arrays) == 1 else self._merged(arrays))
                .withColumn("total", F.sum("n").over(lead)).withColumn("kinds", F.count("*").over(lead))
                .where(F.col("total") > 1).drop("total"))


def _strings(rows: pd.DataFrame, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every string of ``length`` bytes in the rows' ``bytes``: its row, start in the document, hash with the lead, and identity."""
    sizes = rows["bytes"].str.len().to_numpy("i8")
    many, offset = sizes - length + 1, np.cumsum(sizes) - sizes
    row = np.repeat(np.arange(len(rows)), many)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(many) - many, many)
    hashes = SliceHashes(np.frombuffer(b"".join(rows["bytes"]), "u1")).every(length)[offset[row] + nth]
    start = rows["start"].to_numpy("i8")[row] + nth
    document = scramble(rows["doc_id"].fillna(-1).to_numpy("i8").view("u8") + scramble(rows["text_hash"].to_numpy("i8").view("u8")))
    return row, start, scramble(hashes + rows["lead"].to_numpy("i8").view("u8")[row]), scramble(document[row] + start.astype("u8"))


def _runs(rows: pd.DataFrame, row: np.ndarray, start: np.ndarray, length: int) -> pd.DataFrame:
    """Join the strings that start at neighbouring bytes of one row into spans."""
    first = np.flatnonzero(np.concatenate(([True], (row[1:] != row[:-1]) | (start[1:] != start[:-1] + 1))))[:len(row)]
    last = np.append(first[1:], len(row)) - 1
    owner = rows.iloc[row[first]]
    return pd.DataFrame({"doc_id": owner["doc_id"].array, "text_hash": owner["text_hash"].array,
                         "start": start[first], "end": start[last] + length if len(first) else start[first]})


def _compared(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    """Spans of the strings that occur at two places of these rows at least."""
    row, start, hashes, identity = _strings(rows, length)
    order = np.argsort(hashes)
    ordered, identity = hashes[order], identity[order]
    first = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
    twice = np.minimum.reduceat(identity, first) != np.maximum.reduceat(identity, first)
    found = np.sort(order[np.repeat(twice, np.diff(np.append(first, len(ordered))))])
    return _runs(rows, row[found], start[found], length)


SPAN = "doc_id long, text_hash long, start long, end long"


def _surroundings(marked: DataFrame, column: str, length: int) -> DataFrame:
    """The bytes around the suffixes that ``column`` lists for each text."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_parts(batches):
            out = []
            for doc_id, text_hash, text, listed in zip(batch["doc_id"].astype("Int64"), batch["text_hash"], batch["text"], batch[column]):
                for entry in listed:
                    start, end = _around(np.int64(entry["at"]), len(text), length)
                    out.append((doc_id, text_hash, entry["lead"], int(start), text[start:end]))
            yield pd.DataFrame(out, columns=["doc_id", "text_hash", "lead", "start", "bytes"]).astype({"doc_id": "Int64"})
    return (marked.where(F.size(column) > 0).select(*DOC, "text", column)
            .mapInPandas(cut, "doc_id long, text_hash long, lead long, start long, bytes binary"))


def _spans_by_lead(around: DataFrame, length: int) -> DataFrame:
    """Compare the surroundings of each lead inside one task."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in in_parts(batches):
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            going_on = rows["lead"] == rows["lead"].iat[-1]
            held = rows[going_on]
            if not going_on.all():
                yield _compared(rows[~going_on], length)
        if held is not None:
            yield _compared(held, length)
    return around.repartition("lead").sortWithinPartitions("lead").mapInPandas(compare, SPAN)


def _spans_by_string(around: DataFrame, length: int) -> DataFrame:
    """Compare the surroundings of leads that have too many for one task: each string becomes a row."""
    def strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in in_parts(batches):
            row, start, hashes, identity = _strings(rows, length)
            yield pd.DataFrame({"doc_id": rows["doc_id"].astype("Int64").array[row], "text_hash": rows["text_hash"].to_numpy()[row],
                                "start": start, "end": start + length, "string": hashes.view("i8"), "identity": identity.view("i8")})
    every = around.mapInPandas(strings, f"{SPAN}, string long, identity long")
    twice = (every.groupBy("string").agg(F.min("identity").alias("least"), F.max("identity").alias("most"))
             .where(F.col("least") != F.col("most")).select("string"))
    return every.join(twice, "string", "left_semi").select("doc_id", "text_hash", "start", "end")


def _cut(text: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[bytes, list[tuple[int, int]]]:
    """The text without the spans, and the spans with overlapping and touching ones joined."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    first = np.flatnonzero(np.concatenate(([True], starts[1:] > reach[:-1])))
    spans = list(zip(starts[first].tolist(), reach[np.append(first[1:], len(starts)) - 1].tolist()))
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at:start])
        at = end
    return b"".join([*kept, text[at:]]), spans


def remove_repeated_strings(documents: DataFrame, length: int = 200, batches: int = 1) -> DataFrame:
    """(doc_id, n_bytes, kept, spans) of each document: its UTF-8 bytes without repeated strings, and what was removed.

    A byte is removed if a string of ``length`` bytes that covers it also starts
    anywhere else, in another document, in a row that repeats this one, or in the
    same text.  All occurrences go, judged on the texts as they came.  A null text is
    an empty one.  Strings are equal if 64-bit hashes of them are.  ``batches`` says
    in how many steps the index grows.
    """
    if length < 2 * LEAD_BYTES:
        raise ValueError(f"strings must have at least {2 * LEAD_BYTES} bytes")
    small_batches(documents.sparkSession)
    text = F.coalesce(F.col("text"), F.lit(""))
    texts = documents.select(F.col("doc_id").cast("long"), F.xxhash64(text).alias("text_hash"), text.cast("binary").alias("text"))
    long_texts = texts.where(F.octet_length("text") >= length)
    index = SuffixArrays()
    for batch in range(batches):
        part = long_texts if batches == 1 else long_texts.where(F.pmod(F.hash("text_hash"), F.lit(batches)) == batch)
        index.add(suffix_array(part, length))
    found = suffix_array(long_texts, length).join(index.repeated(), ["lead", "around"])
    # Where the surroundings are known twice, one witness stands for all of them in the comparison.
    unlike = (F.col("kinds") > 1) & ((F.col("n") == 1) | (F.col("witness") == _witness()))
    entry, hot = F.struct("lead", "at"), F.col("kinds") > HOT_LEAD
    marks = settled(found.groupBy(*DOC).agg(
        F.collect_list(F.when(F.col("n") > 1, F.col("at"))).alias("whole"),
        F.collect_list(F.when(unlike & ~hot, entry)).alias("few"), F.collect_list(F.when(unlike & hot, entry)).alias("many")))

    def same(other: str) -> F.Column:
        return F.col("doc_id").eqNullSafe(F.col(f"{other}_doc")) & (F.col("text_hash") == F.col(f"{other}_hash"))

    marks = marks.select(F.col("doc_id").alias("m_doc"), F.col("text_hash").alias("m_hash"), "whole", "few", "many")
    marked = texts.join(marks, same("m"), "left")
    spans = (_spans_by_lead(_surroundings(marked, "few", length), length)
             .unionByName(_spans_by_string(_surroundings(marked, "many", length), length))
             .groupBy(F.col("doc_id").alias("s_doc"), F.col("text_hash").alias("s_hash"))
             .agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_parts(batches):
            out = []
            for doc_id, text, whole, starts, ends in zip(batch["doc_id"].astype("Int64"), *(batch[c] for c in ("text", "whole", "starts", "ends"))):
                sides = [_around(np.asarray(whole, "i8"), len(text), length)] if whole is not None and len(whole) else []
                sides += [(np.asarray(starts, "i8"), np.asarray(ends, "i8"))] if starts is not None else []
                kept, gone = _cut(text, *(np.concatenate(side) for side in zip(*sides))) if sides else (text, [])
                out.append((doc_id, len(text), kept, [{"start": a, "end": b} for a, b in gone]))
            yield pd.DataFrame(out, columns=["doc_id", "n_bytes", "kept", "spans"]).astype({"doc_id": "Int64"})

    return (marked.join(spans, same("s"), "left").select("doc_id", "text", "whole", "starts", "ends")
            .mapInPandas(cut, "doc_id long, n_bytes long, kept binary, spans array<struct<start:long,end:long>>"))
