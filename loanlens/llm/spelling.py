"""Grouping the spelling variants of a vocabulary.

Two words are near if one inserted, deleted or replaced letter turns one into the
other.  Letters are first hashed to a few symbols, so that the strings within one
edit of a reduced word are few enough to list.  Those that are the reduced form of
some word, whatever it is, lead to candidates, which are then compared as written.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.common import ascii_lower, settled
from loanlens.llm.rolling import scramble

LETTER = r"[A-Za-zÀ-ÿ]"
# Reduced words are marked in a bitmap of this many bits (8 MB), whatever their number.
BITMAP_BITS = 26
_ROW_BITS = 15
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
# Letters handled at a time; a longer word is handled alone.
_LETTERS = 1 << 18


def document_words(documents: DataFrame, min_chars: int = 7) -> DataFrame:
    """(doc_id, word) for each run of at least ``min_chars`` letters of the whole texts, A to Z in lower case."""
    runs = F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(f"{LETTER}{{{min_chars},}}"), F.lit(0))
    return documents.select("doc_id", F.explode(runs).alias("word"))


def _by_length(words: pd.Series, symbols: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(places in ``words``, matrix of their letters' symbols from 1 on) for words of one length at a time."""
    lengths = words.str.len().to_numpy()
    for length in np.unique(lengths):
        places = np.flatnonzero(lengths == length)
        step = max(1, _LETTERS // max(1, int(length)))
        for start in range(0, len(places), step):
            some = places[start:start + step]
            letters = np.frombuffer("".join(words.iloc[some]).encode("utf-32-le"), "<u4").astype("u8")
            yield some, (scramble(letters) % np.uint64(symbols) + np.uint64(1)).reshape(len(some), length)


def _finished(sums: np.ndarray, length: int) -> np.ndarray:
    return scramble(sums + np.uint64(length)).view("i8")


def _powers(length: int) -> np.ndarray:
    up = np.full(length + 1, _BASE)
    up[0] = 1
    return np.multiply.accumulate(up)


def reduced_keys(words: pd.Series, symbols: int) -> np.ndarray:
    """The key of each word's reduced form: a hash of its symbols in order."""
    keys = np.zeros(len(words), "i8")
    for places, reduced in _by_length(words, symbols):
        length = reduced.shape[1]
        keys[places] = _finished((reduced * _powers(length)[:length]).sum(axis=1, dtype="u8"), length)
    return keys


def _one_edit(reduced: np.ndarray, symbols: int) -> Iterator[np.ndarray]:
    """Keys of all strings within one edit of each reduced word, one kind of edit at a time."""
    n, length = reduced.shape
    up = _powers(length)
    before = np.zeros((n, length + 1), "u8")
    np.cumsum(reduced * up[:length], axis=1, out=before[:, 1:])
    whole = before[:, -1:]
    yield _finished(whole, length)
    yield _finished(before[:, :-1] + (whole - before[:, 1:]) * _BACK, length - 1)
    moved = before + (whole - before) * _BASE
    for symbol in range(1, symbols + 1):
        yield _finished(whole + (np.uint64(symbol) - reduced) * up[:length], length)
        yield _finished(moved + np.uint64(symbol) * up, length + 1)


def _bit(key: F.Column | np.ndarray):
    """Where in the bitmap a key is marked."""
    if isinstance(key, np.ndarray):
        return key.view("u8") >> np.uint64(64 - BITMAP_BITS)
    return F.shiftrightunsigned(key, 64 - BITMAP_BITS)


def _bitmap(keyed: DataFrame) -> np.ndarray:
    """Which bits the keys of ``keyed`` set; its size is fixed."""
    rows = (keyed.select(_bit(F.col("key")).alias("bit"))
            .groupBy(F.shiftright("bit", _ROW_BITS).alias("row"))
            .agg(F.bitmap_construct_agg(F.col("bit").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))).alias("bits"))).collect()
    bitmap = np.zeros((1 << (BITMAP_BITS - _ROW_BITS), 1 << (_ROW_BITS - 3)), "u1")
    for row in rows:
        bitmap[row["row"]] = np.frombuffer(row["bits"], "u1")
    return bitmap.reshape(-1)


def near_words(vocabulary: DataFrame, symbols: int = 8) -> DataFrame:
    """(word, n, near, near_n) for every word and each word near it.

    ``vocabulary`` has distinct ``word`` and their count ``n``.
    """
    def with_key(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(key=reduced_keys(batch["word"], symbols))

    keyed = settled(vocabulary.select("word", "n").mapInPandas(with_key, "word string, n long, key long"))
    bits = keyed.sparkSession.sparkContext.broadcast(_bitmap(keyed))

    def neighbourhood(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for places, reduced in _by_length(batch["word"], symbols):
                owners, keys = [], []
                for found in _one_edit(reduced, symbols):
                    bit = _bit(found)
                    marked = (bits.value[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype("u1")) & 1
                    row, column = np.nonzero(marked)
                    owners.append(row)
                    keys.append(found[row, column])
                pairs = pd.DataFrame({"owner": np.concatenate(owners), "key": np.concatenate(keys)}).drop_duplicates()
                rows = batch.iloc[places[pairs["owner"]]]
                yield pd.DataFrame({"word": rows["word"].to_numpy(), "n": rows["n"].to_numpy(), "key": pairs["key"].to_numpy()})

    asked = keyed.select("word", "n").mapInPandas(neighbourhood, "word string, n long, key long")
    others = keyed.select(F.col("word").alias("near"), F.col("n").alias("near_n"), "key")
    return (asked.join(others, "key").where(F.levenshtein("word", "near", 1) == 1)
            .select("word", "n", "near", "near_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): where following forms from each word ends.

    Each pass doubles the steps taken.  A form is always more frequent than its
    word, so there are no circles.
    """
    reached = settled(forms.select("word", F.col("form").alias("root")))
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        stepped = settled(reached.join(further, "root", "left"))
        reached = stepped.select("word", F.coalesce("further", "root").alias("root"))
        if stepped.where(F.col("further").isNotNull()).isEmpty():
            return reached


def spelling_variants(words: DataFrame, min_chars: int = 7, min_count: int = 2, ratio: int = 10,
                      symbols: int = 8) -> DataFrame:
    """The more usual form of each word of ``words``, which has a row for each time that a ``word`` is used.

    Words count if they have ``min_chars`` code points and are used ``min_count``
    times.  A word's ``form`` is the most frequent word near it (of equally frequent
    ones the first in code-point order), if that is ``ratio`` times as frequent as the
    word, else null; ``root`` is where following forms ends.  ``n_near`` counts the words
    near it.  Null words are left out, repeated rows count, and an empty table gives none.
    """
    vocabulary = settled(words.where(F.char_length("word") >= max(1, min_chars)).groupBy("word")
                         .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form")))
    near = near_words(vocabulary, symbols).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    best_n = -F.col("best.order")
    usual = best_n >= ratio * F.col("n")
    found = settled(vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("best.form")).alias("form"), F.when(usual, best_n).alias("form_n")))
    roots = _roots(found.where(F.col("form").isNotNull()))
    return (found.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
