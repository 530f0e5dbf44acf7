"""Quality classifier: logistic regression over hashed word n-grams, trained by follow-the-regularised-leader."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.common import small_batches
from loanlens.llm.rolling import SliceHashes
from loanlens.llm.training import labelled_sample

FEATURE_BITS = 20
ACCEPTED = 0.3
# Bytes of text whose words are hashed at once.
CHUNK = 1 << 20

# The kind of each byte: white space, letters and digits (with all bytes of other scripts), or signs.
_KIND = np.full(256, 2, "u1")
_KIND[[9, 10, 11, 12, 13, 32]] = 0
_KIND[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1


def _features(text: bytes) -> np.ndarray:
    """The hashed words and word pairs of a text, each as often as it occurs.

    A word is a run of letters and digits or a run of signs, so that signs count
    whatever word they hang on.  All pairs of a word with itself are one feature.
    """
    out, start = [], 0
    while start < len(text):
        stop = start + CHUNK
        if stop < len(text):  # end a chunk between words, where there is such a place
            space = max(text.rfind(b" ", start, stop), text.rfind(b"\n", start, stop))
            stop = space + 1 if space > start else stop
        codes = np.frombuffer(text[start:stop], "u1")
        kind = _KIND[codes]
        edges = np.flatnonzero(np.concatenate(([True], kind[1:] != kind[:-1], [True])))
        begins, ends = edges[:-1], edges[1:]
        word = kind[begins] > 0
        words = SliceHashes(codes).between(begins[word], ends[word])
        pairs = words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:]
        pairs[words[:-1] == words[1:]] = 1
        out += [words, pairs * np.uint64(0xD6E8FEB86659FD93)]
        start = stop
    return (np.concatenate(out) >> np.uint64(64 - FEATURE_BITS)).astype("i4") if out else np.zeros(0, "i4")


def _probability(weights: np.ndarray, bias: float, features: np.ndarray) -> float:
    """The model's score of a text: its features' weights, scaled by the root of their number."""
    margin = bias + weights[features].sum(dtype="f8") / max(1.0, len(features)) ** 0.5
    return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))


class FollowTheLeader:
    """Per-coordinate follow-the-regularised-leader updates for logistic loss; the last coordinate is the bias."""

    def __init__(self, rate: float = 2.0, l1: float = 0.2, l2: float = 0.1):
        self.rate, self.l1, self.l2 = rate, l1, l2
        self.lead = np.zeros((1 << FEATURE_BITS) + 1)
        self.squares = np.zeros((1 << FEATURE_BITS) + 1)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        lead = self.lead[at]
        pull = np.sign(lead) * self.l1 - lead
        return np.where(np.abs(lead) <= self.l1, 0.0, pull / ((1 + np.sqrt(self.squares[at])) / self.rate + self.l2))

    def learn(self, features: np.ndarray, label: int) -> None:
        at, counts = np.unique(features, return_counts=True)
        at = np.append(at, len(self.lead) - 1)
        values = np.append(counts / max(1.0, len(features)) ** 0.5, 1.0)
        weights = self.weights(at)
        slope = (1 / (1 + np.exp(-np.clip(weights @ values, -30, 30))) - label) * values
        before = self.squares[at]
        self.squares[at] = before + slope ** 2
        self.lead[at] += slope - (np.sqrt(self.squares[at]) - np.sqrt(before)) / self.rate * weights


def train_quality(documents: DataFrame, labels: DataFrame, per_label: int = 8000, rounds: int = 4) -> np.ndarray:
    """Weights of the features and, last, the bias.

    Learns from up to ``per_label`` documents of either label (``labels``: doc_id,
    label 0 or 1), in random order and ``rounds`` times.  The method goes from row to
    row, so this bounded sample streams through one task.  Without labels every
    weight is 0.
    """
    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, sample = FollowTheLeader(), []
        for batch in batches:
            sample += [(_features(text.encode()), int(label)) for text, label in zip(batch["text"], batch["label"])]
        for _ in range(rounds):
            for features, label in sample:
                model.learn(features, label)
        yield pd.DataFrame({"weights": [model.weights().astype("<f4").tobytes()]})

    sample = labelled_sample(documents, labels, per_label).repartition(1).sortWithinPartitions("place", "label", "text")
    found = sample.mapInPandas(learn, "weights binary").first()
    return np.frombuffer(found["weights"], "<f4") if found else np.zeros((1 << FEATURE_BITS) + 1, "f4")


def score_quality(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """``documents`` with ``score``, the probability of label 1; a null text is scored as an empty one."""
    small_batches(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        weights = shared.value
        return pd.Series([_probability(weights, float(weights[-1]), _features(text or b"")) for text in texts], dtype="f8")

    return documents.withColumn("score", score(F.col("text").cast("binary")))


def accepted(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """The documents that the model doesn't reject, with their own columns."""
    scored = score_quality(documents.withColumn("__own", F.struct(*documents.columns)), weights)
    return scored.where(F.col("score") >= ACCEPTED).select("__own.*")
