"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.common import small_batches
from loanlens.llm.rolling import SliceHashes
from loanlens.llm.training import labelled_sample

UNKNOWN = "und"
BUCKET_BITS = 16
GRAMS = (2, 3)
# Characters whose n-grams are hashed at once.
CHUNK = 1 << 19
SMOOTHING = 0.5


def _gram_buckets(text: str) -> Iterator[np.ndarray]:
    """The buckets of every character n-gram of a text, a chunk at a time."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")
    for start in range(0, len(codes), CHUNK):
        # Chunks overlap, so that no n-gram is lost between them.
        hashes = SliceHashes(codes[start:start + CHUNK + max(GRAMS) - 1])
        for width in GRAMS:
            grams = hashes.every(width) if len(codes) - start >= width else np.zeros(0, "u8")
            yield (grams[:CHUNK] >> np.uint64(64 - BUCKET_BITS)).astype("i4")


@dataclass(frozen=True)
class LanguageModel:
    """The languages, and for each the log-probability of every bucket and of the language itself."""

    languages: tuple[str, ...]
    log_grams: np.ndarray
    log_prior: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        total = self.log_prior.copy()
        for buckets in _gram_buckets(text):
            total += [row[buckets].sum(dtype="f8") for row in self.log_grams]
        best = int(total.argmax())
        return self.languages[best], float(1 / np.exp(total - total[best]).sum())


def train_languages(documents: DataFrame, labels: DataFrame, per_language: int = 2000) -> LanguageModel:
    """Count n-grams over up to ``per_language`` documents of each label; a model without labels predicts ``und``."""
    def count(language: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(1 << BUCKET_BITS, "f8")
        for text in rows["text"]:
            for buckets in _gram_buckets(text):
                counts += np.bincount(buckets, minlength=len(counts))
        logs = np.log((counts + SMOOTHING) / (counts + SMOOTHING).sum()).astype("<f4")
        return pd.DataFrame({"label": [language[0]], "n": [len(rows)], "logs": [logs.tobytes()]})

    found = (labelled_sample(documents, labels, per_language).groupBy("label")
             .applyInPandas(count, "label string, n long, logs binary").orderBy("label").collect())
    if not found:
        return LanguageModel((), np.zeros((0, 1 << BUCKET_BITS), "f4"), np.zeros(0))
    n = np.array([row["n"] for row in found], "f8")
    return LanguageModel(tuple(row["label"] for row in found),
                         np.stack([np.frombuffer(row["logs"], "<f4") for row in found]), np.log(n / n.sum()))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score``, the model's probability of it.

    A text that is null or has no letter is ``und`` with score 0.
    """
    small_batches(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(text) for text in texts], columns=["lang_pred", "score"])

    return documents.withColumn("__lang", predict("text")).select(
        *[c for c in documents.columns if c not in ("lang_pred", "score")], "__lang.lang_pred", "__lang.score")
