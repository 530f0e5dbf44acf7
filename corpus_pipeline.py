"""From crawled documents to packed training sequences, one written table after another.

Each stage is (name, function of (spark, docs, corpus_dir)) and returns a DataFrame,
which is written before the next one reads it.  All but the last return the columns
of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens.llm import jobs, lines, mixing, packing, quality_model, simhash
from loanlens.llm.common import read_corpus, settled
from loanlens.session import new_run_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Leave out the documents that the quality classifier rejects."""
    return quality_model.accepted(docs, jobs.quality_weights(spark, corpus_dir))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Leave each line that three documents or more share in the last of them."""
    return lines.dedup_lines(docs).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.one_of_each(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Take each source as often as its weight asks for."""
    sizes = settled(mixing.document_sizes(docs))
    return mixing.mixed_documents(docs, mixing.mixing_plan(sizes, mixing.weights_in_order(sizes)))


def pack_sequences(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Pack the mix into context windows."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_shared_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Apply the stages to ``documents`` and return the packed sequences."""
    folder = new_run_dir(spark, "corpus")
    docs = read_corpus(spark, corpus_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage-{number}.parquet"
        stage(spark, docs, corpus_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
