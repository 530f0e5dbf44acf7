"""Corpus jobs: each applies one operator to whole tables of a corpus folder.

Where an operator returns texts, spans or files, its job returns digests of them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm import (language, lines, mixing, neighbours, packing, quality_model, quality_rules, resampling, shards,
                          simhash, substrings, warc)
from loanlens.llm.common import read_corpus, settled
from loanlens.llm.training import held_out
from loanlens.session import new_run_dir


def pack_corpus(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    packed = packing.pack_documents(read_corpus(spark, corpus_dir, "documents"))
    return packed.withColumn("ids_crc32", F.crc32("token_ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "window", "step_group")


def near_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The group of near duplicates of each document, by its fingerprint."""
    groups = simhash.near_duplicates(read_corpus(spark, corpus_dir, "documents"), shingle_words=3, distance=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def mix_sources(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources with weights 5, 2, 1 in turn takes."""
    sizes = settled(mixing.document_sizes(read_corpus(spark, corpus_dir, "documents")))
    plan = mixing.mixing_plan(sizes, mixing.weights_in_order(sizes))
    return mixing.words_taken(sizes, plan).select("doc_id", "size", "source_size", "target", "taken")


def remove_repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """What is left of each document without the 200-byte strings that occur twice."""
    cut = substrings.remove_repeated_strings(read_corpus(spark, corpus_dir, "documents"), length=200)
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def remove_shared_lines(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """What is left of each document without the lines that later documents keep."""
    kept = lines.dedup_lines(read_corpus(spark, corpus_dir, "documents"), min_chars=20, min_docs=3)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def archive_pages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write all pages as web archives and return what a reader finds in them."""
    folder = new_run_dir(spark, f"archives-{uuid.uuid4().hex[:8]}")
    warc.write_archives(read_corpus(spark, corpus_dir, "pages"), folder)
    records = warc.read_archives(spark, folder)
    digest = F.coalesce(warc.base32_sha1(F.col("payload")), F.col("payload_digest"))
    return records.select(F.col("record_id").alias("page_id"), F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
                          digest.alias("payload_digest"), "record_type", "refers_to")


def similar_vectors(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    embeddings = read_corpus(spark, corpus_dir, "embeddings")
    return neighbours.nearest_neighbours(embeddings, embeddings.where(F.col("vec_id") % 50 == 0), k=5)


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The language of each document, learnt from four fifths of the labelled ones."""
    documents = read_corpus(spark, corpus_dir, "documents")
    labels = documents.where(~held_out(F.col("doc_id"))).select("doc_id", F.col("lang").alias("label"))
    found = language.identify_languages(documents.select("doc_id", "text"), language.train_languages(documents, labels))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def quality_weights(spark: SparkSession, corpus_dir: str):
    """The quality model learnt from four fifths of the labels."""
    labels = read_corpus(spark, corpus_dir, "labels").where(~held_out(F.col("doc_id")))
    return quality_model.train_quality(read_corpus(spark, corpus_dir, "documents"), labels.select("doc_id", F.col("quality").alias("label")))


def document_quality(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The quality score of each document and whether it is accepted."""
    documents = read_corpus(spark, corpus_dir, "documents").select("doc_id", "text")
    scored = quality_model.score_quality(documents, quality_weights(spark, corpus_dir))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= quality_model.ACCEPTED).cast("int").alias("predicted"))


def rule_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Word and line measures of each document and whether the quality rules keep it."""
    judged = quality_rules.apply_quality_rules(read_corpus(spark, corpus_dir, "documents").select("doc_id", "text", "source"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def draw_like_benchmark(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """A quarter of the documents of 20 words or more, drawn to resemble the benchmark's texts."""
    documents, benchmark = (read_corpus(spark, corpus_dir, table).select(*columns)
                            for table, columns in (("documents", ("doc_id", "text")), ("benchmark", ("text",))))
    gains = resampling.bucket_gains(resampling.bucket_counts(documents), resampling.bucket_counts(benchmark))
    drawn = resampling.draw(resampling.with_weights(documents, gains).drop("text"), percent=25, min_words=20)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def shard_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The documents in random order in 24 shards of equally many rows."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    documents = read_corpus(spark, corpus_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shards.shuffle_into_shards(documents, 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))
