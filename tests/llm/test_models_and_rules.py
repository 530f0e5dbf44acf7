from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from corpus_rows import SCHEMA, by_id, corpus, odd_texts, prose
from loanlens.llm import jobs, language, quality_model, quality_rules, training


def test_languages_of_held_out_documents(spark, sf_dir):
    found = jobs.document_languages(spark, sf_dir)
    truth = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "lang")
    judged = found.where("held_out and lang_pred <> 'und'").join(truth, "doc_id").where("lang is not null")
    assert judged.where("lang = lang_pred").count() >= 0.97 * judged.count() > 100
    assert found.where("score < 0 or score > 1 or score is null").count() == 0


def test_texts_without_letters_have_no_language(spark):
    docs = corpus(spark)
    model = language.train_languages(docs, docs.select("doc_id", F.when(F.col("doc_id") < 6, "xx").otherwise("yy").alias("label")))
    found = by_id(language.identify_languages(docs, model))
    assert {i for i, r in found.items() if r["lang_pred"] == "und"} == {i for i, t in odd_texts().items() if not re.search(r"[^\W\d_]", t or "")}
    unlabelled = language.train_languages(docs, docs.select("doc_id", F.lit(None).cast("string").alias("label")))
    assert {r["lang_pred"] for r in language.identify_languages(docs, unlabelled).collect()} == {"und"}
    assert language.identify_languages(docs.limit(0), model).count() == 0


def test_long_texts_are_hashed_whole():
    text = prose(1, 9000)
    whole = Counter(b for part in language._gram_buckets(text) for b in part.tolist())
    language_chunk, language.CHUNK = language.CHUNK, 1000
    quality_chunk, features = quality_model.CHUNK, sorted(quality_model._features(text.encode()))
    try:
        assert Counter(b for part in language._gram_buckets(text) for b in part.tolist()) == whole
        quality_model.CHUNK = 1000  # only the word pairs across the ends of chunks may be missing
        assert len(features) - len(quality_model._features(text.encode())) <= len(text) // 900
    finally:
        language.CHUNK, quality_model.CHUNK = language_chunk, quality_chunk


def test_quality_of_held_out_documents(spark, sf_dir):
    scored = jobs.document_quality(spark, sf_dir)
    judged = scored.where("held_out").join(spark.read.parquet(f"{sf_dir}/labels.parquet"), "doc_id").where("quality is not null")
    right = {r["quality"]: r["right"] for r in judged.groupBy("quality").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")).alias("right")).collect()}
    assert right[1] >= 0.95 and right[0] >= 0.7
    assert scored.where("score is null or score < 0 or score > 1").count() == 0


def test_quality_keeps_all_columns_and_survives_missing_labels(spark):
    docs = corpus(spark).withColumn("score", F.lit("own")).withColumn("label", F.lit(5))
    weights = quality_model.train_quality(docs, spark.createDataFrame([], "doc_id long, label int"))
    kept = quality_model.accepted(docs, weights)
    assert kept.columns == docs.columns and kept.count() == docs.count()
    assert {r["score"] for r in kept.collect()} == {"own"}


def plain_measures(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    repeated = {i + j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(3)}
    full = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(full) - len(set(full)), len(repeated),
            len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_measures_match_plain_counts(spark):
    texts = odd_texts() | {50: "a b c a b c a", 51: "# a | b\n# a | b\n<c>", 52: "a a a a", 53: "a b c d a b c d e a b"}
    found = by_id(quality_rules.apply_quality_rules(corpus(spark, texts)))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert {i: tuple(r[n] for n in names) for i, r in found.items()} == {i: plain_measures(t) for i, t in texts.items()}
    assert all(r["kept"] == (not r["base_failed"]) for r in found.values())


def test_windows_are_compared_by_their_whole_hash(spark):
    # Made-up words: the 64-bit hashes of "a b chbiddbb" and "a b cajiihae" differ in their upper 14 bits only.
    alike = ["a b chbiddbb", "a b cajiihae"]
    numbers = " ".join(map(str, range(9000)))
    texts = {1: f"{alike[0]} {numbers} {alike[1]}", 2: f"{alike[0]} {alike[1]} {numbers} {alike[0]} - {alike[1]}"}
    found = by_id(quality_rules.text_measures(corpus(spark, texts)))
    assert {i: r["n_repeat_words"] for i, r in found.items()} == {i: plain_measures(t)[4] for i, t in texts.items()} == {1: 0, 2: 12}


def test_documents_of_a_hosts_common_lines_are_depleted(spark):
    menu = "\n".join(prose(i, 12) for i in range(6))
    docs = [(i, f"{menu}\n{prose(100 + i, 100 if i % 2 else 2)}", None, "a", 0) for i in range(12)]
    docs += [(50, menu, None, "b", 0), (51, menu, None, None, 0), (None, menu, None, "a", 0), (3, docs[3][1], None, "a", 0)]
    found = quality_rules.apply_quality_rules(spark.createDataFrame(docs, SCHEMA), max_docs=5)
    assert {r["doc_id"] for r in found.where("not kept").collect()} == {0, 2, 4, 6, 8, 10}
    assert found.count() == len(docs)


def test_common_lines_are_a_share_of_their_host(spark):
    menu, notice = prose(1, 60), prose(2, 60)
    docs, menus = [], set()
    for first, pages in ((0, 40), (1000, 6000)):
        for i in range(first, first + pages):
            place = (i - first) / pages
            text = menu if place < 0.3 else notice if place < 0.34 else f"{menu}\n{prose(10 + i, 60)}"
            docs.append((i, text, None, f"host of {pages}", 0))
            menus |= {i} if text == menu else set()
    found = quality_rules.apply_quality_rules(spark.createDataFrame(docs, SCHEMA))
    assert {r["doc_id"] for r in found.where("not kept").select("doc_id").collect()} == menus


def test_lines_with_longer_numbers_are_the_same_line(spark):
    menu = prose(1, 60)
    docs = [(i, f"{menu} page {10 ** i} of {7 ** i}", None, "a", 0) for i in range(12)] + [(50, f"{menu} page 1 of 2 0", None, "a", 0)]
    found = quality_rules.apply_quality_rules(spark.createDataFrame(docs, SCHEMA))
    assert {r["doc_id"] for r in found.where("kept").collect()} == {50}


def test_rules_run_without_python(spark, capsys):
    quality_rules.apply_quality_rules(corpus(spark)).explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


def test_samples_hold_the_first_documents_of_each_label(spark):
    labels = spark.range(5000).selectExpr("id as doc_id", "if(id % 50 = 0, 'rare', if(id % 7 = 0, null, 'common')) as label")
    documents = spark.range(5000).selectExpr("id as doc_id", "cast(id as string) as text")
    found = training.labelled_sample(documents, labels.union(labels.where("doc_id = 50")), 300).collect()
    places = labels.selectExpr("doc_id", "label", "xxhash64(11, doc_id) as place").where("label = 'common'").orderBy("place").limit(300)
    assert {r["text"] for r in found if r["label"] == "common"} == {str(r["doc_id"]) for r in places.collect()}
    assert {r["text"] for r in found if r["label"] == "rare"} == {str(i) for i in range(0, 5000, 50)}
