from __future__ import annotations

import os
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_rows import SCHEMA, by_id, corpus, odd_texts, prose
from loanlens.llm import mixing, packing
from loanlens.llm.common import settled


def plain_targets(sizes: dict, weights: dict) -> dict:
    total, full = sum(sizes.values()), {}
    while True:
        open_ = [s for s in sizes if s not in full]
        share = {s: (total - sum(full.values())) * weights[s] / sum(weights[x] for x in open_) for s in open_}
        over = {s: 3.0 * sizes[s] for s in open_ if share[s] > 3 * sizes[s]}
        if not over:
            return full | share
        full |= over


def mix(docs):
    sizes = settled(mixing.document_sizes(docs))
    plan = mixing.mixing_plan(sizes, mixing.weights_in_order(sizes))
    return sizes, plan


def test_sources_meet_their_targets(spark):
    texts = {i: prose(i, 5 + i % 40) for i in range(400)} | {400: None, 401: "", 402: prose(9, 2000)}
    source = F.when(F.col("doc_id") < 10, "a").when(F.col("doc_id") == 402, "b").when(F.col("doc_id") % 9 == 0, None).when(
        F.col("doc_id") == 401, "empty").otherwise(F.concat(F.lit("s"), F.col("doc_id") % 4))
    docs = corpus(spark, texts).withColumn("source", source)
    sizes, plan = mix(docs)
    found = mixing.words_taken(sizes, plan).collect()
    assert len(found) == len(texts)
    total, taken, targets = defaultdict(int), defaultdict(int), {}
    for row in found:
        assert row["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", texts[row["doc_id"]] or ""))
        assert 0 <= row["taken"] <= 3 * row["size"]
        total[row["source"]] += row["size"]
        taken[row["source"]] += row["taken"]
        targets[row["source"]] = row["target"]
    names = sorted(total, key=lambda s: (s is None, s or ""))
    expected = plain_targets(dict(total), {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)})
    assert targets == pytest.approx(expected)
    assert all(abs(taken[s] - targets[s]) <= 1 for s in names)

    mixed = mixing.mixed_documents(docs, plan)
    assert mixed.columns == docs.columns
    words = {r["source"]: r["n"] for r in mixing.document_sizes(mixed).groupBy("source").agg(F.sum("size").alias("n")).collect()}
    assert {s: words.get(s, 0) for s in names} == taken


def test_mixing_of_no_rows_and_repeated_rows(spark):
    sizes, plan = mix(corpus(spark).limit(0))
    assert mixing.words_taken(sizes, plan).count() == 0
    docs = spark.createDataFrame([(1, "a b c d", None, "x", 7)] * 3 + [(None, "e f", None, "x", 3), (2, "g " * 9, None, "y", 18)], SCHEMA)
    sizes, plan = mix(docs)
    found = mixing.words_taken(sizes, plan).collect()
    assert len(found) == 5 and len({r["taken"] for r in found if r["doc_id"] == 1}) == 1
    assert sorted(map(tuple, found), key=str) == sorted(map(tuple, mixing.words_taken(*mix(docs)).collect()), key=str)


def test_mixing_runs_without_python(spark, capsys):
    sizes, plan = mix(corpus(spark))
    mixing.words_taken(sizes, plan).explain()
    mixing.mixed_documents(corpus(spark), plan).explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


def test_packed_pieces_rebuild_every_document(spark, monkeypatch):
    texts = odd_texts() | {100 + i: prose(i, 1 + i * i % 900) for i in range(200)}
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in texts.items()}
    pieces = packing.pack_documents(corpus(spark, texts).repartition(3)).collect()
    rebuilt, sequences = defaultdict(dict), defaultdict(list)
    for piece in pieces:
        ids = np.frombuffer(piece["token_ids"], "<u4").tolist()
        assert len(ids) == piece["length"] and piece["doc_tokens"] == len(expected[piece["doc_id"]])
        rebuilt[piece["doc_id"]][piece["start"]] = ids
        sequences[piece["sequence_id"]].append((piece["offset"], piece["length"], piece["window"]))
    assert {i: sum((parts[s] for s in sorted(parts)), []) for i, parts in rebuilt.items()} == expected
    for parts in sequences.values():
        at = 0
        for offset, length, window in sorted(parts):
            assert offset == at
            at += length
        assert at == window <= 2048 and window & (window - 1) == 0
    assert sum(len(ids) for ids in expected.values()) / len(sequences) > 1200


def test_ids_are_those_of_the_tokenizer():
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    encode = packing.byte_encoder(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    pick = np.random.default_rng(3)
    texts = ["".join(pick.choice(list(" \n\t  ab1'.sé²"), pick.integers(1, 14), p=[.3, *[.7 / 12] * 12])) for _ in range(3000)]
    special = ["a <|endoftext|> b", "<|endoftext|><|endoftext|>", "x  <|endoftext|>  y\n", "<|endoftext", "<|ENDOFTEXT|>"]
    for text in [*texts, *special, " " * 100_000 + "x", "ab" * 50_000]:
        assert encode(text) == np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), repr(text[:99])


def test_step_groups_get_equal_shares(spark):
    docs = corpus(spark, {i: prose(i, 100 + i % 500) for i in range(600)}).coalesce(1)
    packed = packing.pack_documents(docs, step_tokens=1 << 14)
    tokens = [r["n"] for r in packed.groupBy("step_group").agg(F.sum("length").alias("n")).collect()]
    assert len(tokens) > 5 and max(tokens) <= 1.3 * min(tokens)
    assert packing.pack_documents(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        packing.pack_documents(docs, windows=(100,))
