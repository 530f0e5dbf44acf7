"""The corpus pipeline, stage by stage, on a small corpus."""

from __future__ import annotations

import numpy as np

import corpus_pipeline
from loanlens.llm.common import read_corpus


def test_every_stage_works_on_what_the_last_one_kept(spark, small_dir, tmp_path):
    documents = docs = read_corpus(spark, small_dir, "documents")
    counts = {}
    for name, stage in corpus_pipeline.STAGES:
        path = str(tmp_path / name)
        stage(spark, docs, small_dir).write.parquet(path)
        before, docs = docs, spark.read.parquet(path)
        counts[name] = docs.count()
        if name != "packing":
            assert docs.columns == documents.columns
            assert docs.select("doc_id").subtract(before.select("doc_id")).count() == 0
    assert 0 < counts["near-duplicate removal"] < counts["line dedup"] == counts["quality classifier"] < documents.count()
    # The packed pieces hold every document of the mix whole.
    mixed = before.groupBy("doc_id").count().collect()
    pieces = docs.collect()
    assert {p["doc_id"] for p in pieces} == {m["doc_id"] for m in mixed}
    assert all(len(np.frombuffer(p["token_ids"], "<u4")) == p["length"] for p in pieces)
    tokens, lengths = {}, {}
    for piece in pieces:
        lengths[piece["doc_id"]] = lengths.get(piece["doc_id"], 0) + piece["length"]
        tokens[piece["doc_id"]] = tokens.get(piece["doc_id"], 0) + (piece["doc_tokens"] if piece["start"] == 0 else 0)
    assert lengths == tokens
