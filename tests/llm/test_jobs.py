"""What the corpus jobs return, against plain versions over one small corpus folder."""

from __future__ import annotations

import base64
import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from corpus_rows import by_id, corpus, odd_texts, prose
from loanlens.llm import jobs
from test_models_and_rules import plain_measures
from test_text_dedup import plain_components, plain_fingerprint, plain_lines, plain_repeats

TEXTS = {i: text for i, text in odd_texts().items() if i != 34} | {40: prose(40, 3000)}
PAGES = {i: text for i, text in TEXTS.items() if i != 40} | {41: None, 42: TEXTS[1], 43: TEXTS[1]}


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("corpus"))
    corpus(spark, TEXTS).repartition(3).write.parquet(f"{path}/documents.parquet")
    pages = [(i, f"http://a.example/{i}", html) for i, html in PAGES.items()]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    vectors = np.random.default_rng(6).normal(size=(120, 5)).tolist()
    spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>").write.parquet(f"{path}/embeddings.parquet")
    return path


def test_pieces_carry_checksums_of_their_ids(spark, folder):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1] for i, text in TEXTS.items()}
    pieces = jobs.pack_corpus(spark, folder).collect()
    for piece in pieces:
        part = ids[piece["doc_id"]][piece["start"]:piece["start"] + piece["length"]]
        assert piece["ids_crc32"] == zlib.crc32(np.array(part, "<u4").tobytes())
        assert piece["doc_tokens"] == len(ids[piece["doc_id"]])
    assert sum(piece["length"] for piece in pieces) == sum(map(len, ids.values()))


def test_fingerprints_are_sixteen_digits(spark, folder):
    marks = {i: plain_fingerprint(text) for i, text in TEXTS.items()}
    groups = plain_components(marks, 2)
    found = by_id(jobs.near_duplicate_groups(spark, folder))
    assert {i: (r["fingerprint"], r["component_id"]) for i, r in found.items()} == {i: (f"{marks[i]:016x}", groups[i]) for i in TEXTS}


def test_mix_takes_about_each_sources_target(spark, folder):
    found = by_id(jobs.mix_sources(spark, folder))
    sizes = {i: len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, text in TEXTS.items()}
    assert {i: r["size"] for i, r in found.items()} == sizes
    sources = {(r["source_size"], r["target"]) for r in found.values()}
    assert sum(size for size, _ in sources) == sum(sizes.values()) == pytest.approx(sum(target for _, target in sources))
    assert sum(r["taken"] for r in found.values()) == pytest.approx(sum(sizes.values()), abs=len(sources))


def test_digests_of_what_repeated_passages_leave(spark, folder):
    found = by_id(jobs.remove_repeated_passages(spark, folder))
    expected = {}
    for i, (kept, n_spans) in plain_repeats(TEXTS, 200).items():
        n_bytes = len((TEXTS[i] or "").encode())
        expected[i] = n_bytes, n_bytes - len(kept), n_spans, sha256(kept)
    assert {i: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for i, r in found.items()} == expected
    assert any(removed for _, removed, _, _ in expected.values())


def test_digests_of_what_shared_lines_leave(spark, folder):
    found = by_id(jobs.remove_shared_lines(spark, folder))
    expected = {i: (n, dropped, sha256(kept.encode())) for i, (n, dropped, kept) in plain_lines(TEXTS).items()}
    assert {i: (r["n_lines"], r["n_dropped"], r["kept_sha256"]) for i, r in found.items()} == expected


def test_every_page_returns_with_the_digest_of_its_payload(spark, folder):
    found = by_id(jobs.archive_pages(spark, folder), "page_id")
    expected = {}
    for i, html in PAGES.items():
        payload, last = (html or "").encode(), max(j for j, other in PAGES.items() if (other or "") == (html or ""))
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected[i] = len(payload), digest, *(("response", None) if i == last else ("revisit", last))
    assert {i: (r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for i, r in found.items()} == expected


def test_every_fiftieth_vector_is_a_query(spark, folder):
    found = jobs.similar_vectors(spark, folder).collect()
    assert sorted((r["query_id"], r["rank"]) for r in found) == [(query, rank) for query in (0, 50, 100) for rank in range(1, 6)]
    assert all(r["vec_id"] != r["query_id"] and -1 <= r["score"] <= 1 for r in found)


def test_rule_verdicts_follow_the_measures(spark, folder):
    found = by_id(jobs.rule_verdicts(spark, folder))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert {i: tuple(r[name] for name in names) for i, r in found.items()} == {i: plain_measures(text) for i, text in TEXTS.items()}
    assert not any(r["kept"] and r["base_failed"] for r in found.values()) and any(r["kept"] for r in found.values())
