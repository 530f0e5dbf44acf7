from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_rows import by_id, corpus, odd_texts, prose
from loanlens.llm import jobs, resampling, shards, spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same:] == b[same + 1:] or len(a) == len(b) and a[same + 1:] == b[same + 1:])


def plain_variants(words: list[str], min_chars: int, min_count: int, ratio: int) -> dict[str, tuple]:
    n = {w: c for w, c in Counter(words).items() if len(w) >= min_chars and c >= min_count}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= ratio * n[w] else None
    def root(w):
        return root(form[w]) if form[w] else w
    return {w: (form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def variant_words() -> list[str]:
    """Made-up words: some very common ones, their misspellings, chains of ever rarer forms, and odd letters."""
    words = ["standard"] * 2000 + ["standart"] * 150 + ["standar"] * 20 + ["tandar"] * 2 + ["standaard"] * 9
    words += ["garçonsé"] * 40 + ["garconsé"] * 3 + ["aaaaaaa"] * 30 + ["aaaaaaaa"] * 3 + ["aaaaaa"] * 90
    words += ["x" * 9000] * 20 + ["x" * 8999] * 2 + ["ÿ" * 8] * 2 + ["lonely words"] * 2
    for i in range(300):
        base = prose(i, 3).replace(" ", "")
        words += [base] * (2 + i % 40) + [base[:i % len(base)] + base[i % len(base) + 1:]] * (1 + i % 3)
        words += [base[:3] + "é" + base[4:]] * 2
    return words


@pytest.mark.parametrize("symbols", [2, 8])
def test_variants_match_all_pairs(spark, symbols):
    words = variant_words()
    rows = spark.createDataFrame([(w,) for w in words] + [(None,), ("",)], "word string")
    found = spelling.spelling_variants(rows, min_chars=6, symbols=symbols).collect()
    assert len({r["word"] for r in found}) == len(found)
    assert {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in found} == plain_variants(words, 6, 2, 10)
    assert spelling.spelling_variants(rows.limit(0)).count() == 0


def test_words_are_whole_runs_of_letters(spark):
    texts = {1: "Überraschung ABCDEFGH,abcdefg7short don'tknowthat", 2: None, 3: "", 4: "ÀÀÀÀÀÀÀÀ" + "b" * 50_000}
    words = [(r["doc_id"], r["word"]) for r in spelling.document_words(corpus(spark, texts)).collect()]
    assert sorted(words) == sorted([(1, "Überraschung"), (1, "abcdefgh"), (1, "abcdefg"), (1, "tknowthat"), (4, "ÀÀÀÀÀÀÀÀ" + "b" * 50_000)])


WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_features(text: str | None) -> tuple[int, list[int]]:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
    return len(words), [crc32(run.encode()) % 10_000 for run in runs]


def test_draw_matches_plain_scores(spark, monkeypatch):
    texts = {i: t for i, t in odd_texts().items()} | {200 + i: prose(i % 40, 30) for i in range(200)}
    target = [prose(3, 80), None, "", prose(5, 500), "É ß 你好"]
    documents = corpus(spark, texts)
    benchmark = spark.createDataFrame([(t,) for t in target], "text string")
    s, t = (Counter(b for text in some for b in plain_features(text)[1]) for some in (texts.values(), target))
    total_s, total_t = s.total() + 10_000, t.total() + 10_000
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * total_s / ((s[b] + 1) * total_t))) for b in range(10_000)}
    expected = {}
    for i, text in texts.items():
        n_words, buckets = plain_features(text)
        weight = sum(gain[b] for b in buckets) // len(buckets) if buckets else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        expected[i] = [len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), n_words]
    able = sorted((i for i in texts if expected[i][3] >= 20), key=lambda i: (-expected[i][2], i))
    rank = {i: place for place, i in enumerate(able[:25 * len(able) // 100], 1)}

    gains = resampling.bucket_gains(resampling.bucket_counts(documents), resampling.bucket_counts(benchmark))
    drawn = by_id(resampling.draw(resampling.with_weights(documents, gains).drop("text")))
    assert {i: [r["n_features"], r["weight"], r["score"], r["n_words"], r["rank"]] for i, r in drawn.items()} \
        == {i: [*e, rank.get(i)] for i, e in expected.items()}
    kept = resampling.resample(documents, benchmark)
    assert kept.columns == documents.columns and set(by_id(kept)) == set(rank)
    assert resampling.resample(documents.limit(0), benchmark).count() == 0
    assert resampling.resample(documents, benchmark.limit(0)).count() == len(rank)


@pytest.mark.parametrize("block", [1, 7, 1000])
@pytest.mark.parametrize("longest", [1, 2, 3])
def test_long_texts_are_read_in_blocks(monkeypatch, block, longest):
    text = prose(8, 300) + " É--x "
    words = WORD.findall(text)
    runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    monkeypatch.setattr(resampling, "_BLOCK", block)
    blocks = list(resampling.feature_codes(text, longest))
    assert sum(n for n, _ in blocks) == len(words)
    assert Counter(int(c) for _, codes in blocks for some in codes for c in some) == Counter(crc32(r.encode()) for r in runs)


def test_equal_scores_are_ranked_by_id(spark):
    rows = spark.range(40, 0, -1).selectExpr("id as doc_id", "20L as n_words", "0L as n_features", "0L as weight")
    twice = rows.unionByName(rows)
    drawn = resampling.draw(twice, percent=50).orderBy("score", "doc_id").collect()
    assert sorted(r["rank"] for r in drawn if r["rank"]) == list(range(1, 41))
    order = sorted(drawn, key=lambda r: (-r["score"], r["doc_id"], r["rank"] or 99))
    assert [r["rank"] for r in order] == [*range(1, 41), *[None] * 40]


@pytest.mark.parametrize("n", [0, 1, 23, 24, 5000])
def test_shards_are_even_and_slots_gapless(spark, n):
    # Every fifth row repeats an earlier one, and some ids are null.
    rows = spark.range(n).selectExpr("if(id % 5 = 0, id div 50, if(id % 91 = 3, null, id)) as doc_id", "id % 3 as size")
    found = shards.shuffle_into_shards(rows, 24)
    again = shards.shuffle_into_shards(rows.repartition(3), 24)
    placed = sorted(found.collect(), key=str)
    assert placed == sorted(again.collect(), key=str)
    slots = {s: sorted(r["slot"] for r in placed if r["shard"] == s) for s in range(24)}
    assert sum(map(len, slots.values())) == len(placed) == n
    assert all(len(of) - n // 24 in (0, 1) and of == list(range(len(of))) for of in slots.values())
    assert Counter((r["doc_id"], r["size"]) for r in placed) == Counter(map(tuple, rows.collect()))


def test_every_place_is_equally_likely(spark):
    """The share of rows that move from one tenth of the ids into each tenth of the places, over many rows."""
    n = 40_000
    placed = shards.shuffle_into_shards(spark.range(n), 8, seed=3)
    place = (F.col("shard") * (n // 8) + F.col("slot"))
    cells = placed.groupBy(F.floor(F.col("id") * 10 / n), F.floor(place * 10 / n)).count().collect()
    chi = sum((r["count"] - n / 100) ** 2 / (n / 100) for r in cells)
    assert len(cells) == 100 and 40 < chi < 140  # 81 degrees of freedom


@pytest.mark.parametrize("pool, marked, drawn", [(50, 20, 10), (10, 10, 4), (10, 0, 4), (9, 4, 9), (0, 0, 0), (1000, 3, 990), (40, 35, 30)])
def test_counts_follow_the_hypergeometric_distribution(spark, pool, marked, drawn):
    draws = 4000
    uniform = (F.col("id") + 0.5) / draws
    found = Counter(r[0] for r in spark.range(draws).select(shards.marked_among_drawn(
        *(F.lit(x).cast("long") + F.col("id") * 0 for x in (pool, marked, drawn)), uniform)).collect())
    exact = {k: math.comb(marked, k) * math.comb(pool - marked, drawn - k) / math.comb(pool, drawn)
             for k in range(max(0, drawn + marked - pool), min(marked, drawn) + 1)}
    assert set(found) <= set(exact)
    assert all(abs(found[k] / draws - p) <= 2 / draws for k, p in exact.items())


def test_matrix_deals_every_row_once(spark):
    sizes = [0, 5, 1, 900, 33, 7]
    parts = spark.createDataFrame(list(enumerate(sizes)), "part long, n long")
    sent = {r["part"]: r["sent"] for r in shards.communication_matrix(parts, 5).collect()}
    assert [sum(sent[i]) for i in range(len(sizes))] == sizes
    assert sorted(np.sum(list(sent.values()), axis=0)) == [189, 189, 189, 189, 190]


def test_jobs_return_a_row_for_each_document(spark, small_dir):
    documents = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    sharded = by_id(jobs.shard_documents(spark, small_dir))
    assert {i: (r["size"], r["text_crc32"]) for i, r in sharded.items()} == {
        i: (len((t or "").encode()) + 8, crc32((t or "").encode())) for i, t in documents.items()}
    drawn = by_id(jobs.draw_like_benchmark(spark, small_dir))
    assert {i: r["n_features"] for i, r in drawn.items()} == {i: len(plain_features(t)[1]) for i, t in documents.items()}
