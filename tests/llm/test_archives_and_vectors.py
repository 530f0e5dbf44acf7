from __future__ import annotations

import base64
import gzip
import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_rows import prose
from loanlens.llm import neighbours, warc


def test_pages_return_from_their_archives(spark, tmp_path):
    fake = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"  # made up: records inside payloads
    pages = {0: "<p>a</p>", 1: None, 2: "", 3: "<p>a</p>", 4: fake, 5: fake + fake, 6: "WARC/1.1\r\n", 7: "é\r\n\r\n🙂" * 50,
             8: "<p>a</p>", 9: prose(1, 40_000), 10: f"{fake}WARC/1.1\r\nContent-Length: x\r\n\r\n", 11: "\r\n\r\nx\r\n\r\n"}
    rows = [(i, None if i == 2 else f"http://a.example/{i}\r\nWARC/1.1 é", html, "own") for i, html in pages.items()]
    folder = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string, payload string").repartition(3), folder)
    found = {r["record_id"]: r for r in warc.read_archives(spark, folder).collect()}
    assert set(found) == set(pages)
    for i, html in pages.items():
        payload, same = (html or "").encode(), [j for j, other in pages.items() if (other or "") == (html or "")]
        row, last = found[i], max(same)
        assert row["record_type"] == ("response" if i == last else "revisit")
        assert row["refers_to"] == (None if i == last else last)
        assert row["payload"] == (payload if i == last else None)
        assert row["payload_bytes"] == len(payload)
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_plain_archives_are_read_in_parts(spark, tmp_path):
    pages = [(i, "http://a.example/", f"WARC/1.1\r\n{prose(i, 400)}") for i in range(60)]
    folder = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), folder)
    plain = tmp_path / "plain"
    plain.mkdir()
    (plain / "pages.warc").write_bytes(b"".join(gzip.decompress(p.read_bytes()) for p in (tmp_path / "archives").glob("*.gz")))
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "7000")
    try:
        found = {r["record_id"]: r["payload"].decode() for r in warc.read_archives(spark, str(plain)).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    assert found == {i: html for i, _, html in pages}


@pytest.mark.parametrize("setting, values", [("minPartitionNum", (1, 40)), ("maxPartitionBytes", (7000, 1 << 27))])
def test_records_return_once_however_the_files_are_divided(spark, tmp_path, setting, values):
    fake = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"  # made up: records inside payloads
    pages = [(i, "http://a.example/", f"{i} {fake if i % 3 else ''}{prose(i, 50)}") for i in range(400)]
    folder, name = str(tmp_path / "archives"), f"spark.sql.files.{setting}"
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(7), folder)
    before = spark.conf.get(name, None)
    try:
        spark.conf.set(name, values[0])
        records = warc.read_archives(spark, folder)
        spark.conf.set(name, values[1])
        found = {r["record_id"]: r["payload"].decode() for r in records.collect()}
        assert records.count() == len(found)
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)
    assert found == {i: html for i, _, html in pages}


def test_no_pages_make_no_records(spark, tmp_path):
    folder = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert warc.read_archives(spark, folder).count() == 0


def test_neighbours_match_all_pairs(spark):
    random = np.random.default_rng(5)
    vectors = random.normal(size=(1500, 24))
    vectors[700:760] = vectors[700]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    bad = [None, [0.0] * 24, [math.nan] * 24, [math.inf] + [1.0] * 23, [None] + [1.0] * 23]
    rows += [(2000 + 50 * i, v, 1) for i, v in enumerate(bad)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 50 = 0")).collect()
    got = {(r["query_id"], r["rank"]): r for r in found}
    assert len(got) == len(found) == 30 * 5
    unit = vectors.astype("f4").astype("f8")
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 1500, 50):
        score = unit @ unit[query]
        score[query] = -2
        mine = [got[query, rank] for rank in range(1, 6)]
        assert all(abs(r["score"] - score[r["vec_id"]]) < 1e-9 for r in mine)
        assert [(-r["score"], r["vec_id"]) for r in mine] == sorted((-r["score"], r["vec_id"]) for r in mine)
        hits += len({r["vec_id"] for r in mine} & set(np.lexsort((np.arange(1500), -score.round(12)))[:5].tolist()))
    assert hits >= 0.9 * 150
    assert [got[700, rank]["vec_id"] for rank in range(1, 6)] == [701, 702, 703, 704, 705]


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [-1.0, 0.0])], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table.where("vec_id = 0")).orderBy("rank").collect()
    assert [r["vec_id"] for r in found] == [1, 2] and abs(found[0]["score"] - 0.5 ** 0.5) < 1e-12
    assert neighbours.nearest_neighbours(table.limit(0), table).count() == 0
    assert neighbours.nearest_neighbours(table, table.where(F.lit(False))).count() == 0


def test_vectors_of_another_length_and_repeated_rows(spark):
    random = np.random.default_rng(8)
    rows = [(i, random.normal(size=6).tolist()) for i in range(40)]
    table = spark.createDataFrame(rows * 3 + [(90, [1.0]), (91, [1.0] * 7), (92, [])], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table.where("vec_id in (0, 1, 90, 92)"), recall=1.0).collect()
    unit = np.array([v for _, v in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    for query in (0, 1):
        nearest = [i for i in np.argsort(-(unit @ unit[query])).tolist() if i != query][:5]
        assert [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == query] == nearest
    assert len(found) == 10


def test_one_vector_repeated_many_times(spark):
    rows = [(1, [1.0, 2.0])] * 900 + [(2, [2.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    for query, other in ((1, 2), (2, 1)):
        found = neighbours.nearest_neighbours(table, table.where(F.col("vec_id") == query), sample=1, checked=1).collect()
        assert [(r["query_id"], r["rank"], r["vec_id"]) for r in found] == [(query, 1, other)]


def test_all_leaves_are_reached_and_the_own_leaf_first():
    vectors = np.random.default_rng(3).normal(size=(3000, 32))
    forest = neighbours.fit_forest(vectors[:100], len(vectors), trees=3, leaf=16)
    assert forest.depth > forest.fitted  # deeper levels split at their ancestors' medians
    filed = forest.leaves(vectors)
    assert np.bincount(filed[:, 0]).max() < 16 * 6
    for row in range(100, 120):
        order = list(forest.nearest_leaves(vectors[row]))
        assert sorted(order) == list(range(3 << forest.depth))
        assert order[0] in filed[row]


def test_larger_tables_are_searched_in_smaller_part(spark):
    random = np.random.default_rng(4)
    shares = []
    for n in (500, 8000):
        vectors = random.normal(size=(n, 16))
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, vector array<double>")
        forest = neighbours.fit_forest(vectors, n)
        opened = neighbours.leaves_to_open(forest, table, table.where("vec_id < 50").toPandas(), 5, 0.95)
        filed = forest.leaves(vectors)
        shares.append(np.mean([np.isin(filed, [leaf for leaf, _ in zip(forest.nearest_leaves(v), range(opened))]).any(axis=1).mean()
                               for v in vectors[:50]]))
    assert shares[1] < shares[0] / 2
