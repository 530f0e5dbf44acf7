from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from corpus_rows import SCHEMA, by_id, corpus, odd_texts, prose, rows
from loanlens.llm import lines, simhash, substrings


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(marks: dict[int, int], distance: int) -> dict[int, int]:
    group = {i: i for i in marks}
    changed = True
    while changed:
        changed = False
        for a in marks:
            for b in marks:
                if (marks[a] ^ marks[b]).bit_count() <= distance and group[a] > group[b]:
                    group[a], changed = group[b], True
    return group


def test_near_duplicates_match_all_pairs(spark):
    texts = odd_texts()
    base = prose(50, 200).split()
    for i in range(40):  # near copies, one word apart
        texts[100 + i] = " ".join([*base[:5 * i], "other", *base[5 * i:]])
    found = by_id(simhash.near_duplicates(corpus(spark, texts)))
    marks = {i: plain_fingerprint(t) for i, t in texts.items()}
    assert {i: r["fingerprint"] % 2 ** 64 for i, r in found.items()} == marks
    assert {i: r["component_id"] for i, r in found.items()} == plain_components(marks, 2)


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_links_join_chains_of_close_fingerprints(spark, distance):
    marks = {i: (1 << i) - 1 for i in range(0, 60)} | {100 + i: 0xABCDEF0123456789 ^ (0b111 << 5 * i) for i in range(9)}
    signed = [(m - 2 ** 64 if m >> 63 else m, i) for i, m in marks.items()]
    links = simhash.close_links(spark.createDataFrame(signed, "fingerprint long, node long"), distance)
    low = {r["node"]: r["low"] for r in simhash.connected_components(links).collect()}
    assert {i: low.get(i, i) for i in marks} == plain_components(marks, distance)


def test_one_document_of_each_group_stays(spark):
    docs = corpus(spark)
    groups = plain_components({i: plain_fingerprint(t) for i, t in odd_texts().items()}, 2)
    kept = simhash.one_of_each(docs)
    assert kept.columns == docs.columns
    assert set(by_id(kept)) == set(groups.values())
    assert simhash.one_of_each(docs.limit(0)).count() == 0


def plain_lines(texts: dict[int, str | None], min_docs: int = 3) -> dict[int, tuple[int, int, str]]:
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    out = {}
    for i, text in texts.items():
        all_lines = (text or "").split("\n")
        kept = [x for x in all_lines if len(key(x)) < 20 or len(holders[key(x)]) < min_docs or max(holders[key(x)]) == i]
        out[i] = len(all_lines), len(all_lines) - len(kept), "\n".join(kept)
    return out


@pytest.mark.parametrize("batches", [1, 3, 4])
def test_shared_lines_stay_in_the_last_document(spark, batches):
    texts = odd_texts()
    docs = corpus(spark, texts)
    found = by_id(lines.dedup_lines(docs, batches=batches))
    assert {i: (r["n_lines"], r["n_dropped"], r["text"] or "") for i, r in found.items()} == plain_lines(texts)
    assert found[20]["text"] is None and found[32]["n_dropped"] == 1
    assert all(r["n_chars"] == len(r["text"]) for r in found.values() if r["text"] is not None)


def test_line_dedup_of_no_rows_repeated_rows_and_missing_ids(spark):
    line = "this line is long enough to count"
    repeated = [(1, line, "en", "s", 1)] * 2 + [(2, line, "en", "s", 1), (3, line, "en", "s", 1), (None, line, "en", "s", 1)]
    found = lines.dedup_lines(spark.createDataFrame(repeated, SCHEMA)).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in found) == [(0, line), (1, ""), (1, ""), (2, ""), (3, line)]
    assert lines.dedup_lines(corpus(spark).limit(0)).count() == 0


def plain_repeats(texts: dict[int, str | None], length: int) -> dict[int, tuple[bytes, int]]:
    data = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(t[at:at + length] for t in data.values() for at in range(len(t) - length + 1))
    out = {}
    for i, t in data.items():
        gone = bytearray(len(t))
        for at in range(len(t) - length + 1):
            if seen[t[at:at + length]] > 1:
                gone[at:at + length] = b"\1" * length
        out[i] = bytes(b for b, g in zip(t, gone) if not g), len(re.findall(b"\1+", bytes(gone)))
    return out


@pytest.mark.parametrize(("length", "batches", "hot"), [(200, 1, 5000), (120, 3, 5000), (200, 2, 1)])
def test_repeated_strings_match_all_strings(spark, monkeypatch, length, batches, hot):
    monkeypatch.setattr(substrings, "HOT_LEAD", hot)
    texts = odd_texts()
    del texts[34]
    shared = prose(70, 90)
    for i in range(30):  # parts of one passage, cut at different places
        texts[100 + i] = f"{prose(200 + i, 20)} {shared[7 * i:7 * i + 190 + 9 * i]} {prose(300 + i, 9)}"
    found = by_id(substrings.remove_repeated_strings(corpus(spark, texts), length, batches))
    assert {i: (bytes(r["kept"]), len(r["spans"])) for i, r in found.items()} == plain_repeats(texts, length)
    assert all(r["n_bytes"] == len((texts[i] or "").encode()) for i, r in found.items())


def test_repeated_rows_lose_all_that_they_repeat(spark):
    text = prose(1, 80)
    docs = spark.createDataFrame(rows({1: text}) * 2 + [(None, prose(2, 80), None, None, None), (3, "short", None, None, None)], SCHEMA)
    docs = docs.withColumn("spans", F.lit(1)).withColumn("bytes", F.lit("x"))
    found = substrings.remove_repeated_strings(docs).collect()
    assert sorted((r["doc_id"] or 0, len(r["kept"])) for r in found) == [(0, len(prose(2, 80))), (1, 0), (1, 0), (3, 5)]
    assert substrings.remove_repeated_strings(docs.limit(0)).count() == 0
