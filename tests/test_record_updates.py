"""The set-based record-edit job against a one-edit-at-a-time model."""

from __future__ import annotations

import json
import os
import random

import pyarrow.parquet as pq
import pytest

from builders import table
from loanlens.operators import lifecycle
from loanlens.sources.schemas import SCHEMAS
from loanlens.sources.tables import read_table
from sequential_model import record_edits


def _rows(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_record_edits_match_sequential_model(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    changes = [r for r in _rows(folder, "record_changes")
               if r["op"] == "update" and r["target"] in ("borrower", "ledger")]
    seen, edits = set(), []
    for r in changes:
        if r["seq"] not in seen:
            seen.add(r["seq"])
            edits.append(r)
    expected = record_edits(edits, _rows(folder, "borrowers"), _rows(folder, "ledger"), _rows(folder, "loans"))
    decided = lifecycle.decide_record_edits(
        read_table(spark, folder, "record_changes"), read_table(spark, folder, "borrowers"),
        read_table(spark, folder, "ledger"), read_table(spark, folder, "loans"))
    got = {r["seq"]: r["reject_reason"] for r in decided.select("seq", "reject_reason").collect()}
    assert set(got) == set(expected)
    wrong = {s: (got[s], expected[s]) for s in expected if got[s] != expected[s]}
    assert not wrong, list(wrong.items())[:10]


def test_later_edit_is_decided_on_earlier_accepted_edit(spark):
    # Made-up borrower and edits: the stored phone is invalid, so the first
    # edit (name only) fails on the phone; the second fixes the phone and is
    # accepted; the third (name only) is then decided on a valid record.
    borrowers = spark.createDataFrame(
        [(1, "t1", "Ana Lima", "11122233344", "ana@example.com", "123", None, None, None, None, None, None)],
        SCHEMAS["borrowers"])
    empty = spark.createDataFrame([], SCHEMAS["ledger"])
    loans = spark.createDataFrame([], SCHEMAS["loans"])
    changes = spark.createDataFrame(
        [("t1", 1, "update", "borrower", 1, '{"name": "Ana Souza"}', None),
         ("t1", 2, "update", "borrower", 1, '{"phone": "(11) 99999-0000"}', None),
         ("t1", 3, "update", "borrower", 1, '{"name": "Ana S"}', None),
         ("t1", 4, "update", "borrower", 1, '{"name": "A"}', None),
         ("t1", 5, "update", "borrower", 2, '{"name": "Nobody"}', None),
         ("t1", 6, "update", "borrower", 1, '{"name": "x", ', None)],
        SCHEMAS["record_changes"])
    got = {r["seq"]: r["reject_reason"] for r in
           lifecycle.decide_record_edits(changes, borrowers, empty, loans).collect()}
    assert got == {1: "phone.invalid", 2: None, 3: None, 4: "name.length", 5: "record_id.not_found",
                   6: "body.malformed"}


def test_documents_taken_and_given_up_within_a_batch(spark):
    # Made-up borrowers that pass documents on: each edit sees what the earlier ones left.
    people = [(n, "t1", f"Pessoa {n}", f"0000000000{n}", f"p{n}@example.com", "(11) 90000-0000",
               None, None, None, None, None, None) for n in (1, 2, 3, 4)]
    borrowers = spark.createDataFrame(people, SCHEMAS["borrowers"])
    wanted = [(2, "00000000001"), (1, "00000000009"), (2, "00000000001"), (3, "00000000002"), (4, "00000000003"),
              (1, "00000000009"), (3, "00000000009"), (1, "00000000004"), (1, "00000000003")]
    changes = spark.createDataFrame(
        [("t1", seq, "update", "borrower", who, f'{{"document": "{document}"}}', None)
         for seq, (who, document) in enumerate(wanted, 1)], SCHEMAS["record_changes"])
    decided = lifecycle.decide_record_edits(changes, borrowers, spark.createDataFrame([], SCHEMAS["ledger"]),
                                            spark.createDataFrame([], SCHEMAS["loans"]))
    got = {r["seq"]: r["reject_reason"] for r in decided.collect()}
    taken = "document.duplicate"
    assert got == {1: taken, 2: None, 3: None, 4: None, 5: None, 6: None, 7: taken, 8: None, 9: taken}


def test_long_chains_of_edits(spark, monkeypatch):
    """Made-up borrowers who each take the document that the next one has just given up, a thousand in a row."""
    n = 1000
    people = [(i, "t1", f"Pessoa {i}", f"{i:011d}", f"p{i}@example.com", "(11) 90000-0000", None, None, None, None, None, None)
              for i in range(n)]
    edits = [("t1", i, "update", "borrower", i, f'{{"document": "{i - 1:011d}"}}' if i else '{"document": "99999999999"}', None)
             for i in range(n)]
    # The last two want what somebody holds, and the first may then have its old document again only if it is free.
    edits += [("t1", n, "update", "borrower", 5, f'{{"document": "{7:011d}"}}', None),
              ("t1", n + 1, "update", "borrower", 3, f'{{"name": "X", "document": "{n - 1:011d}"}}', None),
              ("t1", n + 2, "update", "borrower", 4, f'{{"document": "{n - 1:011d}", "phone": "(11) 90000-0001"}}', None)]
    borrowers, changes = (spark.createDataFrame(rows, SCHEMAS[name])
                          for rows, name in ((people, "borrowers"), (edits, "record_changes")))
    passes = []
    last_before = lifecycle.last_before
    monkeypatch.setattr(lifecycle, "last_before", lambda *args: passes.append(1) or last_before(*args))
    got = {r.seq: r.reject_reason for r in lifecycle.decide_record_edits(
        changes, borrowers, spark.createDataFrame([], SCHEMAS["ledger"]), spark.createDataFrame([], SCHEMAS["loans"])).collect()}
    assert got == {i: None for i in range(n)} | {n: "document.duplicate", n + 1: "name.length", n + 2: None}
    assert len(passes) <= lifecycle.PASSES + 1


@pytest.mark.parametrize("largest", [0, 5, 100_000])
def test_groups_in_order_match_passes(spark, monkeypatch, largest):
    """Random made-up edits over few documents, decided in groups of any size and by passes alone."""
    pick = random.Random(4)
    people = [{"client_id": i, "user_id": "t1", "name": f"Pessoa {i}", "document": f"{i % 14:011d}", "email": f"p{i % 15}@example.com",
               "phone": "(11) 90000-0000" if i % 6 else "1", "address": None, "notes": None, "status": None} for i in range(16)]
    edits = []
    for seq in range(60):
        body = {"document": f"{pick.randrange(20):011d}"} if seq % 3 else {"email": f"p{pick.randrange(20)}@example.com", "name": pick.choice("AB") * 2}
        body |= {"phone": "(11) 90000-0001"} if seq % 7 == 0 else {}
        edits.append({"user_id": "t1", "seq": seq, "op": "update", "target": "borrower", "record_id": pick.randrange(17), "body": json.dumps(body)})
    monkeypatch.setattr(lifecycle, "LARGEST_GROUP", largest)
    monkeypatch.setattr(lifecycle, "PASSES", 1)
    decided = lifecycle.decide_record_edits(table(spark, "record_changes", edits), table(spark, "borrowers", people),
                                            table(spark, "ledger", []), table(spark, "loans", []))
    assert {r.seq: r.reject_reason for r in decided.collect()} == record_edits(edits, people, [], [])
