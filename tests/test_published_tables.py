"""What write jobs publish, from a small made-up lender and values worked out by hand."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest

from builders import golden_book, table
from loanlens.plans import book, changes
from loanlens.session import output_root
from loanlens.sources.tables import read_table


@pytest.fixture(scope="module")
def lender(spark, tmp_path_factory) -> str:
    """A lender with five loans, 4500.00 in cash and the day's requests."""
    folder = str(tmp_path_factory.mktemp("lender"))
    rows = dict(zip(("borrowers", "loans", "ledger"), golden_book(spark)))
    rows["tenants"] = table(spark, "tenants", [{"user_id": "t1", "display_name": "Lender"}])
    rows["loan_requests"] = table(spark, "loan_requests", [
        {"user_id": "t1", "seq": seq, "loan_id": 9 + seq, "client_id": 1, "amount": amount, "interest_rate": "10",
         "start_date": "2025-02-01", "due_date": "2025-03-01"} for seq, amount in ((1, "1000"), (2, "3600"), (3, "3500"))])
    rows["settlements"] = table(spark, "settlements", [
        {"user_id": "t1", "seq": 1, "loan_id": 2}, {"user_id": "t1", "seq": 2, "loan_id": 77}])
    rows["restructurings"] = table(spark, "restructurings", [
        {"user_id": "t1", "seq": 1, "loan_id": 3, "remaining_amount": "1200.00", "notes": "two more months", "due_date": "2025-04-30"}])
    person = '"name": "Rita Lopes", "document": "%s", "email": "rita%s@example.com", "phone": "(11) 98888-7777", "address": "Rua B, 10"'
    edits = [("insert", "borrower", 50, "{" + person % ("52998224725", 1) + "}"),
             ("insert", "borrower", 51, "{" + person % ("00000000001", 2) + "}"),  # the document of borrower 1
             ("update", "loan", 4, '{"amount": 1000, "interest_rate": 10}'),
             ("update", "borrower", 1, '{"phone": "(11) 97777-6666"}'),
             ("update", "ledger", 2, '{"description": "second deposit", "category": "Capital"}'),
             ("delete", "attachment", 2, '{"position": 0}')]
    rows["record_changes"] = table(spark, "record_changes", [
        {"user_id": "t1", "seq": seq, "op": op, "target": target, "record_id": key, "body": body}
        for seq, (op, target, key, body) in enumerate(edits, 1)])
    for name, df in rows.items():
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def run_folder(spark, job, folder) -> str:
    """Run a job and return the folder that it wrote."""
    root = os.path.join(output_root(spark).replace("file:", ""), job.__name__)
    before = set(os.listdir(root)) if os.path.isdir(root) else set()
    job(spark, folder)
    [run] = [os.path.join(root, name) for name in set(os.listdir(root)) - before]
    return run


def published(spark, job, folder):
    """Run a job; return its folder and, for each book table, the rows by key that it changed or added."""
    run, changed = run_folder(spark, job, folder), {}
    for name, key in (("borrowers", "client_id"), ("loans", "loan_id"), ("ledger", "txn_id")):
        old, new = ({row[key]: row for row in read_table(spark, path, name).collect()} for path in (folder, run))
        assert old.keys() <= new.keys()
        changed[name] = {k: row for k, row in new.items() if old.get(k) != row}
    return run, changed


def test_new_loans_are_priced_and_paid_out(spark, lender):
    _, changed = published(spark, changes.originate_loans_flat, lender)
    loans = changed["loans"]
    # 3600.00 is more than the 3500.00 left after the first loan; the third takes the rest.
    assert {k: (r.amount, r.final_amount, r.status) for k, r in loans.items()} == {
        10: (Decimal("1000.00"), Decimal("1100.00"), "active"), 12: (Decimal("3500.00"), Decimal("3850.00"), "active")}
    assert sorted((r.type, r.amount, r.description) for r in changed["ledger"].values()) == [
        ("expense", Decimal("1000.00"), "Empréstimo para cliente ID: 1"), ("expense", Decimal("3500.00"), "Empréstimo para cliente ID: 1")]
    assert not changed["borrowers"]


def test_settled_loan_is_paid_and_posted(spark, lender):
    run, changed = published(spark, changes.settle_loans_flat, lender)
    assert {k: r.status for k, r in changed["loans"].items()} == {2: "paid"}
    [posting] = changed["ledger"].values()
    assert (posting.type, posting.amount, posting.user_id) == ("income", Decimal("3762.50"), "t1")
    assert posting.description == "Pagamento do empréstimo - Cliente 2"
    assert [r.loan_id for r in spark.read.parquet(f"{run}/rejects.parquet").collect()] == [77]


def test_restructured_loan_owes_the_new_sum(spark, lender):
    _, changed = published(spark, changes.restructure_loans, lender)
    [loan] = changed["loans"].values()
    assert (loan.loan_id, loan.final_amount, loan.notes, str(loan.due_date)) == (3, Decimal("1200.00"), "two more months", "2025-04-30")
    assert (loan.amount, loan.interest_rate, loan.status) == (Decimal("1500.00"), Decimal("6.00"), "active")
    assert not changed["ledger"]


def test_amended_loan_is_priced_again(spark, lender):
    _, changed = published(spark, changes.amend_loans, lender)
    [loan] = changed["loans"].values()
    assert (loan.loan_id, loan.amount, loan.final_amount) == (4, Decimal("1000.00"), Decimal("1100.00"))
    assert not changed["ledger"]


@pytest.mark.parametrize("job", [changes.insert_borrowers, changes.insert_borrowers_flat])
def test_new_borrower_joins_the_book(spark, lender, job):
    run, changed = published(spark, job, lender)
    [borrower] = changed["borrowers"].values()
    assert (borrower.client_id, borrower.name, borrower.document, borrower.address) == (50, "Rita Lopes", "52998224725", "Rua B, 10")
    assert [(r.record_id, r.reject_reason) for r in spark.read.parquet(f"{run}/rejects.parquet").collect()] == [(51, "document.duplicate")]


def test_edits_change_only_the_fields_they_name(spark, lender):
    _, changed = published(spark, changes.apply_record_updates, lender)
    [borrower], [movement] = changed["borrowers"].values(), changed["ledger"].values()
    assert (borrower.client_id, borrower.phone, borrower.name) == (1, "(11) 97777-6666", "Cliente 1")
    assert (movement.txn_id, movement.description, movement.category, movement.amount) == (
        2, "second deposit", "Capital", Decimal("5000.00"))
    assert not changed["loans"]


def test_removed_attachment_leaves_the_rest(spark, lender):
    _, changed = published(spark, changes.remove_documents, lender)
    [borrower] = changed["borrowers"].values()
    assert (borrower.client_id, [d.name for d in borrower.documents]) == (2, ["doc1.pdf"])


def test_dashboards_come_with_their_lists(spark, lender):
    run = run_folder(spark, book.refresh_dashboards, lender)
    [board] = spark.read.parquet(f"{run}/dashboard.parquet").collect()
    assert board.user_id == "t1" and Decimal("4500.00") in board.asDict().values()
    assert Decimal("14410.00") in board.asDict().values()  # what the five active loans owe
    assert sorted(r.loan_id for r in spark.read.parquet(f"{run}/recent_loans.parquet").collect()) == [3, 4, 5]
