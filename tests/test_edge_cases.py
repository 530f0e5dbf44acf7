"""Boundary cases of pricing, lists, validation, rendering and batch jobs.
All rows are made up for the tests."""

from __future__ import annotations

from decimal import Decimal

import pytest

from builders import table
from loanlens.operators import attachments, lifecycle, pricing, quality, reports
from loanlens.functions.text import file_size_text, money_text

D = Decimal


def loan(**kw):
    base = {"loan_id": 1, "user_id": "t1", "client_id": 1, "amount": "1000.00", "interest_rate": "5.00",
            "start_date": "2025-01-01", "status": "active"}
    return {**base, **kw}


def test_flat_price_rounds_half_away_from_zero(spark):
    loans = table(spark, "loans", [loan(amount="1.00", interest_rate="0.50")])
    row = pricing.price_flat(loans).collect()[0]
    assert row.priced_amount == D("1.01") and row.interest == D("0.01")


@pytest.mark.parametrize("start,due,months,total", [
    ("2025-01-31", "2025-02-01", 1, "1050.00"),
    ("2025-01-01", "2025-01-31", 0, "1000.00"),
    ("2024-11-15", "2025-02-10", 3, "1150.00"),
])
def test_monthly_price_counts_calendar_months(spark, start, due, months, total):
    loans = table(spark, "loans", [loan(start_date=start, due_date=due)])
    row = pricing.price_monthly(loans).collect()[0]
    assert (row.months, row.total_amount) == (months, D(total))


def test_payoff_before_start_is_below_principal(spark):
    loans = table(spark, "loans", [loan(start_date="2025-03-01")])
    row = pricing.payoff_quotes(loans, "2025-01-15").collect()[0]
    assert (row.months, row.payoff) == (-2, D("900.00"))


def test_missing_due_date_becomes_start_plus_30(spark):
    loans = table(spark, "loans", [loan(start_date="2025-01-31")])
    assert pricing.due_date_repairs(loans).collect()[0].due_date.isoformat() == "2025-03-02"


def test_due_on_as_of_is_in_worklist_not_overdue(spark):
    borrowers = table(spark, "borrowers", [{"client_id": 1, "user_id": "t1", "name": "A"}])
    loans = table(spark, "loans", [
        loan(loan_id=1, due_date="2025-06-30"),
        loan(loan_id=2, due_date=None),
        loan(loan_id=3, due_date="2025-06-01", status="overdue"),
        loan(loan_id=4, due_date="2025-06-29"),
    ])
    work = {r.loan_id for r in reports.collection_worklist(loans, borrowers, "2025-06-30").collect()}
    late = {r.loan_id for r in reports.overdue_loans(loans, borrowers, "2025-06-30").collect()}
    assert work == {1, 4} and late == {4}


def test_search_ignores_case_but_not_accents(spark):
    borrowers = table(spark, "borrowers", [
        {"client_id": 1, "user_id": "t1", "name": "JOÃO"},
        {"client_id": 2, "user_id": "t1", "name": "Joao"},
        {"client_id": 3, "user_id": "t1", "name": "50% off", "email": "a_b@x.com"},
    ])
    assert [r.client_id for r in reports.search_borrowers(borrowers, "joão").collect()] == [1]
    assert [r.client_id for r in reports.search_borrowers(borrowers, "%").collect()] == [3]
    assert [r.client_id for r in reports.search_borrowers(borrowers, "a_b").collect()] == [3]
    assert reports.search_borrowers(borrowers, "o_o").count() == 0


def test_paging_reports_true_total(spark):
    ledger = table(spark, "ledger", [
        {"txn_id": i, "user_id": "t1", "type": "expense", "amount": "1.00", "description": "x",
         "txn_date": f"2025-01-{i:02d}"} for i in range(1, 26)])
    borrowers = table(spark, "borrowers", [])
    loans = table(spark, "loans", [])
    page = reports.ledger_page(ledger, borrowers, loans, page=2, limit=10).collect()
    assert sorted(r.position for r in page) == list(range(11, 21))
    assert {r.txn_id for r in page} == set(range(6, 16))
    info = reports.ledger_page_info(ledger, page=2, limit=10).collect()[0]
    assert (info.total, info.pages) == (25, 3)


@pytest.mark.parametrize("phone,ok", [("123456789", False), ("1234567890", True),
                                      ("1" * 20, True), ("1" * 21, False)])
def test_phone_length_limits(spark, phone, ok):
    borrowers = table(spark, "borrowers", [{"client_id": 1, "user_id": "t1", "name": "Ana",
                                            "email": "a@b.com", "phone": phone,
                                            "document": "12345678901"}])
    reason = quality.validate_borrowers(borrowers).collect()[0].reject_reason
    assert (reason is None) == ok, reason


def test_email_rejects_no_break_space(spark):
    borrowers = table(spark, "borrowers", [
        {"client_id": 1, "user_id": "t1", "name": "Ana", "email": "ana x@b.com",
         "phone": "1234567890", "document": "12345678901"},
        {"client_id": 2, "user_id": "t1", "name": "Ana", "email": "ana@b.c0m",
         "phone": "1234567890", "document": "12345678901"},
        {"client_id": 3, "user_id": "t1", "name": "Ana", "email": "joão@b.com.br",
         "phone": "1234567890", "document": "12345678901"}])
    got = {r.client_id: r.reject_reason for r in quality.validate_borrowers(borrowers).collect()}
    assert got == {1: "email.invalid", 2: "email.invalid", 3: None}


def test_rate_limits_differ_by_profile(spark):
    rows = [{"user_id": "t1", "seq": 1, "loan_id": 9, "client_id": 1, "amount": "100",
             "interest_rate": "100.01", "start_date": "2025-01-01", "due_date": "2025-02-01"},
            {"user_id": "t1", "seq": 2, "loan_id": 9, "client_id": 1, "amount": "100",
             "interest_rate": "5", "start_date": "2025-01-01", "due_date": "2025-01-01"},
            {"user_id": "t1", "seq": 3, "loan_id": 9, "client_id": 1, "amount": "0.004",
             "interest_rate": "5", "start_date": "2025-01-01", "due_date": "2025-02-01"},
            {"user_id": "t1", "seq": 4, "loan_id": 9, "client_id": 1, "amount": "1.234,56",
             "interest_rate": "5%", "start_date": "2025-02-31", "due_date": "2025-1-5"}]
    requests = table(spark, "loan_requests", rows)
    monthly = {r.seq: r.reject_reason for r in quality.validate_loan_requests(requests, "monthly").collect()}
    flat = {r.seq: r.reject_reason for r in quality.validate_loan_requests(requests, "flat").collect()}
    assert monthly == {1: "interest_rate.range", 2: "due_date.after", 3: "amount.positive",
                       4: "amount.invalid"}
    assert flat == {1: None, 2: "due_date.after", 3: "amount.positive", 4: "start_date.required"}


def payment(seq, amount, kind="partial", loan_id=1):
    return {"user_id": "t1", "seq": seq, "loan_id": loan_id, "payment_amount": amount,
            "payment_date": "2025-03-01", "payment_type": kind}


@pytest.mark.parametrize("batch,closes,accepted", [
    ([payment(1, "600.00"), payment(2, "600.00")], [False, False], [True, True]),
    ([payment(1, "10.00", "full"), payment(2, "5.00")], [True, False], [True, False]),
    ([payment(1, "2000.00")], [True], [True]),
    ([payment(1, "10.00", "FULL")], [False], [True]),
])
def test_payments_close_on_full_or_covering_amount(spark, batch, closes, accepted):
    loans = table(spark, "loans", [loan(final_amount="1050.00")])
    decided = lifecycle.decide_payments(table(spark, "loan_payments", batch), loans).orderBy("seq").collect()
    assert [r.closes_loan for r in decided] == closes
    assert [r.accepted for r in decided] == accepted
    borrowers = table(spark, "borrowers", [{"client_id": 1, "user_id": "t1", "name": "Ana"}])
    again = lifecycle.decide_payments(table(spark, "loan_payments", batch), loans)
    postings = lifecycle.payment_postings(again, borrowers, "2026-01-31T00:00:00Z")
    row = lifecycle.paid_loans(again, loans, "2026-01-31T00:00:00Z").collect()[0]
    if any(closes):
        assert row.status == "paid" and row.payment_amount == D("1050.00")
    else:
        assert row.status == "active"
    tendered = sum(D(p["payment_amount"]) for p, ok in zip(batch, accepted) if ok)
    assert sum(r.amount for r in postings.collect()) == tendered


def test_monthly_settlement_of_zero_uses_payoff(spark):
    loans = table(spark, "loans", [loan(start_date="2025-01-15")])
    settlements = table(spark, "settlements", [
        {"user_id": "t1", "seq": 1, "loan_id": 1, "payment_amount": "0", "payment_date": "2025-04-10"},
        {"user_id": "t1", "seq": 2, "loan_id": 1, "payment_amount": "5.00"}])
    got = lifecycle.decide_settlements(settlements, loans, "monthly", "2026-01-31").orderBy("seq").collect()
    assert (got[0].accepted, got[0].settled_amount) == (True, D("1150.00"))
    assert got[1].reject_reason == "loan_id.duplicate"


def test_guarded_delete_refuses_borrower_with_paid_loan(spark):
    borrowers = table(spark, "borrowers", [{"client_id": 1, "user_id": "t1", "name": "A"},
                                           {"client_id": 2, "user_id": "t1", "name": "B"}])
    loans = table(spark, "loans", [loan(client_id=1, status="paid")])
    changes = table(spark, "record_changes", [
        {"user_id": "t1", "seq": 1, "op": "delete", "target": "borrower", "record_id": 1},
        {"user_id": "t1", "seq": 2, "op": "delete", "target": "borrower", "record_id": 2},
        {"user_id": "t1", "seq": 3, "op": "delete", "target": "borrower", "record_id": 2},
        {"user_id": "t2", "seq": 4, "op": "delete", "target": "borrower", "record_id": 1}])
    got = {r.seq: r.reject_reason for r in
           lifecycle.decide_borrower_deletes(changes, borrowers, loans, guarded=True).collect()}
    assert got == {1: "has_loans", 2: None, 3: "record_id.not_found", 4: "record_id.not_found"}


def test_statement_principal_reduction(spark):
    loans = table(spark, "loans", [loan(final_amount="1050.00")])
    row = pricing.loan_statements(loans, table(spark, "borrowers", [])).collect()[0]
    assert row.principal_reduction == D("-50.00") and row.client_name is None


def test_money_and_size_text(spark):
    df = spark.createDataFrame([(D("1234567.50"), 0), (D("0.00"), 1536), (D("5.00"), 1048575),
                                (D("1.00"), 1048576), (D("1.00"), None), (D("1.00"), 1024 ** 4)],
                               "m decimal(15,2), n long")
    rows = df.select(money_text("m").alias("m"), file_size_text("n").alias("s")).collect()
    assert rows[0].m == "R$ 1.234.567,50"
    assert [r.s for r in rows] == ["0 Bytes", "1.5 KB", "1024 KB", "1 MB", "N/A", "1024 GB"]


def test_xlsx_is_a_spreadsheet(spark):
    xlsx = "application/vnd.openxmlformats-officedocument.spreadsheetml.sheet"
    borrowers = table(spark, "borrowers", [{"client_id": 1, "user_id": "t1", "documents": [
        {"uuid": "u1", "name": "a", "type": xlsx}, {"uuid": "u2", "name": "b", "type": "application/pdf"},
        {"uuid": "u3", "name": "c", "type": None}, {"uuid": "u4", "name": "d", "type": "image/png"}]}])
    got = [(r.kind, r.previewable) for r in attachments.classify_documents(borrowers).orderBy("position").collect()]
    assert got == [("excel", False), ("pdf", True), ("other", False), ("image", True)]


def test_recent_loans_per_tenant_and_for_one_book(spark):
    loans = table(spark, "loans", [
        loan(loan_id=i, user_id="t1" if i % 2 else "t2", created_at=f"2025-01-{i:02d}T00:00:00Z")
        for i in range(1, 9)] + [loan(loan_id=20, created_at=None)])
    borrowers = table(spark, "borrowers", [])
    per = {(r.user_id, r.rank): r.loan_id for r in reports.recent_loans(loans, borrowers).collect()}
    assert per == {("t1", 1): 20, ("t1", 2): 7, ("t1", 3): 5, ("t2", 1): 8, ("t2", 2): 6, ("t2", 3): 4}
    whole = [r.loan_id for r in reports.recent_loans(loans, borrowers, by=()).orderBy("rank").collect()]
    assert whole == [20, 8, 7]


def test_uploads_skip_held_and_repeated_uuids(spark):
    borrowers = table(spark, "borrowers", [
        {"client_id": 1, "user_id": "t1", "documents": [{"uuid": "a", "name": "x"}, {"uuid": None, "name": "y"}]},
        {"client_id": 2, "user_id": "t1", "documents": None}])
    uploads = table(spark, "uploads", [
        {"user_id": "t1", "seq": 1, "client_id": 1, "uuid": "a", "size_bytes": 10},
        {"user_id": "t1", "seq": 2, "client_id": 1, "uuid": "b", "size_bytes": 10},
        {"user_id": "t1", "seq": 3, "client_id": 1, "uuid": "b", "size_bytes": 10},
        {"user_id": "t1", "seq": 4, "client_id": 1, "uuid": "c", "size_bytes": 10},
        {"user_id": "t1", "seq": 5, "client_id": 2, "uuid": "a", "size_bytes": 10},
        {"user_id": "t2", "seq": 6, "client_id": 2, "uuid": "d", "size_bytes": 10}])
    decided = attachments.decide_uploads(uploads, borrowers, "https://files.example.invalid")
    got = {r.seq: (r.reject_reason, r.position) for r in decided.collect()}
    assert got == {1: ("uuid.duplicate", None), 2: (None, 2), 3: ("uuid.duplicate", None),
                   4: (None, 3), 5: (None, 0), 6: ("client_id.not_found", None)}
    keys = {r.client_id: [d.uuid or d.name for d in r.documents]
            for r in attachments.apply_uploads(borrowers, decided, "2026-01-31T00:00:00Z").collect()}
    assert keys == {1: ["a", "y", "b", "c"], 2: ["a"]}


def test_register_and_statement_text(spark):
    loans = table(spark, "loans", [
        loan(loan_id=1, interest_rate="7.50", final_amount=None, due_date="2025-02-28", status="overdue"),
        loan(loan_id=2, interest_rate="5.00", amount="1234567.50", status="weird"),
        loan(loan_id=3, interest_rate="0.00", status="paid", client_id=None)])
    borrowers = table(spark, "borrowers", [{"client_id": 1, "user_id": "t1", "name": "Ana"}])
    got = {r.loan_id: r for r in reports.loan_register(loans, borrowers).collect()}
    assert (got[1].rate_text, got[2].rate_text, got[3].rate_text) == ("7.5%", "5%", "0%")
    assert got[1].final_text is None and got[1].due_text == "28/02/2025" and got[2].due_text is None
    assert got[2].amount_text == "R$\u00a01.234.567,50" and got[1].start_text == "01/01/2025"
    assert (got[1].status_text, got[2].status_text, got[3].status_text) == ("Vencido", "weird", "Quitado")
    assert got[3].client_name == "Cliente não encontrado" and got[1].client_name == "Ana"
    ledger = table(spark, "ledger", [
        {"txn_id": 1, "user_id": "t1", "type": "income", "amount": "10.00", "txn_date": "2025-03-09"},
        {"txn_id": 2, "user_id": "t1", "type": "other", "amount": "0.50", "txn_date": "2025-03-10"}])
    rows = {r.txn_id: r for r in reports.cash_statement(ledger).collect()}
    assert (rows[1].type_text, rows[1].amount_text) == ("Entrada", "+R$\u00a010,00")
    assert (rows[2].type_text, rows[2].amount_text, rows[2].date_text) == ("Saída", "-R$\u00a00,50", "10/03/2025")
