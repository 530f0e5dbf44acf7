"""Small hand-built tables for unit tests; every value is made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from loanlens.sources.schemas import SCHEMAS


def table(spark, name, rows):
    """A DataFrame of table ``name`` from dicts; missing columns are NULL."""
    schema = SCHEMAS[name]
    data = [tuple(_coerce(r.get(f.name), f.dataType) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def _coerce(value, dtype):
    name = dtype.typeName()
    if value is None:
        return None
    if name == "decimal" and not isinstance(value, Decimal):
        return Decimal(str(value))
    if name == "date" and isinstance(value, str):
        return dt.date.fromisoformat(value)
    if name == "timestamp" and isinstance(value, str):
        return dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    return value


def golden_book(spark):
    """A small single-book lender: five borrowers with one active loan each
    and eight movements (incomes of 10000, 5000 and 3000, and an expense for
    each principal)."""
    terms = [(1, "2000.00", "5.00", "2100.00", 1), (2, "3500.00", "7.50", "3762.50", 2),
             (3, "1500.00", "6.00", "1590.00", 1), (4, "4000.00", "8.00", "4320.00", 2),
             (5, "2500.00", "5.50", "2637.50", 1)]

    def docs(n):
        return [{"uuid": None, "name": f"doc{i}.pdf", "size": None, "type": None, "cdn_url": None,
                 "uploaded_at": dt.datetime(2025, 1, 27, tzinfo=dt.timezone.utc), "is_local": None}
                for i in range(n)]

    borrowers = table(spark, "borrowers", [
        {"client_id": c, "user_id": "t1", "name": f"Cliente {c}", "document": f"0000000000{c}",
         "email": f"c{c}@example.com", "phone": "(11) 90000-000" + str(c), "address": "Rua A",
         "documents": docs(n), "created_at": f"2025-01-27T10:0{c}:00Z"}
        for c, _, _, _, n in terms])
    loans = table(spark, "loans", [
        {"loan_id": c, "user_id": "t1", "client_id": c, "amount": a, "interest_rate": r,
         "final_amount": f, "start_date": "2025-01-27", "status": "active",
         "created_at": f"2025-01-27T11:0{c}:00Z"}
        for c, a, r, f, _ in terms])
    moves = [("income", "10000.00"), ("income", "5000.00"), ("income", "3000.00")]
    moves += [("expense", a) for _, a, _, _, _ in terms]
    ledger = table(spark, "ledger", [
        {"txn_id": i + 1, "user_id": "t1", "type": t, "amount": a, "description": f"mov {i}",
         "txn_date": "2025-01-27", "created_at": f"2025-01-27T12:{i:02d}:00Z"}
        for i, (t, a) in enumerate(moves)])
    return borrowers, loans, ledger
