"""Declared schemas of the stored book and of the incoming change batches.

Tables are always read with these schemas, never inferred: money is exact
``decimal(15,2)``, rates ``decimal(5,2)`` in percent, business dates are
``date`` and event times UTC ``timestamp``.  Ids are ``bigint``; tenants are
UUID text in ``user_id``.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(15, 2)
RATE = T.DecimalType(5, 2)
# Sums of money over a table: wide enough for any realistic book.
MONEY_SUM = T.DecimalType(25, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ATTACHMENT = _struct(
    ("uuid", T.StringType()),
    ("name", T.StringType()),
    ("size", T.StringType()),
    ("type", T.StringType()),
    ("cdn_url", T.StringType()),
    ("uploaded_at", T.TimestampType()),
    ("is_local", T.BooleanType()),
)

TENANTS = _struct(
    ("user_id", T.StringType()),
    ("display_name", T.StringType()),
    ("created_at", T.TimestampType()),
    ("deleted_at", T.TimestampType()),
)

BORROWERS = _struct(
    ("client_id", T.LongType()),
    ("user_id", T.StringType()),
    ("name", T.StringType()),
    ("document", T.StringType()),
    ("email", T.StringType()),
    ("phone", T.StringType()),
    ("address", T.StringType()),
    ("notes", T.StringType()),
    ("status", T.StringType()),
    ("documents", T.ArrayType(ATTACHMENT)),
    ("created_at", T.TimestampType()),
    ("updated_at", T.TimestampType()),
)

LOANS = _struct(
    ("loan_id", T.LongType()),
    ("user_id", T.StringType()),
    ("client_id", T.LongType()),
    ("amount", MONEY),
    ("interest_rate", RATE),
    ("final_amount", MONEY),
    ("start_date", T.DateType()),
    ("due_date", T.DateType()),
    ("payment_date", T.DateType()),
    ("payment_amount", MONEY),
    ("notes", T.StringType()),
    ("status", T.StringType()),
    ("created_at", T.TimestampType()),
    ("updated_at", T.TimestampType()),
)

LEDGER = _struct(
    ("txn_id", T.LongType()),
    ("user_id", T.StringType()),
    ("type", T.StringType()),
    ("amount", MONEY),
    ("description", T.StringType()),
    ("category", T.StringType()),
    ("txn_date", T.DateType()),
    ("client_id", T.LongType()),
    ("loan_id", T.LongType()),
    ("responsible", T.StringType()),
    ("created_at", T.TimestampType()),
    ("updated_at", T.TimestampType()),
)

LEDGER_FEED = _struct(
    ("seq", T.LongType()),
    ("user_id", T.StringType()),
    ("received_at", T.TimestampType()),
    ("body", T.StringType()),
)

LOAN_REQUESTS = _struct(
    ("user_id", T.StringType()),
    ("seq", T.LongType()),
    ("loan_id", T.LongType()),
    ("client_id", T.LongType()),
    ("amount", T.StringType()),
    ("interest_rate", T.StringType()),
    ("start_date", T.StringType()),
    ("due_date", T.StringType()),
    ("notes", T.StringType()),
)

LOAN_PAYMENTS = _struct(
    ("user_id", T.StringType()),
    ("seq", T.LongType()),
    ("loan_id", T.LongType()),
    ("payment_amount", MONEY),
    ("payment_date", T.DateType()),
    ("payment_type", T.StringType()),
)

SETTLEMENTS = _struct(
    ("user_id", T.StringType()),
    ("seq", T.LongType()),
    ("loan_id", T.LongType()),
    ("payment_amount", MONEY),
    ("payment_date", T.DateType()),
)

RESTRUCTURINGS = _struct(
    ("user_id", T.StringType()),
    ("seq", T.LongType()),
    ("loan_id", T.LongType()),
    ("remaining_amount", MONEY),
    ("notes", T.StringType()),
    ("due_date", T.DateType()),
    ("interest_rate", RATE),
    ("status", T.StringType()),
)

UPLOADS = _struct(
    ("user_id", T.StringType()),
    ("seq", T.LongType()),
    ("client_id", T.LongType()),
    ("uuid", T.StringType()),
    ("name", T.StringType()),
    ("size_bytes", T.LongType()),
    ("mime_type", T.StringType()),
    ("is_local", T.BooleanType()),
    ("uploaded_at", T.TimestampType()),
)

RECORD_CHANGES = _struct(
    ("user_id", T.StringType()),
    ("seq", T.LongType()),
    ("op", T.StringType()),
    ("target", T.StringType()),
    ("record_id", T.LongType()),
    ("body", T.StringType()),
    ("requested_at", T.TimestampType()),
)

# Which row of which batch made each posting: kept beside the posting's own columns, so
# that running a batch again posts nothing, whatever became of the ledger row since.
POSTED = _struct(
    ("txn_id", T.LongType()),
    ("kind", T.StringType()),
    ("batch", T.StringType()),
    ("seq", T.LongType()),
    ("row_hash", T.LongType()),
)

SCHEMAS: dict[str, T.StructType] = {
    "tenants": TENANTS,
    "borrowers": BORROWERS,
    "loans": LOANS,
    "ledger": LEDGER,
    "ledger_feed": LEDGER_FEED,
    "loan_requests": LOAN_REQUESTS,
    "loan_payments": LOAN_PAYMENTS,
    "settlements": SETTLEMENTS,
    "restructurings": RESTRUCTURINGS,
    "uploads": UPLOADS,
    "record_changes": RECORD_CHANGES,
    "posted": POSTED,
}

# The stored book, in the order snapshots list them.
BOOK_TABLES = ("borrowers", "loans", "ledger", "tenants")

# Allowed values of the enumerated text columns.
LOAN_STATUSES = ("active", "paid", "overdue", "cancelled")
BORROWER_STATUSES = ("active", "inactive", "blocked")
LEDGER_TYPES = ("income", "expense")
