"""Parsing, validation and ingestion of the JSON posting feed.

Each feed line carries one posting.  Lines delivered twice are identical and
share their ``seq``; the jobs keep one row per seq, so a redelivery neither
changes a result nor posts twice.  Accepted postings get a ``txn_id``
derived from their seq (see ``posting_id``), so a rerun over the same feed
produces the same ids and skips what has been posted (see ``new_postings``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions.parsing import parse_date, parse_integer, parse_number
from loanlens.operators.common import dedupe_batch
from loanlens.operators.quality import WIDE, _length_outside, _missing, semi_flag
from loanlens.sources.json_body import FEED_KEYS, with_json_fields
from loanlens.sources.schemas import LEDGER_TYPES, MONEY

# txn_id of postings made by the jobs: kind * 2^59 + issue * 2^40 + seq, where issue
# numbers the runs that posted this kind, since different batches may use the same seq.
POSTING_KINDS = {
    "feed": 1,
    "origination_flat": 2,
    "origination_monthly": 3,
    "payment": 4,
    "settlement_flat": 5,
    "settlement_monthly": 6,
    "opening_balance": 7,
    "cash_movement": 8,
    "restored_disbursement": 9,
    "restored_repayment": 10,
}
KIND_SIZE, ISSUE_SIZE = 1 << 59, 1 << 40
# Rule marker replaced by '<first unknown key>.unknown'.
UNKNOWN_KEY = "<key>.unknown"


def posting_id(kind: str, seq: str | Column = "seq") -> Column:
    """First id for a posting made from batch row ``seq``: different kinds never collide."""
    s = F.col(seq) if isinstance(seq, str) else seq
    return F.lit(POSTING_KINDS[kind] * KIND_SIZE).cast("long") + s.cast("long")


def new_postings(postings: DataFrame, batch: DataFrame, batch_id: str, posted: DataFrame, ledger: DataFrame,
                 kind: str) -> DataFrame:
    """Postings that no earlier run over the batch has made, each with an id of its own and its origin.

    A posting's origin is the batch, the ``seq`` and the content of the batch row that it
    comes from, as recorded in ``posted``.  So a batch that is run again, or has gained
    rows since, posts only what is new, even if posted rows were edited or deleted in the
    ledger; and equal rows of different batches are all posted.
    """
    low = POSTING_KINDS[kind] * KIND_SIZE
    ids = ledger.select("txn_id").unionByName(posted.select("txn_id"))
    latest = ids.where(F.col("txn_id").between(low, low + KIND_SIZE - 1)).agg(F.max("txn_id")).first()[0]
    issue = 0 if latest is None else (latest - low) // ISSUE_SIZE + 1
    rows = dedupe_batch(batch).select("seq", F.xxhash64(*batch.columns).alias("row_hash"))
    made = posted.where((F.col("kind") == kind) & (F.col("batch") == batch_id)).select("seq", "row_hash")
    return (postings.withColumn("seq", F.col("txn_id").bitwiseAND(F.lit(ISSUE_SIZE - 1)))
            .join(rows, "seq").join(made, ["seq", "row_hash"], "left_anti")
            .withColumn("txn_id", F.col("txn_id") + F.lit(issue * ISSUE_SIZE))
            .select(*postings.columns, F.lit(kind).alias("kind"), F.lit(batch_id).alias("batch"), "seq", "row_hash"))


def parse_ledger_feed(feed: DataFrame) -> DataFrame:
    """One row per distinct seq with the body's fields as text."""
    parsed = with_json_fields(dedupe_batch(feed), FEED_KEYS)
    return parsed.select("seq", "user_id", "parsed", *FEED_KEYS, "unknown_keys")


def _feed_rules() -> list:
    t, a, d, c, dt, cl, lo = (F.col(k) for k in FEED_KEYS)
    amount = F.col("__amount")
    date = F.col("__date")
    unknown = F.col("unknown_keys")
    # A key is required when it is absent or JSON null; an empty description or
    # category is missing too, while an empty type, amount or date is invalid.
    rules = [
        (~F.col("parsed"), "body.malformed"),
        (F.size(unknown) > 0, UNKNOWN_KEY),
        (t.isNull(), "type.required"),
        (~t.isin(*LEDGER_TYPES), "type.invalid"),
        (a.isNull(), "amount.required"),
        (amount.isNull(), "amount.invalid"),
        (amount <= 0, "amount.positive"),
        (_missing(d), "description.required"),
        (_length_outside(d, 3, 200), "description.length"),
        (_missing(c), "category.required"),
        (_length_outside(c, None, 50), "category.length"),
        (dt.isNull(), "date.required"),
        (date.isNull(), "date.invalid"),
        (cl.isNotNull() & F.col("__client_id").isNull(), "client_id.invalid"),
        (cl.isNotNull() & ~F.col("__client_ok"), "client_id.not_found"),
        (lo.isNotNull() & F.col("__loan_id").isNull(), "loan_id.invalid"),
        (lo.isNotNull() & ~F.col("__loan_ok"), "loan_id.not_found"),
    ]
    return rules


def feed_reason() -> Column:
    """First failed rule of a parsed feed line; unknown keys report the first one."""
    rules = _feed_rules()
    out = None
    for failed, reason in rules:
        cond = F.coalesce(failed, F.lit(False))
        value = (F.concat(F.element_at(F.col("unknown_keys"), 1), F.lit(".unknown"))
                 if reason == UNKNOWN_KEY else F.lit(reason))
        out = F.when(cond, value) if out is None else out.when(cond, value)
    return out.otherwise(F.lit(None).cast("string"))


def validate_feed(feed: DataFrame, borrowers: DataFrame, loans: DataFrame) -> DataFrame:
    """One row per distinct seq with ``accepted``, ``reject_reason`` and the parsed
    values (NULL on rejected rows)."""
    parsed = with_json_fields(dedupe_batch(feed), FEED_KEYS)
    typed = (parsed
             .withColumn("__amount", parse_number("amount", WIDE).try_cast(MONEY))
             .withColumn("__date", parse_date("date"))
             .withColumn("__client_id", parse_integer("client_id"))
             .withColumn("__loan_id", parse_integer("loan_id")))
    # A link names a record of the same tenant: flags from two left joins on
    # (user_id, key), each against a table unique in its key.
    linked = semi_flag(typed, borrowers, F.col("__client_id"), "__client_ok", "client_id")
    linked = semi_flag(linked, loans, F.col("__loan_id"), "__loan_ok", "loan_id")
    reason = feed_reason()
    decided = linked.withColumn("reject_reason", reason)
    ok = F.col("reject_reason").isNull()

    def keep(c: Column) -> Column:
        return F.when(ok, c)

    return decided.select(
        "seq", "user_id", ok.alias("accepted"), "reject_reason",
        keep(F.col("type")).alias("type"),
        keep(F.col("__amount")).alias("amount"),
        keep(F.col("description")).alias("description"),
        keep(F.col("category")).alias("category"),
        keep(F.col("__date")).alias("txn_date"),
        keep(F.col("__client_id")).alias("client_id"),
        keep(F.col("__loan_id")).alias("loan_id"),
        "received_at", "body")


INGEST_COLUMNS = ["seq", "user_id", "accepted", "reject_reason", "type", "amount", "description",
                  "category", "txn_date", "client_id", "loan_id"]


def feed_postings(decided: DataFrame, responsible: str | None = None) -> DataFrame:
    """Ledger rows for the accepted lines of a decided feed."""
    acc = decided.where(F.col("accepted"))
    return acc.select(
        posting_id("feed").alias("txn_id"), "user_id", "type", "amount", "description", "category",
        "txn_date", "client_id", "loan_id",
        F.lit(responsible).cast("string").alias("responsible"),
        F.col("received_at").alias("created_at"), F.col("received_at").alias("updated_at"))
