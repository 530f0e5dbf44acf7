"""New borrowers and manual cash movements of single-book lenders, and the day's summary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.functions.money import signed_amount
from loanlens.functions.parsing import parse_date, parse_number
from loanlens.operators.common import dedupe_batch
from loanlens.operators.feed import posting_id
from loanlens.operators.lifecycle import USER, ledger_rows
from loanlens.operators.quality import WIDE, first_failure
from loanlens.sources.json_body import with_json_fields
from loanlens.sources.schemas import ATTACHMENT, LEDGER_TYPES, MONEY, MONEY_SUM

# Fields of a new borrower with their longest lengths, in the order they are checked.
BORROWER_LENGTHS = {"name": 255, "document": 14, "email": 255, "phone": 20, "address": None}
MOVEMENT_KEYS = ("type", "amount", "description", "date")
MOVEMENT_COLUMNS = ("seq", "user_id", "accepted", "reject_reason", "type", "amount", "description", "txn_date")


def _absent(value: Column) -> Column:
    return value.isNull() | (value == "")


def decide_flat_borrowers(changes: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Decide borrower inserts: every field is a non-empty JSON text within its length,
    the id is new, and no other borrower of the tenant holds the document.

    Of inserts with the same document, the earliest one that passes all other checks is
    accepted.  Stored borrowers are narrowed to those that the batch names before any join.
    """
    rows = dedupe_batch(changes).where((F.col("op") == "insert") & (F.col("target") == "borrower"))
    rows = with_json_fields(rows, tuple(BORROWER_LENGTHS))
    rules = [(~F.col("parsed"), "body.malformed")]
    for field, longest in BORROWER_LENGTHS.items():
        kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json("body"), f"$.{field}", "variant"))
        rows = rows.withColumn(field, F.when(kind == "STRING", F.col(field)))
        rules.append((_absent(F.col(field)), f"{field}.required"))
        if longest:
            rules.append((F.char_length(F.col(field)) > longest, f"{field}.length"))
    rows = rows.withColumn("__field", first_failure(rules))

    first_use = rows.groupBy(F.col("record_id").alias("__id")).agg(F.min("seq").alias("__id_seq"))
    taken_ids = (borrowers.select(F.col("client_id").alias("__id"))
                 .join(first_use, "__id", "left_semi").distinct().withColumn("__id_stored", F.lit(True)))
    ids = first_use.join(taken_ids, "__id", "left")
    rows = rows.join(ids, F.col("record_id") == F.col("__id")).withColumn(
        "__other", F.coalesce("__field", F.when(F.col("__id_stored") | (F.col("__id_seq") < F.col("seq")),
                                                F.lit("record_id.duplicate"))))

    holder = [F.col("user_id").alias("__h_user"), F.col("document").alias("__h_document")]
    first_holder = rows.where(F.col("__other").isNull()).groupBy(*holder).agg(F.min("seq").alias("__h_seq"))
    held = (borrowers.select(*holder).join(first_holder, ["__h_user", "__h_document"], "left_semi")
            .distinct().withColumn("__held", F.lit(True)))
    holders = first_holder.join(held, ["__h_user", "__h_document"], "left")
    rows = rows.join(holders, F.col("__other").isNull() & (F.col("user_id") == F.col("__h_user"))
                     & (F.col("document") == F.col("__h_document")), "left")
    taken = F.col("__held") | (F.col("__h_seq") < F.col("seq"))
    rows = rows.withColumn("reject_reason", F.coalesce("__other", F.when(taken, F.lit("document.duplicate"))))
    return rows.select("seq", "user_id", "record_id", F.col("reject_reason").isNull().alias("accepted"),
                       "reject_reason", *BORROWER_LENGTHS)


def new_flat_borrowers(decided: DataFrame, now: str) -> DataFrame:
    stamp, nothing = F.lit(now).cast("timestamp"), F.lit(None).cast("string")
    return decided.where("accepted").select(
        F.col("record_id").alias("client_id"), "user_id", *BORROWER_LENGTHS, nothing.alias("notes"),
        nothing.alias("status"), F.array().cast(T.ArrayType(ATTACHMENT)).alias("documents"),
        stamp.alias("created_at"), stamp.alias("updated_at"))


def decide_cash_movements(feed: DataFrame) -> DataFrame:
    """One row per typed movement with its parsed values, which are NULL where it is refused."""
    rows = with_json_fields(dedupe_batch(feed), MOVEMENT_KEYS)
    rows = (rows.withColumn("__amount", parse_number("amount", WIDE).try_cast(MONEY))
            .withColumn("__date", parse_date("date")))
    rows = rows.withColumn("reject_reason", first_failure([
        (~F.col("parsed"), "body.malformed"),
        (_absent(F.col("type")), "type.required"),
        (~F.col("type").isin(*LEDGER_TYPES), "type.invalid"),
        (_absent(F.col("amount")), "amount.required"),
        (F.col("__amount").isNull(), "amount.invalid"),
        (F.col("__amount") <= 0, "amount.positive"),
        (_absent(F.col("description")), "description.required"),
        (_absent(F.col("date")), "date.required"),
        (F.col("__date").isNull(), "date.invalid")]))
    accepted = F.col("reject_reason").isNull()
    values = {"type": "type", "amount": "__amount", "description": "description", "txn_date": "__date"}
    return rows.select("seq", "user_id", accepted.alias("accepted"), "reject_reason",
                       *[F.when(accepted, F.col(source)).alias(name) for name, source in values.items()],
                       "received_at", "body")


def cash_postings(decided: DataFrame) -> DataFrame:
    """Ledger rows of accepted movements, without category or links."""
    given = {c: F.col(c) for c in ("user_id", "type", "amount", "description", "txn_date")}
    return ledger_rows(decided.where("accepted"), txn_id=posting_id("cash_movement"), responsible=F.lit(USER),
                       created_at=F.col("received_at"), updated_at=F.col("received_at"), **given)


def day_summary(ledger: DataFrame, payments: DataFrame, movements: DataFrame, lent: DataFrame,
                decided: list[DataFrame]) -> DataFrame:
    """Cash before and after a day per tenant of the ledger or of any batch.

    ``payments``, ``movements`` and ``lent`` are the day's postings, ``decided`` its decided batches.
    """
    parts = [rows.groupBy("user_id").agg(F.sum(signed_amount()).cast(MONEY_SUM).alias(name))
             for rows, name in ((ledger, "opening_cash"), (payments, "payments_received"),
                                (movements, "net_movements"))]
    parts.append(lent.groupBy("user_id").agg(F.count(F.lit(1)).alias("loans_made"),
                                             F.sum("amount").cast(MONEY_SUM).alias("amount_lent")))
    parts += [rows.groupBy("user_id").agg(F.count_if(~F.col("accepted")).alias("rejected")) for rows in decided]
    merged = parts[0]
    for part in parts[1:]:
        merged = merged.unionByName(part, allowMissingColumns=True)
    money = ("opening_cash", "payments_received", "net_movements", "amount_lent")
    total = {c: F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_SUM if c in money else "long").alias(c)
             for c in ("opening_cash", "payments_received", "net_movements", "loans_made", "amount_lent",
                       "rejected")}
    closing = F.col("opening_cash") + F.col("payments_received") + F.col("net_movements") - F.col("amount_lent")
    return merged.groupBy("user_id").agg(*total.values()).withColumn("closing_cash", closing.cast(MONEY_SUM))
