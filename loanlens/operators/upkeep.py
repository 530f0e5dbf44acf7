"""Keeping books in order: comparing snapshots, restoring lost postings, merging borrowers and moving books between profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.functions.money import owed, signed_amount
from loanlens.operators.attachments import element_key
from loanlens.operators.groups import connected_components
from loanlens.operators.lifecycle import (FLAT_DISBURSEMENT, LOAN_CATEGORY, MONTHLY_DISBURSEMENT, PAYMENT_CATEGORY,
                                          SETTLEMENT_TEXT, USER, ledger_rows)
from loanlens.operators.feed import posting_id
from loanlens.operators.quality import WHITE_SPACE, first_failure, ledger_field_rules
from loanlens.operators.statements import link_flat_postings
from loanlens.sources.schemas import ATTACHMENT, MONEY

OTHER_CATEGORY = "Outros"


# --- comparing ledgers -----------------------------------------------------------

def ledger_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Ledger rows that only one of two snapshots holds or that differ, and what each does to the lender's cash.

    When a row was last written (``updated_at``) doesn't count.
    """
    columns = sorted(set(later.columns) - {"txn_id", "updated_at"})

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("txn_id", F.struct(*columns).alias(name))

    both = side(earlier, "was").join(side(later, "is"), "txn_id", "full")
    differing = F.filter(F.array(*[F.when(~F.col(f"was.{c}").eqNullSafe(F.col(f"is.{c}")), F.lit(c)) for c in columns]),
                         lambda c: c.isNotNull())
    change = F.when(F.col("was").isNull(), "added").when(F.col("is").isNull(), "removed").otherwise("changed")

    def value(side: str) -> Column:
        return F.when(F.col(side).isNull(), 0).otherwise(signed_amount(f"{side}.type", f"{side}.amount"))

    return (both.withColumn("changed_columns", differing).where(F.size("changed_columns") > 0)
            .select("txn_id", F.coalesce("is.user_id", "was.user_id").alias("user_id"), change.alias("change"),
                    F.when(change == "changed", F.col("changed_columns")).alias("changed_columns"),
                    (value("is") - value("was")).cast("decimal(16,2)").alias("cash_effect")))


# --- lost postings ---------------------------------------------------------------

def _linked_missing(loans: DataFrame, ledger: DataFrame) -> DataFrame:
    """Postings that per-month loans lack: these name their loan."""
    found = (ledger.where(F.col("loan_id").isNotNull()).groupBy("user_id", "loan_id")
             .agg(F.max(F.col("type") == "income").alias("lent"), F.max(F.col("type") == "expense").alias("repaid")))
    rows = loans.where(F.col("final_amount").isNull()).join(found, ["user_id", "loan_id"], "left")
    no = F.lit(False)
    repaid = (F.col("status") == "paid") & F.col("payment_amount").isNotNull() & F.col("payment_date").isNotNull()
    needed = F.array(
        F.when(~F.coalesce("lent", no), F.struct(F.lit("disbursement").alias("kind"), F.lit("income").alias("type"), "amount",
                                                 F.col("start_date").alias("txn_date"))),
        F.when(repaid & ~F.coalesce("repaid", no), F.struct(F.lit("repayment").alias("kind"), F.lit("expense").alias("type"),
                                                            F.col("payment_amount").alias("amount"), F.col("payment_date").alias("txn_date"))))
    return (rows.select("loan_id", "user_id", "client_id", F.explode(needed).alias("posting")).where(F.col("posting").isNotNull())
            .select("loan_id", "user_id", "client_id", "posting.*", F.lit(True).alias("linked")))


def _unlinked_missing(loans: DataFrame, ledger: DataFrame) -> DataFrame:
    """Disbursements that single-book loans lack: these name the borrower and the day only.

    Each posting serves one loan of its borrower and day: first one of the same amount,
    else any.  Counts tell how many loans are served, so no loan is paired with postings.
    """
    day = ["user_id", "who", "txn_date"]
    who = F.regexp_extract("description", rf"\A{FLAT_DISBURSEMENT}([0-9]+)(?: |\z)", 1)
    posted = (ledger.where((F.col("type") == "expense") & (who != "")).groupBy("user_id", who.alias("who"), "txn_date", "amount")
              .agg(F.count(F.lit(1)).alias("posted")))
    needed = (loans.where(F.col("final_amount").isNotNull() & F.col("client_id").isNotNull())
              .select("loan_id", "user_id", "client_id", F.col("client_id").cast("string").alias("who"), F.col("start_date").alias("txn_date"), "amount"))
    lent = needed.groupBy(*day, "amount").agg(F.count(F.lit(1)).alias("lent"))
    spare = (posted.join(lent, [*day, "amount"], "left").groupBy(*day)
             .agg(F.sum(F.greatest(F.lit(0), F.col("posted") - F.coalesce("lent", F.lit(0)))).alias("spare")))
    alike, all_day = Window.partitionBy(*day, "amount").orderBy("loan_id"), Window.partitionBy(*day).orderBy("loan_id")
    left = (needed.join(posted, [*day, "amount"], "left").withColumn("nth", F.row_number().over(alike))
            .where(F.col("nth") > F.coalesce("posted", F.lit(0))))
    return (left.withColumn("nth", F.row_number().over(all_day)).join(spare, day, "left")
            .where(F.col("nth") > F.coalesce("spare", F.lit(0)))
            .select("loan_id", "user_id", "client_id", F.lit("disbursement").alias("kind"), F.lit("expense").alias("type"), "amount",
                    "txn_date", F.lit(False).alias("linked")))


def missing_postings(loans: DataFrame, ledger: DataFrame) -> DataFrame:
    """A row for each posting that a loan should have in the ledger and hasn't; ``linked`` ones name their loan there."""
    return _linked_missing(loans, ledger).unionByName(_unlinked_missing(loans, ledger)).where(F.col("amount") > 0)


def restored_postings(missing: DataFrame, borrowers: DataFrame, now) -> DataFrame:
    """Ledger rows for missing postings, with the text, category and links that lending or settling gives."""
    names = borrowers.select("user_id", "client_id", F.coalesce("name", F.lit("")).alias("client_name"))
    rows = missing.join(names, ["user_id", "client_id"], "left").withColumn("client_name", F.coalesce("client_name", F.lit("")))
    linked, lent = F.col("linked"), F.col("kind") == "disbursement"
    text = (F.when(~linked, F.concat(F.lit(FLAT_DISBURSEMENT), F.col("client_id").cast("string")))
            .when(lent, F.concat(F.lit(MONTHLY_DISBURSEMENT), "client_name")).otherwise(F.concat(F.lit(SETTLEMENT_TEXT), "client_name")))
    return ledger_rows(
        rows, txn_id=F.when(lent, posting_id("restored_disbursement", "loan_id")).otherwise(posting_id("restored_repayment", "loan_id")),
        user_id=F.col("user_id"), type=F.col("type"), amount=F.col("amount"), description=text,
        category=F.when(linked, F.when(lent, LOAN_CATEGORY).otherwise(PAYMENT_CATEGORY)), txn_date=F.col("txn_date"),
        client_id=F.when(linked, F.col("client_id")), loan_id=F.when(linked, F.col("loan_id")),
        responsible=F.when(~linked, USER), created_at=F.lit(now).cast("timestamp"), updated_at=F.lit(now).cast("timestamp"))


# --- borrowers that are one person --------------------------------------------------

def duplicate_borrowers(borrowers: DataFrame, min_digits: int = 11) -> DataFrame:
    """(client_id, user_id, kept_client_id, kept_user_id) for each record that repeats the person of a smaller ``client_id``.

    Records match by the digits of their document or by their e-mail, however typed, and
    matches chain.  Each record is linked to the first with its document or e-mail, never
    to all others.
    """
    digits = F.regexp_replace("document", "[^0-9]", "")
    email = F.lower(F.regexp_replace("email", rf"\A[{WHITE_SPACE}]+|[{WHITE_SPACE}]+\z", ""))
    keys = F.array(F.when(F.char_length(digits) >= min_digits, F.concat(F.lit("document "), digits)),
                   F.when(email.contains("@"), F.concat(F.lit("email "), email)))
    held = borrowers.select("client_id", F.explode(keys).alias("key")).where(F.col("key").isNotNull())
    first = held.groupBy("key").agg(F.min("client_id").alias("low"), F.count(F.lit(1)).alias("n")).where("n > 1")
    groups = connected_components(held.join(first, "key").select(F.col("client_id").alias("node"), "low"))
    owner = borrowers.select("client_id", "user_id")
    kept = owner.select(F.col("client_id").alias("kept_client_id"), F.col("user_id").alias("kept_user_id"))
    return (groups.select(F.col("node").alias("client_id"), F.col("low").alias("kept_client_id"))
            .join(owner, "client_id").join(kept, "kept_client_id").select("client_id", "user_id", "kept_client_id", "kept_user_id"))


def gathered_documents(merged: DataFrame, borrowers: DataFrame) -> DataFrame:
    """(client_id, documents): the attachments of each kept record followed by those of the records merged into it, no key twice."""
    into = merged.select("client_id", "kept_client_id").unionByName(
        merged.select(F.col("kept_client_id").alias("client_id"), "kept_client_id").distinct())
    elements = (borrowers.join(into, "client_id").select("kept_client_id", "client_id", F.posexplode("documents").alias("position", "document"))
                .withColumn("key", element_key(F.col("document"))))
    place = F.struct("client_id", "position")
    # Elements without uuid and name have no key and are all kept; so are a kept record's own.
    own = F.col("client_id") == F.col("kept_client_id")
    first = F.min(F.struct((~own).alias("later"), "client_id", "position")).over(Window.partitionBy("kept_client_id", "key"))
    kept = elements.withColumn("first", first).where(
        F.col("key").isNull() | own | (place == F.struct("first.client_id", "first.position")))
    return kept.groupBy(F.col("kept_client_id").alias("client_id")).agg(F.transform(
        F.sort_array(F.collect_list(F.struct((~own).alias("later"), "client_id", "position", "document"))), lambda x: x["document"])
        .cast(T.ArrayType(ATTACHMENT)).alias("documents"))


def with_kept_owner(rows: DataFrame, merged: DataFrame, now) -> DataFrame:
    """Loans or ledger rows of merged records under the kept record's ids."""
    owners = merged.select(F.col("user_id").alias("__user"), F.col("client_id").alias("__client"), "kept_client_id", "kept_user_id")
    joined = rows.join(owners, (F.col("user_id") == F.col("__user")) & (F.col("client_id") == F.col("__client")), "left")
    moved = F.col("kept_client_id").isNotNull()
    changed = {"user_id": F.coalesce("kept_user_id", "user_id"), "client_id": F.coalesce("kept_client_id", "client_id"),
               "updated_at": F.when(moved, F.lit(now).cast("timestamp")).otherwise(F.col("updated_at"))}
    return joined.select(*[changed.get(c, F.col(c)).alias(c) for c in rows.columns])


# --- from single books to the per-month profile ---------------------------------------

def single_book_lenders(loans: DataFrame) -> DataFrame:
    """Lenders that price a loan once: those with any loan that has a final amount."""
    return loans.where(F.col("final_amount").isNotNull()).select("user_id").distinct()


def monthly_ledger(ledger: DataFrame, loans: DataFrame, borrowers: DataFrame, now) -> DataFrame:
    """Single-book ledger rows as the per-month profile has them: lending is income, and postings name their loan."""
    links = link_flat_postings(ledger, loans, borrowers).select(
        "txn_id", "kind", F.col("loan_id").alias("__loan"), F.col("client_id").alias("__client"))
    rows = ledger.join(links, "txn_id", "left")
    lent, repaid = F.col("kind") == "disbursement", F.col("kind") == "repayment"
    changed = {
        "type": F.when(lent, "income").when(repaid, "expense").otherwise(F.col("type")),
        "category": F.when(lent, LOAN_CATEGORY).when(repaid, PAYMENT_CATEGORY)
                     .when(F.coalesce("category", F.lit("")) == "", OTHER_CATEGORY).otherwise(F.col("category")),
        "loan_id": F.coalesce("__loan", "loan_id"), "client_id": F.coalesce("__client", "client_id"),
        "updated_at": F.lit(now).cast("timestamp")}
    return rows.select(*[changed.get(c, F.col(c)).alias(c) for c in ledger.columns])


def monthly_loans(loans: DataFrame, now) -> DataFrame:
    """Single-book loans under the per-month profile.

    An active loan goes on owing what it owed: that is now its principal, at no further interest.
    """
    active = F.col("status") == "active"
    changed = {"amount": F.when(active, owed()).otherwise(F.col("amount")),
               "interest_rate": F.when(active, 0).otherwise(F.col("interest_rate")).cast(loans.schema["interest_rate"].dataType),
               "final_amount": F.lit(None).cast(MONEY), "due_date": F.coalesce("due_date", F.date_add("start_date", 30)),
               "updated_at": F.lit(now).cast("timestamp")}
    return loans.select(*[changed.get(c, F.col(c)).alias(c) for c in loans.columns])


def moved_rows(ledger: DataFrame) -> DataFrame:
    """Moved ledger rows, each with the first rule of the per-month profile that it breaks."""
    return ledger.select("txn_id", "user_id", "type", "amount", "category", "txn_date", "client_id", "loan_id",
                         first_failure(ledger_field_rules()).alias("broken_rule"))
