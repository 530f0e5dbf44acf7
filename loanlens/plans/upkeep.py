"""Jobs that keep books in order; each publishes its result as a new snapshot (see ``snapshots``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.operators import quality, upkeep
from loanlens.operators.common import named_by
from loanlens.plans.changes import LINK_FLAT_POSTINGS_SQL, NOW
from loanlens.plans.snapshots import Run
from loanlens.sources.tables import read_book, read_table


def compare_ledgers(spark: SparkSession, earlier_dir: str, later_dir: str) -> DataFrame:
    """What changed in the ledger between two snapshots, written as a table of its own."""
    run = Run(spark, "compare_ledgers", later_dir)
    found = run.materialize(upkeep.ledger_changes(read_table(spark, earlier_dir, "ledger"), read_table(spark, later_dir, "ledger")),
                            "ledger_differences")
    run.commit()
    return found


def restore_missing_postings(spark: SparkSession, book_dir: str, now: str = NOW) -> DataFrame:
    """Post the money of loans that never reached the ledger; running it again posts nothing."""
    book = read_book(spark, book_dir)
    run = Run(spark, "restore_missing_postings", book_dir)
    missing = run.materialize(upkeep.missing_postings(book.loans, book.ledger))
    run.append_table("ledger", upkeep.restored_postings(missing, book.borrowers, now))
    run.commit()
    return missing.select("loan_id", "user_id", "kind", "type", "amount", "txn_date")


def merge_duplicate_borrowers(spark: SparkSession, book_dir: str, now: str = NOW) -> DataFrame:
    """Merge borrower records of one person into the first, with their loans, movements and attachments."""
    book = read_book(spark, book_dir)
    run = Run(spark, "merge_duplicate_borrowers", book_dir)
    merged = run.materialize(upkeep.duplicate_borrowers(book.borrowers), "merged")
    owner = {"user_id": "user_id", "client_id": "client_id"}

    documents = run.materialize(upkeep.gathered_documents(merged, book.borrowers), "gathered_documents")
    people = merged.select("client_id").unionByName(merged.select(F.col("kept_client_id").alias("client_id"))).distinct()

    def kept(borrowers: DataFrame) -> DataFrame:
        gathered = documents.select("client_id", F.col("documents").alias("__documents"))
        rows = borrowers.join(merged.select("client_id"), "client_id", "left_anti").join(gathered, "client_id", "left")
        more = F.size("__documents") > F.greatest(F.size("documents"), F.lit(0))
        return (rows.withColumn("updated_at", F.when(more, F.lit(now).cast("timestamp")).otherwise(F.col("updated_at")))
                .withColumn("documents", F.when(more, F.col("__documents")).otherwise(F.col("documents"))))

    run.change_table("borrowers", people, kept)
    counts = merged
    for name, count in (("loans", "loans_moved"), ("ledger", "ledger_rows_moved")):
        moved = named_by(getattr(book, name), merged, owner).groupBy("user_id", "client_id").agg(F.count(F.lit(1)).alias(count))
        counts = counts.join(moved, ["user_id", "client_id"], "left").withColumn(count, F.coalesce(count, F.lit(0)))
        run.change_table(name, merged.select("user_id", "client_id"), lambda rows: upkeep.with_kept_owner(rows, merged, now))
    result = run.materialize(counts.select("client_id", "user_id", "kept_client_id", "loans_moved", "ledger_rows_moved"))
    run.commit()
    return result


def move_books_to_monthly(spark: SparkSession, book_dir: str, now: str = NOW) -> DataFrame:
    """Move single-book lenders to the per-month profile; what breaks its rules is listed and moves all the same."""
    book = read_book(spark, book_dir)
    run = Run(spark, "move_books_to_monthly", book_dir)
    lenders = run.materialize(upkeep.single_book_lenders(book.loans), "lenders")
    own = {"user_id": "user_id"}
    run.change_table("ledger", lenders, lambda rows: _moved(rows, lenders, lambda theirs: upkeep.monthly_ledger(
        theirs, book.loans, book.borrowers, now)))
    run.change_table("loans", lenders, lambda rows: _moved(rows, lenders, lambda theirs: upkeep.monthly_loans(theirs, now)))
    stamp = F.when(F.col("status").isNull(), F.lit(now).cast("timestamp")).otherwise(F.col("updated_at"))
    run.change_table("borrowers", lenders, lambda rows: _moved(rows, lenders, lambda theirs: theirs.withColumn("updated_at", stamp)
                                                               .fillna("active", "status")))
    borrowers, loans, ledger = (named_by(run.read_table(name), lenders, own) for name in ("borrowers", "loans", "ledger"))
    broken = quality.validate_book(borrowers, loans, ledger).where(F.col("record_table") != "ledger")
    run.write_side("broken_rules", broken)
    run.commit()
    return upkeep.moved_rows(ledger)


def _moved(rows: DataFrame, lenders: DataFrame, move) -> DataFrame:
    """``rows`` with those of the ``lenders`` moved and all others as they are."""
    others = rows.join(lenders, "user_id", "left_anti")
    return move(rows.join(lenders, "user_id", "left_semi")).select(*rows.columns).unionByName(others.select(*rows.columns))


_FIRST_HOLDERS = """
  SELECT client_id, 'document ' || regexp_replace(document, '[^0-9]', '', 'g') AS key FROM borrowers
  WHERE length(regexp_replace(document, '[^0-9]', '', 'g')) >= 11
  UNION ALL
  SELECT client_id, 'email ' || lower(regexp_replace(email, '^[\\s\\x{0085}\\p{Z}]+|[\\s\\x{0085}\\p{Z}]+$', '', 'g')) FROM borrowers
  WHERE contains(email, '@')"""

MERGE_DUPLICATE_BORROWERS_SQL = f"""
WITH RECURSIVE held AS ({_FIRST_HOLDERS}),
links AS (SELECT DISTINCT a.client_id AS a, b.client_id AS b FROM held a JOIN held b ON a.key = b.key),
reached AS (
  SELECT a AS client_id, b AS other FROM links
  UNION
  SELECT r.client_id, l.b FROM reached r JOIN links l ON l.a = r.other),
kept AS (SELECT client_id, min(other) AS kept_client_id FROM reached GROUP BY client_id)
SELECT b.client_id, b.user_id, k.kept_client_id,
       (SELECT count(*) FROM loans l WHERE l.user_id = b.user_id AND l.client_id = b.client_id) AS loans_moved,
       (SELECT count(*) FROM ledger x WHERE x.user_id = b.user_id AND x.client_id = b.client_id) AS ledger_rows_moved
FROM kept k JOIN borrowers b ON b.client_id = k.client_id WHERE k.kept_client_id < k.client_id
"""

MOVE_BOOKS_TO_MONTHLY_SQL = f"""
WITH f AS ({LINK_FLAT_POSTINGS_SQL}),
moved AS (
  SELECT x.txn_id, x.user_id, x.description, x.amount, x.txn_date,
         CASE f.kind WHEN 'disbursement' THEN 'income' WHEN 'repayment' THEN 'expense' ELSE x.type END AS type,
         CASE WHEN f.kind = 'disbursement' THEN 'Empréstimos' WHEN f.kind = 'repayment' THEN 'Pagamentos'
              WHEN x.category IS NULL OR x.category = '' THEN 'Outros' ELSE x.category END AS category,
         CASE WHEN f.kind IS NULL THEN x.client_id ELSE f.client_id END AS client_id,
         CASE WHEN f.kind IS NULL THEN x.loan_id ELSE f.loan_id END AS loan_id
  FROM ledger x LEFT JOIN f ON f.txn_id = x.txn_id
  WHERE x.user_id IN (SELECT user_id FROM loans WHERE final_amount IS NOT NULL))
SELECT txn_id, user_id, type, amount, category, txn_date, client_id, loan_id,
       CASE WHEN type IS NULL OR type NOT IN ('income', 'expense') THEN 'type.invalid'
            WHEN amount IS NULL OR amount <= 0 THEN 'amount.positive'
            WHEN description IS NULL OR description = '' THEN 'description.required'
            WHEN length(description) NOT BETWEEN 3 AND 200 THEN 'description.length'
            WHEN length(category) > 50 THEN 'category.length'
            WHEN txn_date IS NULL THEN 'txn_date.required' END AS broken_rule
FROM moved
"""
