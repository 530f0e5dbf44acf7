"""Published snapshots: exact round trip, manifest last, appends not copied."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from loanlens.plans import book, changes
from loanlens.plans.snapshots import read_snapshot_table, table_paths
from loanlens.sources.tables import conform, read_table
from oracle import norm


def _rows(df):
    return sorted(tuple(norm(v) for v in r) for r in df.collect())


def _newest_run(spark, job):
    from loanlens.session import output_root
    root = output_root(spark).replace("file:", "")
    runs = [os.path.join(root, job, d) for d in os.listdir(os.path.join(root, job))]
    return max(runs, key=os.path.getmtime)


def test_snapshot_reads_back_exactly(spark, small_dir):
    counts = {r.table: r.rows for r in book.snapshot_book(spark, small_dir).collect()}
    run = _newest_run(spark, "snapshot_book")
    assert os.path.exists(os.path.join(run, "_manifest"))
    for name in ("borrowers", "loans", "ledger", "tenants"):
        original = read_table(spark, small_dir, name)
        assert counts[name] == original.count()
        assert _rows(read_snapshot_table(spark, run, name)) == _rows(original)


def test_append_lists_old_files_instead_of_copying(spark, small_dir):
    changes.seed_opening_balance(spark, small_dir)
    run = _newest_run(spark, "seed_opening_balance")
    paths = table_paths(spark, run)
    assert paths["ledger"][0].endswith("ledger.parquet") and len(paths["ledger"]) == 2
    ledger = read_snapshot_table(spark, run, "ledger")
    added = ledger.count() - read_table(spark, small_dir, "ledger").count()
    assert added == changes.seed_opening_balance(spark, small_dir).count()


def test_rerun_of_ingest_posts_the_same_ids(spark, small_dir):
    first = changes.ingest_ledger_feed(spark, small_dir)
    run1 = _newest_run(spark, "ingest_ledger_feed")
    changes.ingest_ledger_feed(spark, small_dir)
    run2 = _newest_run(spark, "ingest_ledger_feed")
    ids1 = read_snapshot_table(spark, run1, "ledger").select("txn_id")
    ids2 = read_snapshot_table(spark, run2, "ledger").select("txn_id")
    assert _rows(ids1) == _rows(ids2)
    assert ids1.count() == ids1.distinct().count()
    assert ids1.count() == read_table(spark, small_dir, "ledger").count() + first.where("accepted").count()


def test_older_loan_files_gain_late_columns_as_null(spark):
    old = spark.createDataFrame([(1, "t1", 5, "100.00", "2.00", "2025-01-01", "active")],
                                "loan_id long, user_id string, client_id long, amount string, "
                                "interest_rate string, start_date string, status string")
    row = conform(old, "loans").collect()[0]
    assert row.due_date is None and row.payment_amount is None and str(row.amount) == "100.00"


def test_written_json_keeps_nulls(spark, small_dir):
    book.export_loans_json(spark, small_dir)
    run = _newest_run(spark, "export_loans_json")
    folder = os.path.join(run, "loans_json.parquet")
    text = spark.read.text(folder).limit(50).collect()
    assert all('"client":' in r.value and '"due_date":' in r.value for r in text)
    assert any('null' in r.value for r in text)


def test_tenant_extract_holds_only_that_tenant(spark, small_dir):
    out = {r.table: r.rows for r in book.tenant_book_extract(spark, small_dir).collect()}
    run = _newest_run(spark, "tenant_book_extract")
    ledger = read_snapshot_table(spark, run, "ledger")
    assert ledger.select("user_id").distinct().count() == 1
    assert ledger.count() == out["ledger"]
    busiest = (read_table(spark, small_dir, "ledger").groupBy("user_id").count()
               .orderBy(F.desc("count"), "user_id").first().user_id)
    assert ledger.first().user_id == busiest


def test_old_loans_file_reads_with_late_columns_null(spark, tmp_path):
    # A made-up loans file written before due_date, payment_date and
    # payment_amount existed.
    old = spark.createDataFrame([(1, "t1", 5, "2025-01-01")],
                                "loan_id long, user_id string, client_id long, start_date string")
    old = old.withColumn("start_date", F.col("start_date").cast("date"))
    old.write.parquet(str(tmp_path / "loans.parquet"))
    row = read_table(spark, str(tmp_path), "loans").collect()[0]
    assert row.loan_id == 1 and row.due_date is None and row.payment_date is None
    assert row.payment_amount is None and row.start_date.isoformat() == "2025-01-01"


def test_jobs_chain_on_published_snapshots(spark, small_dir):
    from loanlens.plans import analytics

    before = {r.user_id: r.cash_balance for r in analytics.cash_balance(spark, small_dir).collect()}
    accepted = changes.originate_loans_monthly(spark, small_dir).where("accepted")
    run = _newest_run(spark, "originate_loans_monthly")
    # The snapshot holds the appended loans and postings plus the untouched
    # borrowers; the batch tables still come from the source folder.
    after = {r.user_id: r.cash_balance for r in analytics.cash_balance(spark, run).collect()}
    lent = {r.user_id: r.total for r in
            accepted.join(read_table(spark, small_dir, "loan_requests"), ["seq", "user_id"])
            .groupBy("user_id").agg(F.sum(F.regexp_extract("amount", r"^\s*(-?[0-9.]+)", 1)
                                          .cast("decimal(15,2)")).alias("total")).collect()}
    for user_id, total in lent.items():
        assert after[user_id] - before.get(user_id, 0) == total
    assert read_table(spark, run, "borrowers").count() == read_table(spark, small_dir, "borrowers").count()


def test_tenant_filter_and_whole_book_write(spark, small_dir):
    from loanlens.plans.snapshots import write_book
    from loanlens.sources.tables import for_tenant, read_book

    book_ = read_book(spark, small_dir, with_tenants=True)
    tenant = book_.ledger.first().user_id
    one = for_tenant(book_, tenant)
    run = write_book(spark, one, "tenant_copy", small_dir)
    for name in ("borrowers", "loans", "ledger", "tenants"):
        users = {r.user_id for r in read_table(spark, run.run_dir, name).select("user_id").distinct().collect()}
        assert users <= {tenant}
    assert read_table(spark, run.run_dir, "ledger").count() == book_.ledger.where(F.col("user_id") == tenant).count()


def test_lookups_give_one_row_per_known_key(spark, small_dir):
    from loanlens.operators import reports

    borrowers = read_table(spark, small_dir, "borrowers")
    some = borrowers.select("user_id", "client_id").limit(5)
    keys = some.unionByName(some).unionByName(
        spark.createDataFrame([("nobody", 1)], "user_id string, client_id long"))
    found = reports.lookup_borrowers(borrowers, keys)
    assert found.count() == 5


def test_write_job_runs_on_a_published_snapshot(spark, small_dir):
    changes.originate_loans_monthly(spark, small_dir)
    run = _newest_run(spark, "originate_loans_monthly")
    settled = changes.settle_loans_monthly(spark, run, batch_dir=small_dir)
    assert settled.count() == read_table(spark, small_dir, "settlements").dropDuplicates(["seq"]).count()
    after = _newest_run(spark, "settle_loans_monthly")
    paid = read_table(spark, after, "loans").where("status = 'paid'").count()
    assert paid >= settled.where("accepted").count()


def test_ingest_over_its_own_output_adds_nothing(spark, small_dir):
    changes.ingest_ledger_feed(spark, small_dir)
    first = _newest_run(spark, "ingest_ledger_feed")
    changes.ingest_ledger_feed(spark, first, batch_dir=small_dir)
    second = _newest_run(spark, "ingest_ledger_feed")
    assert read_table(spark, second, "ledger").count() == read_table(spark, first, "ledger").count()


def test_payments_rerun_over_own_output_post_nothing_twice(spark, small_dir):
    changes.apply_loan_payments(spark, small_dir)
    first = _newest_run(spark, "apply_loan_payments")
    changes.apply_loan_payments(spark, first, batch_dir=small_dir)
    second = _newest_run(spark, "apply_loan_payments")
    ledger = read_table(spark, second, "ledger")
    assert ledger.count() == ledger.select("txn_id").distinct().count()
    assert ledger.count() == read_table(spark, first, "ledger").count()


def test_deletes_change_the_published_tables(spark, small_dir):
    ledger = read_table(spark, small_dir, "ledger")
    out = changes.delete_borrowers_guarded(spark, small_dir)
    run = _newest_run(spark, "delete_borrowers_guarded")
    new_ledger = read_table(spark, run, "ledger")
    assert new_ledger.count() == ledger.count()
    unlinked = sum(r.ledger_rows_unlinked for r in out.where("accepted").collect())
    assert new_ledger.where("client_id IS NULL").count() == ledger.where("client_id IS NULL").count() + unlinked

    out = changes.delete_loans_monthly(spark, small_dir)
    run = _newest_run(spark, "delete_loans_monthly")
    removed = sum(r.ledger_rows_deleted for r in out.where("accepted").collect())
    assert read_table(spark, run, "ledger").count() == ledger.count() - removed
    assert read_table(spark, run, "loans").count() == (
        read_table(spark, small_dir, "loans").count() - out.where("accepted").count())

    purged = changes.purge_tenants(spark, small_dir)
    run = _newest_run(spark, "purge_tenants")
    users = [r.user_id for r in purged.collect()]
    for name in ("borrowers", "loans", "ledger"):
        assert read_table(spark, run, name).where(F.col("user_id").isin(users)).count() == 0
