"""loanlens: loan-book and cash-ledger analytics on Apache Spark.

Tables of borrowers, loans and ledger movements, for one lender or many
(tenants, keyed by ``user_id``), are read as DataFrames with declared
schemas.  Operators are plain functions from DataFrames to DataFrames, so
they compose with ``DataFrame.transform`` and let Catalyst plan the work:

* ``loanlens.functions``  column expressions shared by every operator
  (money, pricing, parsing, pt-BR rendering);
* ``loanlens.sources``    declared schemas, table readers, JSON feeds;
* ``loanlens.operators``  pricing, metrics, reports, data quality,
  attachments and the batch life-cycle jobs;
* ``loanlens.plans``      runnable jobs of ``(spark, book_dir)`` that read
  a book, run an operator and publish snapshots;
* ``loanlens.streaming``  Structured Streaming versions of the balance,
  dashboard, monthly summary and feed ingestion.
"""

__version__ = "0.1.0"
