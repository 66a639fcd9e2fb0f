"""Retail back-office bookkeeping as Spark DataFrame jobs.

The package prices till requests, posts documents to a double-entry ledger,
applies payments, purchasing and stock movements, and reports on sales,
receivables, payables and spending.  Every operator takes whole tables (or a
stream of requests) and returns DataFrames; nothing is computed row by row on
the Spark driver.

Layout:

* ``sources``   typed readers, JSON request ingestion, snapshots.
* ``functions`` column expressions shared by operators (money rounding,
  payment accounts, open/overdue tests, text search patterns).
* ``operators`` the domain operators (sales, ledger, billing, expenses,
  catalog, purchasing, inventory, changes, access, staff).
* ``plans``     ready-to-run jobs ``job(spark, data_dir)`` that read a data
  set folder and return a result DataFrame, and whole jobs that write all
  their outputs (including the document-request job).
* ``streaming`` Structured Streaming forms of the sale, stock and payment jobs.
"""

from hearthbook.session import get_session

__all__ = ["get_session"]
