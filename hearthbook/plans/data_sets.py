"""Data set jobs: typed loading, snapshot export and the ledger chart."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from hearthbook.operators import ledger as L
from hearthbook.session import scratch_path
from hearthbook.sources import snapshot as SN
from hearthbook.sources.tables import Tables, load_tables as _load_tables

# Default snapshot marker, export time and author.
SNAPSHOT_MARKER = "backoffice-v1"
SNAPSHOT_AS_OF = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
SNAPSHOT_BY = 1


def load_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of every table, read with its declared schema."""
    return _load_tables(spark, data_dir)


def export_snapshot(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    marker: str = SNAPSHOT_MARKER, as_of: dt.datetime = SNAPSHOT_AS_OF,
                    by: int = SNAPSHOT_BY) -> DataFrame:
    """Dump every table to ``out_dir`` (a new folder under the checkpoint folder when
    absent) and return the snapshot metadata."""
    out_dir = out_dir or scratch_path(spark, "snapshot")
    return SN.export_snapshot(spark, data_dir, out_dir, marker, as_of, by)


def seed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chart of accounts with any missing required account added."""
    return L.seed_accounts(Tables(spark, data_dir).accounts)


# ---------------------------------------------------------------- DuckDB statements

LOAD_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, COUNT(*) AS row_count FROM {n}"
    for n in ["accounts", "products", "stock_items", "customers", "suppliers", "sale_requests",
              "invoices", "bills", "purchase_orders", "doc_requests", "stock_moves", "expenses"])

EXPORT_SNAPSHOT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, COUNT(*) AS row_count, CAST(MAX({k}) AS BIGINT) AS last_id, "
    f"'backoffice-v1' AS marker, TIMESTAMPTZ '2026-07-01 00:00:00+00' AS exported_at, "
    f"CAST(1 AS BIGINT) AS exported_by FROM {n}"
    for n, k in [("accounts", "account_id"), ("products", "product_id"),
                 ("stock_items", "item_id"), ("customers", "customer_id"),
                 ("suppliers", "supplier_id"), ("sale_requests", "seq"),
                 ("invoices", "invoice_id"), ("bills", "bill_id"),
                 ("purchase_orders", "po_id"), ("doc_requests", "seq"),
                 ("stock_moves", "seq"), ("expenses", "expense_id")])

SEED_ACCOUNTS_SQL = """
WITH req(pos, system_key, account_type, name) AS (VALUES
  (0, 'cash', 'asset', 'Cash'), (1, 'bank', 'asset', 'Bank'),
  (2, 'ar', 'asset', 'Accounts Receivable'), (3, 'inventory', 'asset', 'Inventory'),
  (4, 'ap', 'liability', 'Accounts Payable'), (5, 'credit_card', 'liability', 'Credit Card'),
  (6, 'sales_tax', 'liability', 'Sales Tax Payable'),
  (7, 'sales_income', 'income', 'Sales Income'), (8, 'discounts', 'income', 'Discounts'),
  (9, 'cogs', 'expense', 'Cost of Goods Sold'), (10, 'expense_supplies', 'expense', 'Supplies'),
  (11, 'expense_other', 'expense', 'Other'),
  (12, NULL, 'expense', 'Rent'), (13, NULL, 'expense', 'Utilities'),
  (14, NULL, 'expense', 'Payroll'), (15, NULL, 'expense', 'Marketing'),
  (16, NULL, 'expense', 'Maintenance'), (17, NULL, 'expense', 'Transport'),
  (18, NULL, 'expense', 'Insurance'), (19, NULL, 'expense', 'Equipment')),
missing AS (
  SELECT * FROM req r
  WHERE (r.system_key IS NOT NULL
         AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.system_key = r.system_key))
     OR (r.system_key IS NULL
         AND NOT EXISTS (SELECT 1 FROM accounts a
                         WHERE a.account_type = 'expense' AND a.name = r.name))
)
SELECT account_id, system_key, account_type, name FROM accounts
UNION ALL
SELECT CAST((SELECT COALESCE(MAX(account_id), 0) FROM accounts)
            + ROW_NUMBER() OVER (ORDER BY pos) AS BIGINT), system_key, account_type, name
FROM missing
"""
