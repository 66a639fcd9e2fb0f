"""Expense jobs over a data set folder: ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from hearthbook.operators import expenses as X
from hearthbook.sources.tables import Tables

# Reporting date of the monthly and yearly spend reports.
AS_OF = dt.date(2026, 6, 15)
# Default free-text search of the expense search.
SEARCH = "ltd"


def search_expenses(spark: SparkSession, data_dir: str, category=None, search=SEARCH,
                    start=None, end=None) -> DataFrame:
    """Expenses matching category, text and date range, with supplier name."""
    t = Tables(spark, data_dir)
    return X.search_expenses(t.expenses, t.suppliers, category, search, start, end)


def expense_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every expense with supplier contact and author."""
    t = Tables(spark, data_dir)
    return X.expense_details(t.expenses, t.suppliers)


def expense_totals(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Spend in the month and year of ``as_of``."""
    return X.expense_totals(Tables(spark, data_dir).expenses, as_of)


def expenses_by_category(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Spend and count per category in the month of ``as_of``."""
    return X.expenses_by_category(Tables(spark, data_dir).expenses, as_of)


def top_expense_category(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """The month's largest category."""
    return X.top_expense_category(Tables(spark, data_dir).expenses, as_of)


def expense_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default categories, then the others in use."""
    return X.expense_categories(Tables(spark, data_dir).expenses)


def resolve_expense_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger account of every category in use."""
    t = Tables(spark, data_dir)
    return X.resolve_expense_accounts(t.expenses, t.accounts)


def post_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journal lines of every expense."""
    t = Tables(spark, data_dir)
    return X.post_expenses(t.expenses, t.accounts)


# ---------------------------------------------------------------- DuckDB statements

SEARCH_EXPENSES_SQL = """
SELECT e.expense_id, e.expense_number, e.category, e.payee, e.supplier_id, e.payment_method,
       e.expense_date, e.amount, e.tax_amount, e.total_amount, e.reference, e.status,
       e.created_by, s.name AS supplier_name
FROM expenses e LEFT JOIN suppliers s ON s.supplier_id = e.supplier_id
WHERE COALESCE(e.payee ILIKE '%ltd%', false) OR COALESCE(e.expense_number ILIKE '%ltd%', false)
   OR COALESCE(e.reference ILIKE '%ltd%', false) OR COALESCE(e.notes ILIKE '%ltd%', false)
"""

EXPENSE_DETAILS_SQL = """
SELECT e.expense_id, e.expense_number, e.category, e.payee, e.expense_date, e.total_amount,
       e.status, e.created_by, s.name AS supplier_name, s.email AS supplier_email,
       s.phone AS supplier_phone
FROM expenses e LEFT JOIN suppliers s ON s.supplier_id = e.supplier_id
"""

EXPENSE_TOTALS_SQL = """
SELECT
  CAST(COALESCE(SUM(total_amount) FILTER (WHERE expense_date >= DATE '2026-06-01'
                                           AND expense_date < DATE '2026-07-01'), 0)
       AS DECIMAL(18,2)) AS this_month,
  COUNT(*) FILTER (WHERE expense_date >= DATE '2026-06-01' AND expense_date < DATE '2026-07-01')
    AS this_month_count,
  CAST(COALESCE(SUM(total_amount) FILTER (WHERE expense_date >= DATE '2026-01-01'
                                           AND expense_date < DATE '2027-01-01'), 0)
       AS DECIMAL(18,2)) AS this_year
FROM expenses
"""

EXPENSES_BY_CATEGORY_SQL = """
SELECT category, CAST(SUM(total_amount) AS DECIMAL(18,2)) AS spent, COUNT(*) AS count
FROM expenses WHERE expense_date >= DATE '2026-06-01' AND expense_date < DATE '2026-07-01'
GROUP BY category
"""

TOP_EXPENSE_CATEGORY_SQL = """
WITH g AS (
  SELECT category, SUM(total_amount) AS spent FROM expenses
  WHERE expense_date >= DATE '2026-06-01' AND expense_date < DATE '2026-07-01'
  GROUP BY category
), best AS (SELECT * FROM g ORDER BY spent DESC, category ASC LIMIT 1)
SELECT (SELECT category FROM best) AS top_category,
       CAST(COALESCE((SELECT spent FROM best), 0) AS DECIMAL(18,2)) AS top_amount
"""

EXPENSE_CATEGORIES_SQL = """
WITH defaults(position, category) AS (VALUES
  (1, 'Rent'), (2, 'Utilities'), (3, 'Supplies'), (4, 'Payroll'), (5, 'Marketing'),
  (6, 'Maintenance'), (7, 'Transport'), (8, 'Insurance'), (9, 'Equipment'), (10, 'Other')),
others AS (
  SELECT DISTINCT category FROM expenses
  WHERE category IS NOT NULL AND category NOT IN (SELECT category FROM defaults)
)
SELECT CAST(position AS INTEGER) AS position, category FROM defaults
UNION ALL
SELECT CAST(10 + ROW_NUMBER() OVER (ORDER BY category COLLATE "binary") AS INTEGER), category
FROM others
"""

_EXPENSE_ACCOUNT = """
  SELECT c.category,
         COALESCE(m.account_id, o.account_id) AS account_id,
         COALESCE(m.name, o.name) AS account_name,
         m.account_id IS NOT NULL AS matched
  FROM (SELECT DISTINCT category FROM expenses) c
  LEFT JOIN (SELECT lower(name) AS lname, arg_min(account_id, account_id) AS account_id,
                    arg_min(name, account_id) AS name
             FROM accounts WHERE account_type = 'expense' GROUP BY 1) m
    ON m.lname = lower(c.category)
  LEFT JOIN (SELECT MIN(account_id) AS account_id, arg_min(name, account_id) AS name
             FROM accounts WHERE system_key = 'expense_other') o ON true"""

RESOLVE_EXPENSE_ACCOUNTS_SQL = _EXPENSE_ACCOUNT

POST_EXPENSES_SQL = f"""
WITH cat AS ({_EXPENSE_ACCOUNT}),
keys AS (SELECT system_key, MIN(account_id) AS account_id FROM accounts
         WHERE system_key IS NOT NULL GROUP BY 1),
e AS (
  SELECT e.*, cat.account_id AS cat_account,
    CASE WHEN lower(e.payment_method) IN ('card', 'bank_transfer', 'bank', 'cheque') THEN 'bank'
         WHEN lower(e.payment_method) = 'credit_card' THEN 'credit_card' ELSE 'cash' END AS pk
  FROM expenses e LEFT JOIN cat ON cat.category = e.category
  WHERE e.total_amount <> 0
),
ex AS (SELECT e.*, keys.account_id AS pay_account, UNNEST([1, 2]) AS line_no
       FROM e LEFT JOIN keys ON keys.system_key = e.pk)
SELECT expense_id AS source_id, CAST(line_no AS INTEGER) AS line_no, expense_date AS entry_date,
       'Expense ' || expense_number || ' — ' || category AS memo, 'expense' AS source_type,
       CASE WHEN line_no = 1 THEN cat_account ELSE pay_account END AS account_id,
       CAST(CASE WHEN line_no = 1 THEN total_amount ELSE 0 END AS DECIMAL(18,2)) AS debit,
       CAST(CASE WHEN line_no = 2 THEN total_amount ELSE 0 END AS DECIMAL(18,2)) AS credit,
       CASE WHEN line_no = 2 THEN 'Paid'
            WHEN payee IS NULL OR payee = '' THEN category ELSE payee END AS description
FROM ex
"""
