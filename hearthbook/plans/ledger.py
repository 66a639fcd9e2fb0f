"""Ledger reports: ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from hearthbook.functions.written import written
from hearthbook.operators.ledger import monthly_totals, trial_balance as balance
from hearthbook.plans import billing, expenses, sales
from hearthbook.sources.tables import Tables

#: Every job whose journal lines make up the ledger.
JOURNALS = [sales.sale_journal, billing.post_invoices, billing.post_bills, expenses.post_expenses,
            billing.invoice_payment_journal, billing.bill_payment_journal]


def trial_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opening balance, debits, credits and closing balance of every account in every month."""
    totals = reduce(DataFrame.unionByName, [monthly_totals(journal(spark, data_dir)) for journal in JOURNALS])
    return balance(written(totals, "monthly-totals"), Tables(spark, data_dir).accounts)


_LINES = " UNION ALL ".join(f"SELECT account_id, entry_date, debit, credit FROM ({sql})" for sql in (
    sales.SALE_JOURNAL_SQL, billing.POST_INVOICES_SQL, billing.POST_BILLS_SQL, expenses.POST_EXPENSES_SQL,
    billing.INVOICE_PAYMENT_JOURNAL_SQL, billing.BILL_PAYMENT_JOURNAL_SQL))

TRIAL_BALANCE_SQL = f"""
WITH ledger AS MATERIALIZED (SELECT *, CAST(date_trunc('month', entry_date) AS DATE) AS month FROM ({_LINES})),
sums AS (SELECT account_id, month, sum(debit) AS debit, sum(credit) AS credit FROM ledger GROUP BY ALL),
every AS (
  SELECT a.account_id, m.month, a.account_type, a.name, coalesce(debit, 0) AS debit, coalesce(credit, 0) AS credit
  FROM accounts a CROSS JOIN (SELECT DISTINCT month FROM ledger) m LEFT JOIN sums s ON s.account_id = a.account_id AND s.month = m.month
), run AS (SELECT *, sum(debit - credit) OVER (PARTITION BY account_id ORDER BY month) AS closing FROM every)
SELECT account_id, month, account_type, name, CAST(closing - debit + credit AS DECIMAL(28,2)) AS opening,
       CAST(debit AS DECIMAL(28,2)) AS debit, CAST(credit AS DECIMAL(28,2)) AS credit, CAST(closing AS DECIMAL(28,2)) AS closing
FROM run
"""
