"""Posting rules: rounding, zero lines, account selectors, balance tolerance, seeding."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from builders import accounts, d
from hearthbook.functions.money import contains_pattern, round_doc, round_ledger
from hearthbook.operators import ledger as L

ENTRY = ("entry_key long, entry_date date, memo string, source_type string, source_id long, "
         "created_by long, lines array<struct<account_id:long, system_key:string, "
         "expense_category:string, debit:decimal(18,4), credit:decimal(18,4), "
         "description:string>>")


def _entry(key, lines):
    return (key, dt.date(2025, 5, 1), f"entry {key}", None, None, 1,
            [(a, k, c, d(dr), d(cr), "x") for a, k, c, dr, cr in lines])


def test_balance_tolerance_and_selectors(spark):
    rows = [
        _entry(1, [(None, "cash", None, "100.01", 0), (None, "sales_income", None, 0, "100.00")]),
        _entry(2, [(None, "cash", None, "100.02", 0), (None, "sales_income", None, 0, "100.00")]),
        _entry(3, [(None, None, "rent", "5", 0), (None, "cash", None, 0, "5")]),
        _entry(4, [(None, None, "Travel", "5", 0), (None, "cash", None, 0, "5")]),
        _entry(5, [(None, "no_such_key", None, "5", 0), (None, "cash", None, 0, "5")]),
        _entry(6, [(None, "no_such_key", None, 0, 0), (None, "cash", None, "5", 0),
                   (None, "bank", None, 0, "5")]),
        _entry(7, [(None, "cash", None, 0, 0)]),
        _entry(8, [(None, None, None, "5", 0), (None, "cash", None, 0, "5")]),
        _entry(9, [(99, None, None, "5", 0), (None, "cash", None, 0, "5")]),
    ]
    entries = spark.createDataFrame(rows, ENTRY)
    headers, lines, rejects = L.post_entries(entries, accounts(spark))
    rej = {r.entry_key: r.reason for r in rejects.collect()}
    assert rej == {2: "unbalanced", 5: "unknown_account", 8: "unknown_account"}
    posted = {r.entry_key for r in headers.collect()}
    assert posted == {1, 3, 4, 6, 9}
    acct = {(r.entry_key, r.line_no): r.account_id for r in lines.collect()}
    assert acct[(3, 1)] == 13          # the expense 'Rent', not the income one
    assert acct[(4, 1)] == 12          # unmatched category falls back to Other
    assert acct[(9, 1)] == 99          # explicit ids are not checked
    assert sorted(k for k in acct if k[0] == 6) == [(6, 1), (6, 2)]   # zero line dropped
    assert {r.source_type for r in headers.collect()} == {"manual"}


def test_rounding_rules(spark):
    df = spark.createDataFrame([(d("1.005"),), (d("-0.125"),), (d("2.5"),), (None,)],
                               "x decimal(10,4)")
    got = df.select(round_doc(F.col("x")).alias("doc"), round_ledger(F.col("x")).alias("gl")) \
        .collect()
    assert [(r.doc, r.gl) for r in got] == [
        (d("1.01"), d("1.01")), (d("-0.13"), d("-0.12")), (d("2.50"), d("2.50")),
        (None, d("0.00"))]


def test_search_pattern_keeps_wildcards():
    assert contains_pattern("ab") == "%ab%"
    assert contains_pattern("a%b_") == "%a%b_%"
    assert contains_pattern("a\\%") == "%a\\%%"
    assert contains_pattern("a\\b") == "%ab%"


def test_seed_accounts_adds_missing_once(spark):
    empty = spark.createDataFrame([], "account_id long, system_key string, account_type string, "
                                      "name string")
    first = L.seed_accounts(empty)
    assert first.count() == 20
    assert first.filter("system_key = 'expense_other'").first().name == "Other"
    again = L.seed_accounts(first)
    assert again.count() == 20
    partial = L.seed_accounts(accounts(spark))
    new = partial.filter("account_id > 14").collect()
    assert {r.name for r in new} == {"Utilities", "Payroll", "Marketing", "Maintenance",
                                     "Transport", "Insurance", "Equipment"}
    assert sorted(r.account_id for r in new) == list(range(15, 22))


def test_remove_and_unposted(spark):
    entries = spark.createDataFrame(
        [(1, "invoice", 10), (2, "invoice_payment", 10), (3, "bill", 10)],
        "entry_id long, source_type string, source_id long")
    lines = spark.createDataFrame([(1, 1), (1, 2), (2, 1), (3, 1)], "entry_id long, line_no int")
    sources = spark.createDataFrame([("invoice", 10), ("invoice_payment", 10)],
                                    "source_type string, source_id long")
    e, ln = L.remove_entries(entries, lines, sources)
    assert [r.entry_id for r in e.collect()] == [3]
    assert [r.entry_id for r in ln.collect()] == [3]
    docs = spark.createDataFrame([("bill", 10), ("bill", 11)], "source_type string, source_id long")
    assert [r.source_id for r in L.unposted_sources(docs, entries).collect()] == [11]
