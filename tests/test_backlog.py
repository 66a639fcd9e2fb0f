"""Catch-up posting: nothing twice, lost runs completed, only touched parts of the journal read."""

from __future__ import annotations

import datetime as dt
import os

from builders import accounts, d, table
from hearthbook.plans import backlog as J

DAY = dt.date(2025, 3, 4)


def documents(spark, last):
    """Made-up documents with ids up to ``last``: invoice 2 is unbalanced, invoice 3 empty."""
    totals = {1: ("10", "10"), 2: ("10", "8"), 3: ("0", "0"), 4: ("6", "6"), 5_000_000: ("7", "7")}
    invoices = [{"invoice_id": i, "invoice_number": f"I{i}", "issue_date": DAY, "total_amount": d(total), "subtotal": d(sub),
                 "tax_amount": d(0), "discount_amount": d(0)} for i, (total, sub) in totals.items() if i <= last]
    bills = [{"bill_id": 1, "bill_number": "B1", "issue_date": DAY, "total_amount": d("3.50")}]
    spent = [{"expense_id": 1, "expense_number": "E1", "expense_date": DAY, "category": "Rent", "total_amount": d(9)}]
    return (table(spark, "invoices", invoices), table(spark, "bills", bills), table(spark, "expenses", spent), accounts(spark))


def outcomes(rows):
    return {(r.source_type, r.source_id): (r.outcome, r.entry_date, r.amount) for r in rows.collect()}


def test_each_document_is_posted_once(spark, scratch):
    journal = os.path.join(scratch, "journal")
    first = outcomes(J.post_missing(*documents(spark, 3), journal, os.path.join(scratch, "1")))
    assert first == {("invoice", 1): ("added", DAY, d("10.00")), ("invoice", 2): ("unbalanced", None, None),
                     ("invoice", 3): ("nothing", None, None), ("bill", 1): ("added", DAY, d("3.50")),
                     ("expense", 1): ("added", DAY, d("9.00"))}
    second = outcomes(J.post_missing(*documents(spark, 4), journal, os.path.join(scratch, "2")))
    assert second.pop(("invoice", 4)) == ("added", DAY, d("6.00"))
    assert second == {k: ("posted" if v[0] == "added" else v[0], *v[1:]) for k, v in first.items()}
    third = outcomes(J.post_missing(*documents(spark, 4), journal, os.path.join(scratch, "3")))
    assert "added" not in {v[0] for v in third.values()}
    lines = spark.read.parquet(f"{journal}/journal_lines")
    assert sorted((r.source_type, r.source_id, r.line_no) for r in lines.collect()) == [
        (kind, number, line) for kind, number in (("bill", 1), ("expense", 1), ("invoice", 1), ("invoice", 4)) for line in (1, 2)]
    assert spark.read.parquet(f"{journal}/journal_entries").count() == 4
    assert [tuple(r) for r in spark.read.parquet(os.path.join(scratch, "3", "rejects")).collect()] == [("invoice", 2, "unbalanced")]


def test_a_run_lost_between_lines_and_entries_is_completed(spark, scratch):
    whole, lost = os.path.join(scratch, "whole"), os.path.join(scratch, "lost")
    J.post_missing(*documents(spark, 4), whole, os.path.join(scratch, "1"))
    spark.read.parquet(f"{whole}/journal_lines").write.partitionBy(*J.PARTITIONS).parquet(f"{lost}/journal_lines")
    J.post_missing(*documents(spark, 4), lost, os.path.join(scratch, "2"))
    for name in ("journal_lines", "journal_entries"):
        a, b = (sorted(map(str, spark.read.parquet(f"{base}/{name}").collect())) for base in (whole, lost))
        assert a == b


def test_only_touched_blocks_are_read(spark, scratch):
    journal = os.path.join(scratch, "journal")
    invoices, bills, spent, chart = documents(spark, 5_000_000)
    J.post_missing(invoices, bills, spent, chart, journal, os.path.join(scratch, "1"))
    new = J.expected_entries(invoices.where("invoice_id >= 5000000"), bills.limit(0), spent.limit(0))
    part = J.read_journal(spark, f"{journal}/journal_entries", J.ENTRIES, new)
    assert [r.source_id for r in part.collect()] == [5_000_000]
    scan = part._jdf.queryExecution().executedPlan().toString().split("PartitionFilters: ")[1]
    assert "block" in scan.split("PushedFilters")[0]
