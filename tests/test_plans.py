"""Physical plan checks: pushdown, pruning, no cartesian products, Python only in the fold."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from hearthbook.plans import billing, catalog, expenses, purchasing, sales


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_report_window_reaches_the_scan(spark, small_dir):
    text = plan_text(sales.daily_sales(spark, small_dir))
    scan = text[text.index("Scan parquet"):]
    assert "PushedFilters: [IsNotNull(at), GreaterThanOrEqual(at," in scan
    assert "LessThanOrEqual(at," in scan
    read_schema = scan[scan.index("ReadSchema"):].splitlines()[0]
    assert "notes" not in read_schema and "created_by" not in read_schema


def test_month_filter_reaches_the_scan(spark, small_dir):
    text = plan_text(expenses.expense_totals(spark, small_dir))
    assert "GreaterThanOrEqual(expense_date,2026-01-01)" in text


JOBS = [
    (sales, "post_sales"), (sales, "sale_journal"), (sales, "accrue_loyalty"),
    (sales, "top_items"), (sales, "list_sales"), (billing, "invoice_details"),
    (billing, "apply_bill_updates"), (billing, "invoice_payment_journal"),
    (expenses, "post_expenses"), (catalog, "resolve_barcodes"),
    (purchasing, "delete_drafts"), (purchasing, "bill_purchase_orders"),
    (purchasing, "adjust_stock"), (purchasing, "closing_stock"),
]


@pytest.mark.parametrize("mod,name", JOBS, ids=[n for _, n in JOBS])
def test_no_cartesian_and_python_only_in_the_fold(spark, small_dir, mod, name):
    text = plan_text(getattr(mod, name)(spark, small_dir))
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text
    has_python = "MapInPandas" in text or "ArrowEvalPython" in text or "BatchEvalPython" in text
    assert has_python == (name in ("adjust_stock", "closing_stock"))


def test_top_k_per_group_limits_before_the_shuffle(spark, small_dir):
    text = plan_text(billing.recent_invoices(spark, small_dir))
    assert "WindowGroupLimit" in text


@pytest.mark.parametrize("mod,name", [(sales, "post_sales"), (sales, "sale_journal"),
                                      (billing, "payment_increments"),
                                      (purchasing, "adjust_stock")],
                         ids=["post_sales", "sale_journal", "payment_increments",
                              "adjust_stock"])
def test_hot_keys_do_not_serialize(spark, small_dir, mod, name):
    text = plan_text(getattr(mod, name)(spark, small_dir))
    # Windows over request rows are keyed by a seq bucket, never by a bare
    # customer or document id, so one busy key cannot own a task.
    per_key = re.compile(r"windowspecdefinition\((doc_id|customer_id|item_id)#\d+L?, seq#")
    assert not per_key.search(text), per_key.search(text)
