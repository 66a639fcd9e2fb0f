"""Purchase orders, document requests and expense cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from builders import accounts, d, table, ts
from hearthbook.operators import expenses as X


def _po(po_id, lines, status="sent", supplier=1):
    return {"po_id": po_id, "supplier_id": supplier, "status": status, "created_by": 1,
            "created_at": ts(2025, 1, 1), "updated_at": ts(2025, 1, 1), "lines": lines}


def _line(po_item_id, item, qty, cost):
    return {"po_item_id": po_item_id, "inventory_item_id": item, "description": "x",
            "quantity": d(qty), "unit_cost": d(cost), "received_quantity": d(0)}


def _req(seq, kind, doc_id, **kw):
    r = {"seq": seq, "at": ts(2025, 3, 1, seq), "created_by": 1, "kind": kind, "doc_id": doc_id}
    r.update(kw)
    return r


def _suppliers(spark):
    return table(spark, "suppliers", [{"supplier_id": 1, "name": "Mill", "is_active": True,
                                       "created_at": ts(2025, 1, 1)}])


def _expense(i, amount, total, category="Rent", date=dt.date(2026, 6, 3), method=None, payee=None):
    return {"expense_id": i, "expense_number": f"EXP-{i:04d}", "category": category,
            "payee": payee, "payment_method": method, "expense_date": date, "amount": d(amount),
            "tax_amount": d(total - amount), "total_amount": d(total), "status": "paid",
            "created_by": 1, "created_at": ts(2026, 6, 1), "updated_at": ts(2026, 6, 1)}


def test_expense_patch_recomputes_only_with_amount_and_rate(spark):
    exp = table(spark, "expenses", [_expense(1, 100, 110)])
    changes = spark.createDataFrame(
        [(1, ts(2026, 6, 5), 1, d(200), None), (2, ts(2026, 6, 6), 1, d(200), d(5)),
         (3, ts(2026, 6, 7), 1, None, d(50))],
        "seq long, at timestamp, expense_id long, amount decimal(18,2), tax_rate decimal(7,4)")
    for col in ["category", "payee", "reference", "notes", "status"]:
        changes = changes.withColumn(col, F.lit(None).cast("string"))
    changes = changes.withColumn("expense_date", F.lit(None).cast("date"))
    one = X.patch_expenses(exp, changes.filter("seq = 1")).first()
    assert (one.amount, one.total_amount) == (d(200), d(110))
    two = X.patch_expenses(exp, changes.filter("seq <= 2")).first()
    assert (two.amount, two.tax_amount, two.total_amount) == (d(200), d(10), d(210))
    three = X.patch_expenses(exp, changes).first()
    assert three.total_amount == d(210)


def test_expense_month_reports_and_empty_month(spark):
    exp = table(spark, "expenses", [
        _expense(1, 10, 10, "Rent"), _expense(2, 5, 5, "rent"), _expense(3, 7, 7, "Rent"),
        _expense(4, 99, 99, "Rent", dt.date(2026, 5, 31)),
        _expense(5, 50, 50, "Supplies", dt.date(2026, 6, 30))])
    asof = dt.date(2026, 6, 15)
    t = X.expense_totals(exp, asof).first()
    assert (t.this_month, t.this_month_count, t.this_year) == (d(72), 4, d(171))
    top = X.top_expense_category(exp, asof).first()
    assert (top.top_category, top.top_amount) == ("Supplies", d(50))
    none = X.top_expense_category(exp, dt.date(2020, 1, 1)).collect()
    assert [tuple(r) for r in none] == [(None, d(0))]
    cats = X.expense_categories(exp).orderBy("position").collect()
    assert [(r.position, r.category) for r in cats][-1] == (11, "rent")
    lines = X.post_expenses(exp, accounts(spark)).filter("source_id = 2").collect()
    assert sorted((r.line_no, r.account_id, r.description) for r in lines) == \
        [(1, 13, "rent"), (2, 1, "Paid")]
