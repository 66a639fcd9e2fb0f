"""Documents made from requests that are invented for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from builders import accounts, d, table, ts
from hearthbook.plans import creation

DAY = dt.date(2025, 6, 1)


def _line(quantity, price, item=1):
    return {"inventory_item_id": item, "description": "flour", "quantity": d(quantity), "unit_price": d(price)}


def _request(seq, kind, **more):
    return {"seq": seq, "at": ts(2025, 6, 2, 23, 30), "created_by": 4, "kind": kind, "doc_date": DAY} | more


def _stored(key, number, doc_id):
    return {key: doc_id, number: "x", "status": "draft", "issue_date": DAY, "customer_id": 1, "created_by": 1, "items": [
        {"item_id": 70, "description": "x", "quantity": d(1), "unit_price": d(1), "subtotal": d(1)}]}


REQUESTS = [
    _request(10, "invoice", customer_id=5, sale_id=0, discount_amount=d("0.05"), tax_rate=d("7.5"), notes="", terms="",
             items=[_line("1.5", "2.3333"), _line(2, "0.0001")]),
    _request(20, "bill", supplier_id=3, po_id=0, supplier_ref="", doc_date=None, tax_rate=d(10), items=[_line(3, "0.15")]),
    _request(25, "expense", category="rent", amount=d("10.10"), tax_rate=d("12.5"), payee="", payment_method="Card", supplier_id=0),
    _request(30, "invoice", customer_id=99, items=[_line(-1, 4)]),
    _request(40, "purchase_order", supplier_id=3, notes="soon", items=[_line(None, None, item=0), _line(2, 1), _line(2, 1)]),
    _request(50, "expense", category="Rent", amount=d(0), payment_method="", status="draft"),
    _request(55, "invoice", customer_id=0, items=[]), _request(56, "invoice", customer_id=1, items=None),
    _request(57, "invoice", customer_id=1, items=[_line(1, 1), _line(1, None)]), _request(58, "bill", items=[_line(1, 1)]),
    _request(59, "bill", supplier_id=1, items=[]), _request(60, "bill", supplier_id=1, items=[_line(None, 1)]),
    _request(61, "expense", category="", amount=None), _request(62, "expense", category="Rent"),
    _request(63, "purchase_order", supplier_id=0), _request(64, "purchase_order", supplier_id=1, items=[]), _request(65, "letter"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("creation"))
    tables = {"accounts": accounts(spark), "new_documents": table(spark, "new_documents", [*REQUESTS, *REQUESTS[:5]]),
              "invoices": table(spark, "invoices", [_stored("invoice_id", "invoice_number", 12)]),
              "bills": table(spark, "bills", []), "purchase_orders": table(spark, "purchase_orders", []),
              "expenses": table(spark, "expenses", [{"expense_id": 99_999, "category": "Rent"}])}
    for name, df in tables.items():
        df.write.parquet(f"{base}/{name}.parquet")
    return base


@pytest.fixture(scope="module")
def written(spark, folder):
    paths = creation.run_create_documents(spark, folder, f"{folder}/out")
    return {name: spark.read.parquet(path) for name, path in paths.items()}


def test_amounts_are_exact_until_they_are_rounded_once(written):
    # 1.5 x 2.3333 + 2 x 0.0001 = 3.50015; less 0.05 it is 3.45015, and 7.5 % of that 0.25876.
    first, second = written["new_invoices"].orderBy("seq").collect()
    assert (first.invoice_id, first.invoice_number, first.subtotal, first.tax_amount, first.total_amount) == (
        13, "INV-0013", d("3.50"), d("0.26"), d("3.71"))
    assert (first.sale_id, first.notes, first.terms, first.issue_date) == (None, None, "Payment due within 30 days.", DAY)
    assert [(x.item_id, x.subtotal) for x in first["items"]] == [(71, d("3.50")), (72, d(0))]
    assert (second.invoice_id, second.total_amount, second["items"][0].item_id) == (14, d(-4), 73)
    bill = written["new_bills"].first()
    # 0.45 and 10 % of it: 0.045 is rounded up, and so is 0.495.
    assert (bill.bill_id, bill.tax_amount, bill.total_amount, bill.po_id, bill.issue_date) == (1, d("0.05"), d("0.50"), None, dt.date(2025, 6, 2))
    expense, unpaid = written["new_expenses"].orderBy("seq").collect()
    assert (expense.expense_number, expense.tax_amount, expense.total_amount, expense.payment_method, expense.status) == (
        "EXP-100000", d("1.26"), d("11.36"), "Card", "paid")
    assert (unpaid.payment_method, unpaid.status) == ("cash", "draft")


def test_order_lines_are_kept_as_requested(written):
    lines = written["new_purchase_order_lines"].orderBy("line_no").collect()
    assert [(r.po_id, r.line_no, r.inventory_item_id, r.quantity, r.po_item_id) for r in lines] == [
        (1, 1, None, None, 1), (1, 2, 1, d(2), 2), (1, 3, 1, d(2), 3)]
    assert written["new_purchase_orders"].first().notes == "soon"


def test_every_rule_rejects(written):
    assert {r.seq: r.reason for r in written["rejects"].collect()} == {
        55: "no_customer", 56: "no_items", 57: "bad_line", 58: "no_supplier", 59: "no_items", 60: "bad_line", 61: "no_category",
        62: "no_amount", 63: "no_supplier", 64: "no_items", 65: "unknown_kind"}


def test_every_amount_is_posted_once(spark, folder, written):
    lines = written["journal_lines"].collect()
    posted = {(r.source_type, r.source_id) for r in lines}
    assert posted == {("invoice", 13), ("invoice", 14), ("bill", 1), ("expense", 100_000)}
    assert {(r.source_type, r.source_id) for r in written["journal_entries"].collect()} == posted
    assert written["journal_entries"].count() == 4 and {r.created_by for r in written["journal_entries"].collect()} == {4}
    for source in posted:
        own = [r for r in lines if (r.source_type, r.source_id) == source]
        assert abs(sum(r.debit - r.credit for r in own)) <= d("0.01") and all(r.account_id for r in own)


def test_a_second_run_makes_and_posts_nothing(spark, folder, written):
    last = written["progress"].first().last_seq
    paths = creation.run_create_documents(spark, folder, f"{folder}/again", after=last)
    assert {name: spark.read.parquet(path).count() for name, path in paths.items() if name != "progress"} == dict.fromkeys(
        set(paths) - {"progress"}, 0)
    assert spark.read.parquet(paths["progress"]).first().last_seq == last == 65
