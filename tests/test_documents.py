"""Document requests are judged by the state just before them; invented requests, and the stored ones."""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from builders import accounts, d, table, ts
from hearthbook.operators.documents import  judge_requests
from hearthbook.plans import documents as D


def _doc(key, number, doc_id, status, total="100", **more):
    row = {key: doc_id, "status": status, "issue_date": dt.date(2025, 1, 1), "subtotal": d(total), "tax_amount": d(0),
           "total_amount": d(total), "amount_paid": d(0), "created_by": 1, "created_at": ts(2025, 1, 1),
           "updated_at": ts(2025, 1, 1), "items": [], number: f"N-{doc_id}"}
    return row | more


def _invoice(doc_id, status):
    return _doc("invoice_id", "invoice_number", doc_id, status, customer_id=1, discount_amount=d(0))


def _bill(doc_id, status, po_id=None):
    return _doc("bill_id", "bill_number", doc_id, status, supplier_id=1, po_id=po_id)


def _order(po_id, status, supplier_id=1):
    line = {"po_item_id": po_id * 10, "inventory_item_id": 1, "description": "flour", "quantity": d(3), "unit_cost": d("2.5"),
            "received_quantity": d(0)}
    return {"po_id": po_id, "supplier_id": supplier_id, "status": status, "created_by": 1, "created_at": ts(2025, 1, 1),
            "updated_at": ts(2025, 1, 1), "lines": [line]}


def _request(seq, kind, doc_id, **more):
    return {"seq": seq, "at": ts(2025, 3, 1) + dt.timedelta(minutes=seq), "created_by": 1, "kind": kind, "doc_id": doc_id} | more


def _reasons(spark, requests, invoices=(), bills=(), orders=()):
    suppliers = table(spark, "suppliers", [{"supplier_id": 1, "name": "Mill", "is_active": True, "created_at": ts(2025, 1, 1)}])
    found = judge_requests(table(spark, "doc_requests", requests), table(spark, "invoices", list(invoices)),
                           table(spark, "bills", list(bills)), table(spark, "purchase_orders", list(orders)), suppliers)
    return {r.seq: r.reason for r in found.collect()}


def test_a_delete_looks_at_the_status_of_that_moment(spark):
    requests = [_request(1, "invoice_update", 1, status="sent"), _request(2, "invoice_delete", 1),
                _request(3, "invoice_update", 1, status="draft"), _request(4, "invoice_delete", 1),
                _request(5, "invoice_update", 1, amount_paid=d(100)), _request(6, "invoice_delete", 1),
                _request(7, "invoice_update", 2, amount_paid=d(10)), _request(8, "invoice_delete", 2)]
    assert _reasons(spark, requests, invoices=[_invoice(1, "draft"), _invoice(2, "draft")]) == {
        1: None, 2: "not_draft", 3: None, 4: None, 5: "not_found", 6: "not_found", 7: None, 8: "not_draft"}


def test_an_order_can_be_billed_again_once_its_bill_is_deleted(spark):
    requests = [_request(1, "po_bill", 20), _request(2, "bill_delete", 10), _request(3, "po_bill", 20),
                _request(4, "po_bill", 20), _request(5, "po_delete", 21), _request(6, "po_bill", 21),
                _request(7, "po_bill", 22), _request(8, "po_receipt", 23), _request(9, "po_delete", 23)]
    orders = [_order(20, "received"), _order(21, "draft"), _order(22, "sent", supplier_id=9), _order(23, "draft")]
    assert _reasons(spark, requests, bills=[_bill(10, "draft", po_id=20)], orders=orders) == {
        1: "already_billed", 2: None, 3: None, 4: "already_billed", 5: None, 6: "not_found", 7: "not_found", 8: None,
        9: "not_draft"}


def test_outputs_hold_only_what_was_accepted(spark, tmp_path):
    """A data set made up for the test: a bill is deleted, its order billed again, and a receipt adds stock."""
    tables = {
        "accounts": accounts(spark), "invoices": table(spark, "invoices", [_invoice(1, "draft"), _invoice(2, "draft")]),
        "bills": table(spark, "bills", [_bill(10, "draft", po_id=20)]), "purchase_orders": table(spark, "purchase_orders", [_order(20, "sent")]),
        "suppliers": table(spark, "suppliers", [{"supplier_id": 1, "name": "Mill", "is_active": True, "created_at": ts(2025, 1, 1)}]),
        "stock_items": table(spark, "stock_items", [{"item_id": 1, "name": "flour", "unit": "kg", "quantity_on_hand": d(5),
                                                     "updated_at": ts(2025, 1, 1)}]),
        "doc_requests": table(spark, "doc_requests", [
            _request(1, "invoice_update", 1, amount_paid=d(40)), _request(2, "invoice_delete", 1), _request(3, "invoice_delete", 2),
            _request(4, "invoice_update", 2, amount_paid=d(9)), _request(5, "bill_delete", 10), _request(6, "po_bill", 20),
            _request(7, "po_receipt", 20)])}
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/in/{name}.parquet")
    paths = D.run_process_doc_requests(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    out = {name: spark.read.parquet(path) for name, path in paths.items()}
    assert [(r.invoice_id, r.status, r.amount_paid) for r in out["invoices"].collect()] == [(1, "partial", d(40))]
    assert [(r.bill_id, r.po_id, r.total_amount) for r in out["bills"].collect()] == [(11, 20, d("7.5"))]
    assert sorted((r.source_type, r.source_id, r.debit) for r in out["journal_lines_added"].where("debit > 0").collect()) == [
        ("bill", 11, d("7.5")), ("invoice_payment", 1, d(40))]
    assert out["stock_items"].first().quantity_on_hand == 8
    assert out["purchase_orders"].first().status == "received"
    assert {r.seq: r.reason for r in out["rejects"].collect()} == {2: "not_draft", 4: "not_found"}


def test_stored_requests(spark, small_dir, scratch):
    v = D.process_doc_requests(spark, small_dir)
    assert v.count() == spark.read.parquet(f"{small_dir}/doc_requests.parquet").select("seq").distinct().count()
    paths = D.run_process_doc_requests(spark, small_dir, os.path.join(scratch, "out"))
    deleted = v.filter((F.col("kind") == "invoice_delete") & F.col("accepted")).count()
    invoices = spark.read.parquet(paths["invoices"])
    assert invoices.count() == spark.read.parquet(f"{small_dir}/invoices.parquet").count() - deleted
    per_entry = spark.read.parquet(paths["journal_lines_added"]).groupBy("source_type", "source_id", "seq").agg(
        F.sum("debit").alias("dr"), F.sum("credit").alias("cr")).collect()
    assert all(r.dr == r.cr for r in per_entry)
