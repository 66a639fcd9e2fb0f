"""Worked cases of statements, stock values, matched purchases, merged customers and baskets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from builders import d, sale_line, table, ts
from hearthbook.functions.scans import running_totals
from hearthbook.operators import billing as B
from hearthbook.operators import catalog as C
from hearthbook.operators import sales as S


def test_running_totals_carry_over_chunks(spark):
    rows = [(key, n // 3, n, n) for key in (1, 2) for n in range(10)]
    got = running_totals(spark.createDataFrame(rows, "key int, chunk int, n int, amount int"), "key", "chunk", [F.col("n")],
                         {"total": F.col("amount")})
    assert sorted((r.key, r.n, r.total) for r in got.collect()) == [(k, n, n * (n + 1) // 2) for k in (1, 2) for n in range(10)]


def test_statement_leaves_void_invoices_out_and_takes_payments_back(spark):
    invoice = {"customer_id": 7, "status": "sent", "issue_date": dt.date(2025, 1, 2), "updated_at": ts(2025, 1, 2, 23)}
    invoices = table(spark, "invoices", [invoice | {"invoice_id": 1, "total_amount": d(100), "amount_paid": d(10)},
                                         invoice | {"invoice_id": 2, "total_amount": d(50), "amount_paid": d(0)},
                                         invoice | {"invoice_id": 3, "total_amount": d(5), "amount_paid": d(5)}])
    updates = [(5, 1, None, d(40), 3), (6, 1, None, d(25), 4), (7, 3, "void", None, 4)]
    requests = table(spark, "doc_requests", [
        {"seq": seq, "kind": "invoice_update", "doc_id": doc, "status": status, "amount_paid": paid, "at": ts(2025, 1, day)}
        for seq, doc, status, paid, day in updates] * 2)
    accepted, _ = B.split_updates(requests, invoices, B.INVOICE)
    rows = sorted(B.customer_statements(invoices, accepted).collect(), key=lambda r: r.line_no)
    assert [(r.line_no, r.entry_date.day, r.entry_type, r.invoice_id, r.amount, r.balance) for r in rows] == [
        (1, 2, "invoice", 1, d(100), d(100)), (2, 2, "invoice", 2, d(50), d(150)), (3, 2, "payment", 1, d(-10), d(140)),
        (4, 3, "payment", 1, d(-30), d(110)), (5, 4, "payment", 1, d(15), d(125))]


def order(number, *lines):
    names = ("po_item_id", "inventory_item_id", "description", "quantity", "unit_cost", "received_quantity")
    return {"po_id": number, "supplier_id": 1, "lines": [dict(zip(names, (i, item, "x", d(q), d(cost), d(0))))
                                                         for i, (item, q, cost) in enumerate(lines)]}


def test_customers_are_merged_along_a_chain(spark):
    """Made-up contacts: each customer shares one with the next, the last two share none."""
    contacts = [(f"P{i // 2}@x.example ", f"+00 {(i + 1) // 2 + 10}-7") for i in range(9)] + [(None, "000"), ("  ", None)]
    people = table(spark, "customers", [{
        "customer_id": i, "email": email.lower() if email and i % 2 else email, "phone": phone, "created_at": ts(2025, 1, 20 - min(i, 5)),
        "loyalty_points": 1, "total_spent": d(2), "visit_count": 3} for i, (email, phone) in enumerate(contacts)])
    invoices = table(spark, "invoices", [{"invoice_id": i, "customer_id": i % 4} for i in range(8)])
    got = {r.customer_id: tuple(r)[1:] for r in C.merge_customers(people, invoices).collect()}
    assert got == {i: (5, 9, 9, d(18), 27, 8) for i in range(9)} | {i: (i, 1, 1, d(2), 3, 0) for i in (9, 10)}


def test_products_count_once_per_sale(spark):
    baskets = [[1, 2, 2, None], [1, 2, 3], [3, 3], [None]]
    sales = table(spark, "sale_requests", [{"seq": i, "items": [sale_line(p, 1, 1) for p in b]} for i, b in enumerate(baskets)])
    got = sorted(tuple(r) for r in S.bought_together(sales, 1).collect())
    assert [(r[0], r[1], r[2], r[3], r[4], r[5]) for r in got] == [(1, 1, 2, 2, 1.0, 2.0), (2, 1, 1, 2, 1.0, 2.0), (3, 1, 1, 1, 0.5, 1.0)]
