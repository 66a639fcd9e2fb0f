"""Streams equal their batch jobs across micro-batches, a restart and repeated deliveries."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from builders import accounts, d, sale_line, table, ts
from hearthbook.operators import billing as B
from hearthbook.operators import sales as S
from hearthbook.streaming import jobs as J


def _feed(df, folder, bounds):
    for a, b in bounds:
        df.filter((F.col("seq") >= a) & (F.col("seq") < b)).coalesce(1) \
            .write.mode("append").parquet(folder)


def _sales(spark):
    rows = []
    for s in range(1, 41):
        items = [] if s % 9 == 0 else [sale_line(s % 3 + 1, s % 4 + 1, "2.50")]
        rows.append({"seq": s, "at": ts(2025, 1, 1) + dt.timedelta(hours=s), "created_by": 1,
                     "customer_id": s % 4 or None, "payment_method": ["cash", "Card", None][s % 3],
                     "discount_amount": d("0.50"), "tax_rate": d("8.25"), "items": items})
    return table(spark, "sale_requests", rows)


def _products(spark):
    return table(spark, "products", [
        {"product_id": p, "name": "p", "price": d(1), "cost": d("0.75"), "is_active": True,
         "unit": "pcs", "created_at": ts(2025, 1, 1), "updated_at": ts(2025, 1, 1)}
        for p in (1, 2)])


def _customers(spark):
    return table(spark, "customers", [
        {"customer_id": c, "full_name": "c", "loyalty_points": 0, "total_spent": d(0),
         "visit_count": 0, "is_active": True, "created_at": ts(2025, 1, 1),
         "updated_at": ts(2025, 1, 1)} for c in (1, 2, 3)])


def test_sale_stream_equals_batch(spark, scratch):
    reqs = _sales(spark)
    src, sink, ckpt = (os.path.join(scratch, x) for x in ("in", "sink", "ckpt"))

    def start():
        return J.start_sale_stream(spark, src, _products(spark), accounts(spark), sink, ckpt,
                                   max_files_per_trigger=1)

    _feed(reqs, src, [(1, 11), (11, 21)])
    start().awaitTermination()
    _feed(reqs, src, [(21, 31), (31, 41), (1, 11)])
    start().awaitTermination()
    out = J.sale_sink_tables(spark, sink, _customers(spark))
    batch_sales = S.sales_table(S.numbered_sales(reqs))
    assert sorted(map(tuple, out["sales"].collect())) == sorted(map(tuple, batch_sales.collect()))
    exact = S.with_exact_amounts(S.accepted_requests(reqs))
    want = sorted(map(tuple, S.accrue_loyalty(_customers(spark), exact).collect()))
    assert sorted(map(tuple, out["customers"].collect())) == want
    items = out["sale_items"].collect()
    assert sorted(r.sale_item_id for r in items) == list(range(1, len(items) + 1))
    numbered = S.numbered_sales(reqs)
    journal = S.sale_journal(numbered, _products(spark), accounts(spark))
    assert out["journal_lines"].count() == journal.count()


def test_payment_stream_equals_batch(spark, scratch):
    inv = table(spark, "invoices", [
        {"invoice_id": i, "invoice_number": f"I{i}", "customer_id": 1, "status": "sent",
         "issue_date": dt.date(2025, 1, 1), "subtotal": d(100), "tax_amount": d(0),
         "discount_amount": d(0), "total_amount": d(100), "amount_paid": d(0), "created_by": 1,
         "created_at": ts(2025, 1, 1), "updated_at": ts(2025, 1, 1), "items": []}
        for i in (1, 2)])
    bills = table(spark, "bills", [
        {"bill_id": 3, "bill_number": "B3", "supplier_id": 1, "status": "draft",
         "issue_date": dt.date(2025, 1, 1), "subtotal": d(50), "tax_amount": d(0),
         "total_amount": d(50), "amount_paid": d(10), "created_by": 1,
         "created_at": ts(2025, 1, 1), "updated_at": ts(2025, 1, 1), "items": []}])
    paid = [40, 100, 60, 100, None, 20, 50, 30]
    reqs = table(spark, "doc_requests", [
        {"seq": s, "at": ts(2025, 2, 1) + dt.timedelta(hours=s), "created_by": 1,
         "kind": "bill_update" if s % 3 == 0 else "invoice_update",
         "doc_id": 3 if s % 3 == 0 else 1 + s % 2, "amount_paid": d(paid[s % 8]),
         "status": "void" if s == 7 else None} for s in range(1, 30)])
    src, sink, ckpt = (os.path.join(scratch, x) for x in ("in", "sink", "ckpt"))
    _feed(reqs, src, [(1, 12)])
    J.start_payment_stream(spark, src, inv, bills, accounts(spark), sink, ckpt, 1) \
        .awaitTermination()
    _feed(reqs, src, [(12, 20), (20, 30), (1, 12)])
    J.start_payment_stream(spark, src, inv, bills, accounts(spark), sink, ckpt, 1) \
        .awaitTermination()
    got = {(r.doc_kind, r.doc_id): (r.status, r.amount_paid)
           for r in J.payment_final_state(spark, sink, inv, bills).collect()}
    want = {}
    journal = 0
    for kind, docs in ((B.INVOICE, inv), (B.BILL, bills)):
        acc, _ = B.split_updates(reqs, docs, kind)
        for r in B.apply_updates(docs, acc, kind).collect():
            want[(kind.name, r[kind.key])] = (r.status, r.amount_paid)
        journal += B.payment_journal(B.payment_increments(acc), docs, kind,
                                     accounts(spark)).count()
    assert got == want
    assert J.read_sink(spark, sink, "journal_lines").count() == journal


def test_replayed_micro_batch_counts_once(spark, scratch):
    reqs = _sales(spark)
    sink = os.path.join(scratch, "sink")
    process = J.sale_batch_writer(sink, _products(spark), accounts(spark))
    first = reqs.filter("seq < 20")
    process(first, 0)
    process(first, 0)          # the same batch written again after a failure
    process(reqs.filter("seq >= 20"), 1)
    got = J.read_sink(spark, sink, "sales")
    want = S.sales_table(S.numbered_sales(reqs))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_sale_stream_keeps_no_seen_set(spark, scratch):
    reqs = _sales(spark)
    src, sink, ckpt = (os.path.join(scratch, x) for x in ("in", "sink", "ckpt"))
    _feed(reqs, src, [(1, 11), (5, 25)])  # the second file repeats a part of the first
    query = J.start_sale_stream(spark, src, _products(spark), accounts(spark), sink, ckpt,
                                max_files_per_trigger=1)
    query.awaitTermination()
    assert all(not p.stateOperators for p in query.recentProgress)
    want = reqs.filter("seq < 25")
    got = J.read_sink(spark, sink, "sales").collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, S.sales_table(S.numbered_sales(want)).collect()))
    assert sorted(r.seq for r in J.read_sink(spark, sink, "rejects").collect()) == [9, 18]
    journal = S.sale_journal(S.numbered_sales(want, products=_products(spark)), _products(spark), accounts(spark))
    assert sorted(map(str, J.read_sink(spark, sink, "journal_lines").select(journal.columns).collect())) == \
        sorted(map(str, journal.collect()))
