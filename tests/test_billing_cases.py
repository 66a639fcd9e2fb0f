"""Invoice and bill cases: payments, due-date buckets, other balances, postings."""

from __future__ import annotations

import datetime as dt

from builders import accounts, d, table, ts
from hearthbook.operators import billing as B

AS_OF = dt.date(2026, 7, 1)


def _invoice(i, total, paid=0, status="sent", due=None, customer=1, subtotal=None, tax=0,
             discount=0):
    return {"invoice_id": i, "invoice_number": f"INV-{i:04d}", "customer_id": customer,
            "status": status, "issue_date": dt.date(2026, 5, 1), "due_date": due,
            "subtotal": d(total if subtotal is None else subtotal), "tax_amount": d(tax),
            "discount_amount": d(discount), "total_amount": d(total), "amount_paid": d(paid),
            "created_by": 1, "created_at": ts(2026, 5, 1, i), "updated_at": ts(2026, 5, 1, i),
            "items": []}


def _update(seq, doc_id, paid=None, status=None, notes=None):
    return {"seq": seq, "at": ts(2026, 6, 1, seq), "created_by": 2, "kind": "invoice_update",
            "doc_id": doc_id, "status": status, "amount_paid": d(paid), "notes": notes}


def test_cumulative_payments(spark):
    inv = table(spark, "invoices", [_invoice(1, 100, status="sent")])
    reqs = table(spark, "doc_requests", [
        _update(1, 1, 40), _update(2, 1, 100), _update(3, 1, 60), _update(4, 1, 100),
        _update(5, 1, 0), _update(6, 99, 5), _update(6, 99, 5), _update(7, 1, notes="hi")])
    acc, rejects = B.split_updates(reqs, inv, B.INVOICE)
    assert [(r.seq, r.reason) for r in rejects.collect()] == [(6, "not_found")]
    inc = {r.seq: (r.increment, r.posted) for r in B.payment_increments(acc).collect()}
    assert inc == {1: (d(40), True), 2: (d(60), True), 3: (d(-40), False),
                   4: (d(40), True), 5: (d(-100), False)}
    final = B.apply_updates(inv, acc, B.INVOICE).first()
    assert (final.status, final.amount_paid, final.notes) == ("paid", d(0), "hi")
    assert final.updated_at == ts(2026, 6, 1, 7).replace(tzinfo=None)
    journal = B.payment_journal(B.payment_increments(acc), inv, B.INVOICE, accounts(spark))
    rows = journal.collect()
    assert len(rows) == 6
    assert {r.memo for r in rows} == {"Payment received — INV-0001"}
    assert sum(r.debit for r in rows) == d(140)


def test_status_given_wins_and_revives(spark):
    inv = table(spark, "invoices", [_invoice(1, 100, status="void")])
    reqs = table(spark, "doc_requests", [_update(1, 1, 30), _update(2, 1, status="draft"),
                                         _update(3, 1, status="")])
    acc, _ = B.split_updates(reqs, inv, B.INVOICE)
    assert B.apply_updates(inv, acc, B.INVOICE).first().status == "draft"
    reqs = table(spark, "doc_requests", [_update(1, 1, 30)])
    acc, _ = B.split_updates(reqs, inv, B.INVOICE)
    assert B.apply_updates(inv, acc, B.INVOICE).first().status == "partial"


def test_due_date_buckets(spark):
    dues = [AS_OF - dt.timedelta(days=1), AS_OF, AS_OF + dt.timedelta(days=29),
            AS_OF + dt.timedelta(days=30), None]
    rows = [_invoice(i + 1, 10 * (i + 1), due=due) for i, due in enumerate(dues)]
    rows.append(_invoice(9, 60, status="void", due=AS_OF - dt.timedelta(days=5)))
    rows.append(_invoice(10, 70, status=None, due=AS_OF - dt.timedelta(days=5)))
    s = B.summary(table(spark, "invoices", rows), AS_OF, "total_outstanding").first()
    assert (s.open_count, s.total_outstanding, s.total_overdue, s.due_30_days) == \
        (5, d(150), d(10), d(50))
    empty = B.summary(table(spark, "invoices", []), AS_OF, "total_outstanding").collect()
    assert [tuple(r) for r in empty] == [(0, d(0), d(0), d(0))]


def test_other_open_balance(spark):
    inv = table(spark, "invoices", [_invoice(1, 10), _invoice(2, 20), _invoice(3, 5, status="void"),
                                    _invoice(4, 7, customer=None)])
    got = {r.invoice_id: r.other_open_balance for r in B.other_open_balance(inv, B.INVOICE)
           .collect()}
    assert got == {1: d(20), 2: d(10), 3: d(30), 4: d(0)}


def test_invoice_posting_drops_zero_lines_and_rejects_unbalanced(spark):
    inv = table(spark, "invoices", [
        _invoice(1, 110, subtotal=100, tax=10),
        _invoice(2, 0),
        _invoice(3, 120, subtotal=100, tax=10)])
    lines, rejects = B.post_creation(B.invoice_entries(inv), accounts(spark))
    got = sorted((r.source_id, r.line_no, r.system_key) for r in lines.collect())
    assert got == [(1, 1, "ar"), (1, 2, "sales_income"), (1, 3, "sales_tax")]
    assert [(r.source_id, r.reason) for r in rejects.collect()] == [(3, "unbalanced")]
    assert [r.invoice_id for r in B.unbalanced_invoices(inv).collect()] == [3]


def test_recent_keeps_n_per_party(spark):
    rows = [_invoice(i, 1, customer=1 + (i % 2)) for i in range(1, 12)]
    r = B.recent(table(spark, "invoices", rows), B.INVOICE, 3, ["invoice_id"]).collect()
    per = {}
    for x in r:
        per.setdefault(x.customer_id, []).append((x.rank, x.invoice_id))
    assert sorted(per[1]) == [(1, 10), (2, 8), (3, 6)]
    assert sorted(per[2]) == [(1, 11), (2, 9), (3, 7)]
