"""Worked sale cases: pricing, ledger lines, loyalty, over-discount and free sales."""

from __future__ import annotations

from decimal import Decimal

from builders import accounts, d, sale_line, table, ts
from hearthbook.operators import sales as S


def _sale(seq, items, discount=None, rate=None, method=None, customer=None, at=None):
    return {"seq": seq, "at": at or ts(2025, 3, 1, 10), "created_by": 7,
            "customer_id": customer, "payment_method": method,
            "discount_amount": None if discount is None else d(discount),
            "tax_rate": None if rate is None else d(rate), "items": items}


def _products(spark):
    return table(spark, "products", [
        {"product_id": 1, "name": "Roll", "price": d("3.5"), "cost": d("1.2"), "is_active": True,
         "unit": "pcs", "created_at": ts(2025, 1, 1), "updated_at": ts(2025, 1, 1)}])


def _journal(spark, reqs):
    return S.sale_journal(S.numbered_sales(reqs), _products(spark), accounts(spark))


def test_priced_sale_and_its_entry(spark):
    reqs = table(spark, "sale_requests", [_sale(
        1, [sale_line(1, 2, "3.50"), sale_line(None, 1, "13.00")], "2.00", "8.25", "Card", 5)])
    p = S.price_sales(reqs).first()
    assert (p.subtotal, p.tax_amount, p.total_amount) == (d("20.00"), d("1.49"), d("19.49"))
    assert p.payment_method == "Card"
    lines = {(r.system_key, r.debit, r.credit) for r in _journal(spark, reqs).collect()}
    assert lines == {("bank", d("19.49"), d(0)), ("sales_income", d(0), d("20.00")),
                     ("sales_tax", d(0), d("1.49")), ("discounts", d("2.00"), d(0)),
                     ("cogs", d("2.40"), d(0)), ("inventory", d(0), d("2.40"))}
    customers = table(spark, "customers", [
        {"customer_id": 5, "full_name": "A", "loyalty_points": 0, "total_spent": d(0),
         "visit_count": 0, "is_active": True, "created_at": ts(2025, 1, 1),
         "updated_at": ts(2025, 1, 1)}])
    c = S.accrue_loyalty(customers, S.with_exact_amounts(S.accepted_requests(reqs))).first()
    assert c.loyalty_points == 19


def test_points_floor_per_sale(spark):
    reqs = table(spark, "sale_requests", [
        _sale(1, [sale_line(None, 1, "9.60")], customer=3),
        _sale(2, [sale_line(None, 1, "9.60")], customer=3),
        _sale(3, [sale_line(None, 1, "9.60")], customer=None)])
    customers = table(spark, "customers", [
        {"customer_id": 3, "full_name": "B", "loyalty_points": 1, "total_spent": d("1.00"),
         "visit_count": 1, "is_active": True, "created_at": ts(2025, 1, 1),
         "updated_at": ts(2025, 1, 1)},
        {"customer_id": 4, "full_name": "C", "loyalty_points": 0, "total_spent": d(0),
         "visit_count": 0, "is_active": True, "created_at": ts(2025, 1, 1),
         "updated_at": ts(2025, 1, 1)}])
    out = {r.customer_id: r for r in
           S.accrue_loyalty(customers, S.with_exact_amounts(S.accepted_requests(reqs))).collect()}
    assert out[3].loyalty_points == 19 and out[3].total_spent == d("20.20")
    assert out[3].visit_count == 3
    assert out[4].loyalty_points == 0
    assert out[4].updated_at == ts(2025, 1, 1).replace(tzinfo=None)


def test_over_discount_gives_negative_total_and_balances(spark):
    reqs = table(spark, "sale_requests", [_sale(1, [sale_line(None, 1, "5.00")], "7.50",
                                                customer=3)])
    p = S.price_sales(reqs).first()
    assert p.total_amount == d("-2.50")
    rows = _journal(spark, reqs).collect()
    assert sum(r.debit for r in rows) == sum(r.credit for r in rows)
    exact = S.with_exact_amounts(S.accepted_requests(reqs))
    assert S.loyalty_deltas(exact).first().d_points == -3


def test_free_sale_is_stored_without_entry(spark):
    reqs = table(spark, "sale_requests", [_sale(1, [sale_line(None, 1, "0.00")])])
    assert S.sales_table(S.numbered_sales(reqs)).count() == 1
    assert _journal(spark, reqs).count() == 0


def test_rejects_and_repeated_deliveries(spark):
    reqs = table(spark, "sale_requests", [
        _sale(1, None), _sale(2, []), _sale(3, [sale_line(1, None, "1.00")]),
        _sale(4, [sale_line(1, 1, "1.00")]), _sale(4, [sale_line(1, 1, "1.00")]),
        _sale(5, [sale_line(1, "-1", "1.00")])])
    v = {r.seq: r.reason for r in S.validate_sale_requests(reqs).collect()}
    assert v == {1: "no_items", 2: "no_items", 3: "bad_line", 4: None, 5: None}
    ids = {r.seq: r.sale_id for r in S.assign_sale_ids(reqs, last_id=10).collect()}
    assert ids == {4: 11, 5: 12}


def test_ids_do_not_depend_on_partitioning(spark):
    rows = [_sale(s, [sale_line(1, 1, "1.00")] * (s % 3 + 1)) for s in range(1, 200, 3)]
    reqs = table(spark, "sale_requests", rows)
    a = sorted(S.assign_sale_ids(reqs).collect())
    b = sorted(S.assign_sale_ids(reqs.repartition(7)).collect())
    assert a == b
    assert [r.sale_id for r in sorted(a, key=lambda r: r.seq)] == list(range(1, len(rows) + 1))
    items = S.sale_items_table(S.numbered_sales(reqs.repartition(5))).collect()
    assert sorted(r.sale_item_id for r in items) == list(range(1, len(items) + 1))
    by_sale = sorted((r.sale_id, r.sale_item_id) for r in items)
    assert [x[1] for x in by_sale] == sorted(x[1] for x in by_sale)


def test_empty_window_gives_one_row_of_zeros(spark):
    reqs = table(spark, "sale_requests", [_sale(1, [sale_line(1, 1, "1.00")])])
    empty = S.price_sales(S.in_range(reqs, ts(2030, 1, 1), ts(2030, 2, 1)))
    r = S.sales_totals(empty).collect()
    assert len(r) == 1
    assert (r[0].sale_count, r[0].revenue, r[0].avg_order) == (0, Decimal("0.00"), 0.0)


def test_default_window_is_seven_days_before_as_of(spark):
    reqs = table(spark, "sale_requests", [
        _sale(1, [sale_line(1, 1, "1.00")], at=ts(2025, 3, 1)),
        _sale(2, [sale_line(1, 1, "1.00")], at=ts(2025, 3, 9)),
        _sale(3, [sale_line(1, 1, "1.00")], at=ts(2025, 3, 10))])
    got = S.in_range(reqs, None, None, as_of=ts(2025, 3, 9)).select("seq").collect()
    assert sorted(r.seq for r in got) == [2]
