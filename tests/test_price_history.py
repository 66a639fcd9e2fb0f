"""Worked cases of product versions and of margins at the cost of the day."""

from __future__ import annotations

import datetime as dt

from builders import d, sale_line, table, ts
from hearthbook.operators import price_history as H

PRODUCTS = [{"product_id": 1, "name": "Loaf", "price": d(5), "cost": d(2), "is_active": True},
            {"product_id": 2, "name": "Bun", "price": d(1), "cost": None, "is_active": True}]


def history(spark):
    edit = {"kind": "product", "action": "replace", "product_id": 1, "name": "Loaf", "price": d(5)}
    requests = [
        edit | {"seq": 9, "at": ts(2025, 2, 1), "cost": d(2)},           # changes nothing
        edit | {"seq": 3, "at": ts(2025, 4, 1), "cost": d(4)},           # arrived before an earlier edit
        edit | {"seq": 5, "at": ts(2025, 3, 1), "cost": d(9)},           # lasts no time
        edit | {"seq": 6, "at": ts(2025, 3, 1), "cost": d(3)},
        edit | {"seq": 7, "at": ts(2025, 3, 2), "cost": d(8), "name": ""},
        edit | {"seq": 8, "at": ts(2025, 5, 1), "action": "delete"},
        edit | {"seq": 2, "at": ts(2025, 6, 1), "cost": d(1)},           # after the deletion
        edit | {"seq": 4, "at": ts(2025, 2, 5), "action": "create", "name": "Roll", "product_id": None},
        edit | {"seq": 10, "at": ts(2025, 2, 6), "product_id": 3}]       # not stored before
    return H.product_history(table(spark, "products", PRODUCTS), table(spark, "master_requests", requests * 2))


def test_versions_follow_the_time_of_edits(spark):
    def day(x):
        return x and (x.month, x.day)

    got = sorted(((r.product_id, r.version, day(r.valid_from), day(r.valid_to), r.cost) for r in history(spark).collect()), key=str)
    assert got == [(1, 1, None, (3, 1), d(2)), (1, 2, (3, 1), (4, 1), d(3)), (1, 3, (4, 1), (5, 1), d(4)),
                   (2, 1, None, None, None), (3, 1, (2, 5), None, d(0))]


def test_sales_take_the_cost_of_their_day(spark):
    days = [ts(2025, 3, 1), ts(2025, 3, 31), ts(2025, 4, 1), ts(2025, 5, 1), ts(2024, 12, 31)]
    sales = [{"seq": i, "at": at, "items": [sale_line(1, 2, 10), sale_line(2, 1, 1), sale_line(None, 1, 1)]} for i, at in enumerate(days)]
    rows = H.product_margins(table(spark, "sale_requests", sales), history(spark), min(days), max(days)).collect()
    got = {(r.product_id, r.month): tuple(r)[2:] for r in rows}
    assert {m: v for (p, m), v in got.items() if p == 1} == {
        dt.date(2025, 3, 1): (4, 40, 12, 28, 0), dt.date(2025, 4, 1): (2, 20, 8, 12, 0),
        dt.date(2025, 5, 1): (2, 20, 0, 0, 2), dt.date(2024, 12, 1): (2, 20, 4, 16, 0)}
    assert got[2, dt.date(2025, 3, 1)] == (2, 2, 0, 0, 2)
