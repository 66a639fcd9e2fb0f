"""Staff search, net pay and latest records; promotion listing and code matching."""

from __future__ import annotations

import datetime as dt

from builders import d, table, ts
from hearthbook.operators import catalog as C
from hearthbook.operators import staff as ST


def test_search_staff_and_net_pay(spark):
    # Made-up staff records for the test.
    staff = spark.createDataFrame(
        [(1, "Mara Lind", "Baker", "Production", None, None, True),
         (2, "Tom", "Cashier", "Front 50%", None, None, False),
         (3, None, "Manager", "Office", None, None, True)], ST.STAFF_SCHEMA)
    assert [r.staff_id for r in ST.search_staff(staff, "MA").collect()] == [1, 3]
    assert [r.staff_id for r in ST.search_staff(staff, "ma", active=True).collect()] == [1, 3]
    assert [r.staff_id for r in ST.search_staff(staff, "t 5").collect()] == [2]
    assert [r.staff_id for r in ST.search_staff(staff, "x_z").collect()] == []
    assert [r.staff_id for r in ST.search_staff(staff, "50%").collect()] == [2]
    payroll = spark.createDataFrame(
        [(1, 1, dt.date(2025, 1, 1), dt.date(2025, 1, 31), d(1000), None, d(1200), None, None)],
        ST.PAYROLL_SCHEMA)
    assert ST.net_pay(payroll).first().net_pay == d(-200)


def test_latest_rows_not_days(spark):
    rows = [(i, 1, dt.date(2025, 1, 1) + dt.timedelta(days=i // 2), "08:00:00", "16:00:00",
             "present", None) for i in range(10)]
    att = spark.createDataFrame(rows, ST.ATTENDANCE_SCHEMA)
    got = [(r.rank, r.attendance_id) for r in
           sorted(ST.recent_attendance(att, 3).collect(), key=lambda r: r.rank)]
    assert got == [(1, 9), (2, 8), (3, 7)]


def test_promotions(spark):
    products = table(spark, "products", [
        {"product_id": 5, "name": "Rye", "price": d(1), "is_active": True, "unit": "pcs",
         "created_at": ts(2025, 1, 1), "updated_at": ts(2025, 1, 1)}])
    exp = ts(2025, 6, 1)
    promos = spark.createDataFrame(
        [(1, "Save five", "code", "SAVE5", d(5), 0, 0, 5, d(0), True, exp, ts(2025, 1, 1)),
         (2, "Old", "code", "save5", d(9), 0, 0, None, d(0), False, None, ts(2025, 1, 2)),
         (3, "Percent", "percentage", "SAVE5", d(1), 0, 0, None, d(0), True, None,
          ts(2025, 1, 3))], C.PROMOTION_SCHEMA)
    listed = C.list_promotions(promos, products).collect()
    assert [r.promotion_id for r in listed] == [3, 2, 1]
    assert listed[2].apply_to_product_name == "Rye"
    attempts = spark.createDataFrame(
        [(1, "save5", exp - dt.timedelta(seconds=1)), (2, "save5", exp), (3, "nope", exp)],
        "attempt_id long, code string, at timestamp")
    got = {r.attempt_id: r.promotion_id for r in C.match_promo_codes(promos, attempts).collect()}
    assert got == {1: 1, 2: None, 3: None}
