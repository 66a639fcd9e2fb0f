"""Typed loading, JSON request ingestion and snapshot round trips."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from builders import d, sale_line, table, ts
from hearthbook.sources import json_requests as JR
from hearthbook.sources import snapshot as SN
from hearthbook.sources.tables import SCHEMAS, SchemaMismatch, read_table


def test_schema_mismatch_fails_the_load(spark, scratch):
    path = os.path.join(scratch, "accounts.parquet")
    spark.createDataFrame([(1, "cash")], "account_id int, system_key string") \
        .write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_table(spark, scratch, "accounts")


def test_json_requests_round_trip_and_quarantine(spark, scratch):
    rows = [
        {"seq": 1, "at": ts(2025, 1, 2, 3, 4, 5, 123456), "created_by": 1,
         "discount_amount": d("1.10"), "tax_rate": d("8.25"), "payment_method": "Card",
         "items": [sale_line(3, "1.500", "2.2500"), sale_line(None, 2, "0.5000", None)]},
        {"seq": 2, "at": ts(2025, 1, 2), "created_by": 1, "items": []},
        {"seq": 3, "at": ts(2025, 1, 2), "created_by": 1, "items": None}]
    reqs = table(spark, "sale_requests", rows)
    JR.write_requests_json(reqs, os.path.join(scratch, "good"))
    # Made-up malformed lines for the test.
    spark.createDataFrame([("{",), ("not json",), ('{"seq": 0, "items": 5}',)], "value string") \
        .write.text(os.path.join(scratch, "bad"))
    parsed, quarantine = JR.read_sale_request_json(
        spark, [os.path.join(scratch, "good"), os.path.join(scratch, "bad")])
    assert sorted(r.raw for r in quarantine.collect()) == sorted(
        ["{", "not json", '{"seq": 0, "items": 5}'])
    assert sorted(map(tuple, parsed.collect())) == sorted(map(tuple, reqs.collect()))
    lines = sorted(tuple(r) for r in JR.request_lines(parsed).collect())
    assert lines == [(1, 1, 3, "item", d("1.500"), d("2.2500")),
                     (1, 2, None, None, d("2.000"), d("0.5000"))]


def _write_tables(spark, base):
    for name in SCHEMAS:
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(os.path.join(base, f"{name}.parquet"),
                                                              mode="overwrite")
    acc = table(spark, "accounts", [{"account_id": 2, "system_key": "cash",
                                     "account_type": "asset", "name": "Cash"},
                                    {"account_id": 1, "system_key": None,
                                     "account_type": "expense", "name": "Rent"}])
    acc.write.mode("overwrite").parquet(os.path.join(base, "accounts.parquet"))
    moves = table(spark, "stock_moves", [
        {"seq": 5, "at": ts(2025, 1, 1, 0, 0, 0, 7), "created_by": 1, "item_id": 1,
         "change_amount": d("1.5"), "reason": "waste"},
        {"seq": 5, "at": ts(2025, 1, 1, 0, 0, 0, 7), "created_by": 1, "item_id": 1,
         "change_amount": d("1.5"), "reason": "waste"}])
    moves.write.mode("overwrite").parquet(os.path.join(base, "stock_moves.parquet"))


def test_snapshot_round_trip(spark, scratch):
    data = os.path.join(scratch, "data")
    _write_tables(spark, data)
    snap = os.path.join(scratch, "snap")
    meta = SN.export_snapshot(spark, data, snap, "m1", dt.datetime(2026, 7, 1), 3)
    m = {r.table_name: (r.row_count, r.last_id) for r in meta.collect()}
    assert m["accounts"] == (2, 2) and m["stock_moves"] == (2, 5) and m["bills"] == (0, None)
    out = os.path.join(scratch, "restored")
    counts = {r.table_name: r.row_count for r in SN.restore_snapshot(spark, snap, "m1", out)
              .collect()}
    assert counts["stock_moves"] == 2 and counts["accounts"] == 2
    for name in ("accounts", "stock_moves"):
        a = sorted(map(tuple, read_table(spark, data, name).collect()), key=str)
        b = sorted(map(tuple, read_table(spark, out, name).collect()), key=str)
        assert a == b
    first = read_table(spark, out, "stock_moves").first()
    assert first.at.microsecond == 7


def test_snapshot_marker_checked_and_missing_dataset_empties(spark, scratch):
    data = os.path.join(scratch, "data")
    _write_tables(spark, data)
    snap = os.path.join(scratch, "snap")
    SN.export_snapshot(spark, data, snap, "m1", dt.datetime(2026, 7, 1), 3,
                       skip_datasets=("stock_moves",))
    out = os.path.join(scratch, "restored")
    with pytest.raises(SN.SnapshotRefused):
        SN.restore_snapshot(spark, snap, "other", out)
    assert not os.path.exists(out)
    with pytest.raises(SN.SnapshotRefused):
        SN.restore_snapshot(spark, os.path.join(scratch, "nowhere"), "m1", out)
    counts = {r.table_name: r.row_count for r in SN.restore_snapshot(spark, snap, "m1", out)
              .collect()}
    assert counts["stock_moves"] == 0 and counts["accounts"] == 2


def test_damaged_snapshots_are_refused(spark, scratch):
    snap = os.path.join(scratch, "damaged")
    meta = {"row_count": 1, "last_id": 1, "marker": "m1"}
    for name, text in [("_metadata", json.dumps({"table_name": "suppliers", **meta})),
                       ("suppliers", '{"supplier_id": 1, "name": "Mi')]:  # cut off for the test
        os.makedirs(os.path.join(snap, name))
        with open(os.path.join(snap, name, "part.json"), "w") as f:
            f.write(text)
    with pytest.raises(Exception, match="MALFORMED|FAILFAST|FAILED_READ_FILE"):
        SN.restore_snapshot(spark, snap, "m1", os.path.join(scratch, "damaged-out")).collect()
    with open(os.path.join(snap, "_metadata", "more.json"), "w") as f:
        f.write(json.dumps({"table_name": "recipes", **meta}))
    out = os.path.join(scratch, "unknown-out")
    with pytest.raises(SN.SnapshotRefused, match="recipes"):
        SN.restore_snapshot(spark, snap, "m1", out)
    assert not os.path.exists(out)
