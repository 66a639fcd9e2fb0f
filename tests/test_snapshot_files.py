"""Files of a snapshot."""

import datetime as dt
import os

from hearthbook.sources import snapshot as SN


def _export(spark, data_dir, scratch):
    out = os.path.join(scratch, "snapshot")
    SN.export_snapshot(spark, data_dir, out, "m", dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc), 1,
                       tables=("suppliers",))
    return out


def test_datasets_are_compressed(spark, small_dir, scratch):
    out = _export(spark, small_dir, scratch)
    parts = [f for f in os.listdir(os.path.join(out, "suppliers")) if f.startswith("part-")]
    assert parts and all(f.endswith(".json.gz") for f in parts)


def test_restored_tables_are_compressed_with_zstd(spark, small_dir, scratch):
    out = os.path.join(scratch, "restored")
    SN.restore_snapshot(spark, _export(spark, small_dir, scratch), "m", out)
    parts = [f for f in os.listdir(os.path.join(out, "suppliers.parquet")) if f.startswith("part-")]
    assert parts and all(f.endswith(".zstd.parquet") for f in parts)
