"""Snapshots: dump every table to a folder and restore tables from one.

A snapshot folder holds one JSON-lines dataset per table, compressed with gzip
as the text repeats every column's name in every row, rows ordered by the table's first column, and a ``_metadata`` dataset with one row per
table: table_name, row_count, last_id (largest first-column value), marker,
exported_at and exported_by.  Timestamps are written with microseconds.

Restoring checks the marker and the presence of a table list before any
write, then replaces every listed table; a listed table whose dataset is
missing is restored empty.  References between tables are not checked.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.sources.tables import SCHEMAS, TABLE_NAMES, read_table

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
METADATA = "_metadata"
METADATA_SCHEMA = ("table_name string, row_count bigint, last_id bigint, marker string, "
                   "exported_at timestamp, exported_by bigint")


class SnapshotRefused(ValueError):
    """The snapshot's marker differs, or it lists no tables or unknown ones; nothing was written."""


def _write_json(df: DataFrame, path: str) -> None:
    df.write.option("timestampFormat", TIMESTAMP_FORMAT) \
        .option("ignoreNullFields", "false").option("compression", "gzip").json(path)


def table_metadata(df: DataFrame, name: str, marker: str, as_of: dt.datetime,
                   by: int) -> DataFrame:
    first = SCHEMAS[name].fields[0].name
    return df.agg(F.count(F.lit(1)).alias("row_count"),
                  F.max(first).cast("long").alias("last_id")).select(
        F.lit(name).alias("table_name"), "row_count", "last_id",
        F.lit(marker).alias("marker"), F.lit(as_of).cast("timestamp").alias("exported_at"),
        F.lit(by).cast("long").alias("exported_by"))


def export_snapshot(spark: SparkSession, data_dir: str, out_dir: str, marker: str,
                    as_of: dt.datetime, by: int, tables=TABLE_NAMES,
                    skip_datasets=()) -> DataFrame:
    """Write every table (repeats included) and the metadata; return the metadata.

    ``skip_datasets`` lists tables recorded in the metadata whose dataset is
    not written (a partial dump).
    """
    meta = None
    for name in tables:
        df = read_table(spark, data_dir, name)
        first = SCHEMAS[name].fields[0].name
        if name not in skip_datasets:
            _write_json(df.orderBy(first), os.path.join(out_dir, name))
        m = table_metadata(df, name, marker, as_of, by)
        meta = m if meta is None else meta.unionByName(m)
    _write_json(meta.coalesce(1), os.path.join(out_dir, METADATA))
    return spark.read.schema(METADATA_SCHEMA).option("timestampFormat", TIMESTAMP_FORMAT) \
        .json(os.path.join(out_dir, METADATA))


def read_snapshot_table(spark: SparkSession, snapshot_dir: str, name: str) -> DataFrame | None:
    """A table of a snapshot with its declared schema, or None when the dataset is missing.

    Reading a damaged line is an error.
    """
    return _read_json(spark, os.path.join(snapshot_dir, name), SCHEMAS[name])


def _read_json(spark: SparkSession, path: str, schema) -> DataFrame | None:
    try:
        return spark.read.schema(schema).option("timestampFormat", TIMESTAMP_FORMAT) \
            .option("mode", "FAILFAST").json(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def restore_snapshot(spark: SparkSession, snapshot_dir: str, marker: str,
                     out_dir: str) -> DataFrame:
    """Replace every table listed in the snapshot; return (table_name, row_count).

    The table list is the snapshot's metadata (one row per table), read
    before anything is written.
    """
    meta = _read_json(spark, os.path.join(snapshot_dir, METADATA), METADATA_SCHEMA)
    listed = [] if meta is None else meta.select("table_name", "marker").collect()
    if not listed:
        raise SnapshotRefused("snapshot has no table list")
    if any(r["marker"] != marker for r in listed):
        raise SnapshotRefused("snapshot marker differs")
    unknown = sorted(str(r["table_name"]) for r in listed if r["table_name"] not in SCHEMAS)
    if unknown:
        raise SnapshotRefused(f"snapshot lists unknown tables: {', '.join(unknown)}")
    counts = None
    for r in listed:
        name = r["table_name"]
        df = read_snapshot_table(spark, snapshot_dir, name)
        if df is None:
            df = spark.createDataFrame([], SCHEMAS[name])
        target = os.path.join(out_dir, f"{name}.parquet")
        df.write.option("compression", "zstd").parquet(target)
        c = spark.read.parquet(target).agg(F.count(F.lit(1)).alias("row_count")) \
            .select(F.lit(name).alias("table_name"), "row_count")
        counts = c if counts is None else counts.unionByName(c)
    return counts
