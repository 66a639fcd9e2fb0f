"""Spark session settings the jobs rely on.

All timestamps are UTC instants, so the session time zone is pinned to UTC.
Adaptive query execution re-plans joins and coalesces shuffle partitions at
run time, and splits skewed join partitions (a house customer or a busy stock
item can own a large share of the rows).
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # MIN/MAX/COUNT over a plain Parquet scan are answered from file footers.
    "spark.sql.parquet.aggregatePushdown": "true",
}

# Streaming state (seen request seqs, item balances, document status) never
# expires, so it is kept in RocksDB on local disk with incremental checkpoints
# instead of the JVM heap.  Set before any stream starts.
STREAMING_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_session(master: str | None = None, app_name: str = "hearthbook",
                shuffle_partitions: int | None = None,
                extra: dict | None = None) -> SparkSession:
    """Return a session configured for the jobs.

    ``master`` is only set when given, so a cluster launcher keeps control.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(BASE_CONF)
    conf.update(STREAMING_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in BASE_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster, read from ``spark.checkpoint.dir``.

    Only a local session, as in tests, gets a fresh folder when the setting is
    absent.  On a cluster a folder of one machine can't be read back by the
    others, so there the missing setting is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        master = spark.sparkContext.master
        if not re.fullmatch(r"local(\[.*\])?", master):
            raise ValueError("spark.checkpoint.dir must name a folder shared by all executors "
                             f"when the master is {master}")
        configured = tempfile.mkdtemp(prefix="hearthbook-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    spark.sparkContext.setCheckpointDir(configured)
    return configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared checkpoint folder for written tables."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
