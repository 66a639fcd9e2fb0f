"""Looking up names for rows that share a key or have none."""

from pyspark.sql import functions as F

from hearthbook.functions import joins


def test_rows_of_one_key_are_spread(spark):
    rows = spark.range(400).select("id", F.when(F.col("id") % 2 == 0, F.lit(1)).alias("key"))
    names = spark.createDataFrame([(1, "House"), (2, "Other")], "key int, name string")
    got = joins.spread_lookup(rows, names, "key", "id", max_rows=0)
    assert sorted((r.id, r.name) for r in got.collect()) == [
        (i, None if i % 2 else "House") for i in range(400)]
    plain = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in plain}
    try:
        for name, value in plain.items():
            spark.conf.set(name, value)
        got = joins.spread_lookup(rows, names, "key", "id", max_rows=0)
        tasks = got.withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    for key in (1, None):
        assert len({r.task for r in tasks if r.key == key}) > 1
