"""Skew-safe "previous value" and running-total scans.

A per-key window ordered by ``seq`` puts every row of a key into one task; a
key that owns a third of the rows would make that task the whole job.  The
scan here splits each key's rows by global ``seq`` ranges instead:

1. inside each (key, bucket) group a window finds the previous value;
2. one row per (key, bucket) holds the bucket's last value, and a window over
   those rows (one per bucket, not per input row) carries it forward;
3. rows with no earlier value in their own bucket take the carried value.

Every task sees at most one bucket of one key, and the carry window sees one
row per bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthbook.functions.ids import ROWS_PER_BUCKET, key_bounds


def previous_value(df: DataFrame, key: str, order_col: str, value_col: str, out_col: str,
                   rows_per_bucket: int = ROWS_PER_BUCKET, bounds: tuple | None = None) -> DataFrame:
    """Add ``out_col`` = ``value_col`` of the row just before in ``order_col`` order
    within the same ``key`` (skipping NULL values); NULL when there is none.

    ``bounds`` = (min, max, count) of the order column may come from a cheaper superset
    of the rows, such as the raw table; it only sizes the buckets.
    """
    lo, hi, n = bounds or key_bounds(df, order_col)
    if not n:
        return df.withColumn(out_col, F.lit(None).cast(df.schema[value_col].dataType))
    buckets = max(1, -(-int(n) // rows_per_bucket))
    width = max(1, -(-(int(hi) - int(lo) + 1) // buckets))
    b = df.withColumn("_sb", F.floor((F.col(order_col) - F.lit(lo)) / F.lit(width))
                      .cast("long"))
    inside = Window.partitionBy(key, "_sb").orderBy(order_col) \
        .rowsBetween(Window.unboundedPreceding, -1)
    b = b.withColumn("_in", F.last(value_col, ignorenulls=True).over(inside))
    v = F.col(value_col)
    per = b.groupBy(key, "_sb").agg(F.max_by(v, F.when(v.isNotNull(), F.col(order_col)))
                                    .alias("_last"))
    across = Window.partitionBy(key).orderBy("_sb").rowsBetween(Window.unboundedPreceding, -1)
    carry = per.select(key, "_sb", F.last("_last", ignorenulls=True).over(across)
                       .alias("_carry"))
    out = b.join(carry, [key, "_sb"], "left")
    return out.withColumn(out_col, F.coalesce("_in", "_carry")).drop("_sb", "_in", "_carry")


def running_totals(df: DataFrame, key: str, chunk: str, order: list[Column], totals: dict[str, Column]) -> DataFrame:
    """Add running sums per ``key``, each row's own amount included.

    Rows are ordered by ``chunk``, then by ``order``; both columns named are never NULL.  A
    task sorts one chunk of one key at a time, and the sums of earlier chunks are carried
    over from one row per chunk.  ``totals`` maps new columns to the amounts they add up.
    """
    own = Window.partitionBy(key, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(key).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    sums = df.groupBy(key, chunk).agg(*[F.sum(amount).alias(f"_{name}") for name, amount in totals.items()])
    carried = sums.select(key, chunk, *[F.coalesce(F.sum(f"_{name}").over(earlier), F.lit(0)).alias(f"_{name}") for name in totals])
    inside = df.withColumns({name: F.sum(amount).over(own) for name, amount in totals.items()})
    return inside.join(carried, [key, chunk]).withColumns(
        {name: F.col(name) + F.col(f"_{name}") for name in totals}).drop(*[f"_{name}" for name in totals])
