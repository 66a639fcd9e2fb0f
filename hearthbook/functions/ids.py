"""Consecutive numbering in a global order without a single-partition sort.

New sales, sale lines and bills need ids ``last_id + 1, last_id + 2, ...`` in
arrival order, independent of how the input is split.  A global
``row_number()`` without ``partitionBy`` would pull every row into one task,
so the rows are cut into ranges of the ordering key instead:

1. one small aggregate gives the key's min, max and row count;
2. each row gets a bucket ``(key - min) div width`` with about
   ``rows_per_bucket`` rows per bucket;
3. per-bucket weight totals (one row per bucket) get running offsets;
4. within a bucket a windowed running sum numbers the rows.

Only step 3 orders data globally, and it sees one row per bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 50_000


def key_bounds(df: DataFrame, order_col: str) -> tuple:
    """(min, max, count) of a key column; on a plain Parquet scan this is a footer read."""
    stats = df.agg(F.min(order_col).alias("lo"), F.max(order_col).alias("hi"),
                   F.count(F.lit(1)).alias("n")).first()
    return stats["lo"], stats["hi"], stats["n"]


def merge_bounds(*bounds: tuple) -> tuple:
    """Bounds covering several key ranges: (min of mins, max of maxes, sum of counts)."""
    present = [b for b in bounds if b[2]]
    if not present:
        return None, None, 0
    return (min(b[0] for b in present), max(b[1] for b in present),
            sum(int(b[2]) for b in present))


def prefix_offsets(df: DataFrame, order_col: str, weights: dict[str, str] | None = None,
                   rows_per_bucket: int = ROWS_PER_BUCKET, bounds: tuple | None = None,
                   prepare=None) -> DataFrame:
    """Add, for each weight column ``w``, ``<w>_before`` = sum of ``w`` over rows
    with a smaller ``order_col`` value, plus ``rank_before`` = number of such rows.

    ``order_col`` must be unique and non-NULL.  ``weights`` maps an output name
    to an integral column name.  ``bounds`` = (min, max, count) may come from
    a cheaper superset of the rows (such as the raw table before filtering);
    it only sizes the buckets.

    ``prepare``, when given, runs on the rows after they are hash-partitioned
    by bucket and before they are numbered.  Work keyed on ``order_col`` there
    (dropping repeated rows, filtering, per-row columns) reuses that
    partitioning, so the wide rows cross the network once.
    """
    weights = dict(weights or {})
    lo, hi, n = bounds if bounds is not None else key_bounds(df, order_col)
    if not n:
        df = prepare(df) if prepare else df
        out = df.withColumn("rank_before", F.lit(0).cast("long"))
        for name in weights:
            out = out.withColumn(f"{name}_before", F.lit(0).cast("long"))
        return out
    span = int(hi) - int(lo) + 1
    # At least a few buckets per core keeps the per-bucket windows parallel on
    # small inputs; on large inputs the row count per bucket decides.
    parallel = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(1, -(-int(n) // rows_per_bucket), min(parallel, int(n)))
    width = max(1, -(-span // buckets))
    keyed = df.withColumn("_bucket", F.floor((F.col(order_col) - F.lit(lo)) / F.lit(width))
                          .cast("long"))
    if prepare:
        keyed = prepare(keyed.repartition("_bucket"))
    totals = [F.count(F.lit(1)).alias("_bn")]
    totals += [F.sum(F.col(c).cast("long")).alias(f"_bt_{name}") for name, c in weights.items()]
    per_bucket = keyed.groupBy("_bucket").agg(*totals)
    running = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        "_bucket",
        F.coalesce(F.sum("_bn").over(running), F.lit(0)).alias("_bo_rank"),
        *[F.coalesce(F.sum(f"_bt_{name}").over(running), F.lit(0)).alias(f"_bo_{name}")
          for name in weights])
    within = Window.partitionBy("_bucket").orderBy(order_col)
    before = within.rowsBetween(Window.unboundedPreceding, -1)
    numbered = keyed.withColumn("_wr", F.row_number().over(within) - 1)
    for name, c in weights.items():
        numbered = numbered.withColumn(
            f"_ww_{name}", F.coalesce(F.sum(F.col(c).cast("long")).over(before), F.lit(0)))
    # offsets has at most `buckets` rows by construction: a proven bound.
    out = numbered.join(F.broadcast(offsets), "_bucket")
    out = out.withColumn("rank_before", (F.col("_bo_rank") + F.col("_wr")).cast("long"))
    for name in weights:
        out = out.withColumn(f"{name}_before",
                             (F.col(f"_bo_{name}") + F.col(f"_ww_{name}")).cast("long"))
    drop = ["_bucket", "_bn", "_wr", "_bo_rank"] + \
        [f"_bo_{n}" for n in weights] + [f"_ww_{n}" for n in weights]
    return out.drop(*drop)


def assign_ids(df: DataFrame, order_col: str, id_col: str, last_id: int = 0) -> DataFrame:
    """Give rows ids ``last_id + 1, ...`` in ascending ``order_col`` with no gaps."""
    out = prefix_offsets(df, order_col)
    return out.withColumn(id_col, (F.col("rank_before") + F.lit(last_id + 1)).cast("long")) \
        .drop("rank_before")


def global_positions(df: DataFrame, order_cols: list, position_col: str = "position",
                     checkpoint: bool = True) -> DataFrame:
    """Add the 1-based place of each row in a total order given by ``order_cols``.

    The sort is a distributed range sort.  Each row's id from
    ``monotonically_increasing_id`` holds its partition and its place inside
    the partition; the ids are materialised once (a reliable checkpoint), then
    per-partition row counts give running offsets.  Only one row per sorted
    partition is ever ordered globally.
    """
    from hearthbook.session import checkpoint_dir

    ordered = df.orderBy(*order_cols).withColumn("_mid", F.monotonically_increasing_id())
    if checkpoint:
        checkpoint_dir(df.sparkSession)
        ordered = ordered.checkpoint(eager=True)
    low_bits = (1 << 33) - 1
    keyed = ordered.withColumn("_pid", F.shiftright("_mid", 33)) \
        .withColumn("_local", F.col("_mid").bitwiseAND(F.lit(low_bits)))
    counts = keyed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(running), F.lit(0))
                            .alias("_off"))
    # One row per sorted partition: a bound fixed by the partition count.
    out = keyed.join(F.broadcast(offsets), "_pid")
    out = out.withColumn(position_col, (F.col("_off") + F.col("_local") + 1).cast("long"))
    return out.drop("_mid", "_pid", "_local", "_off")
