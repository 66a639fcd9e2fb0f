"""Join helpers.

A broadcast hint is only given behind a size check: the side is counted up
to a bound first, and when it is larger the join is left to Spark (sort-merge
or, with adaptive execution, a runtime switch).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables such as the chart of accounts or the product catalogue are
# broadcast when they stay below this many rows.
DEFAULT_MAX_BROADCAST_ROWS = 2_000_000
# Tasks that the rows of one key are spread over when the other side is no dimension table.
SPREAD = 16


def fits(df: DataFrame, max_rows: int) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows (reads at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged."""
    return F.broadcast(df) if fits(df, max_rows) else df


def spread_lookup(rows: DataFrame, names: DataFrame, key: str, spread_by: str,
                  max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``rows`` left-joined with ``names`` on ``key``, however many rows share a key or have none.

    A small ``names`` is broadcast.  Otherwise each of its rows is repeated
    SPREAD times, and the rows of one key are dealt out by ``spread_by``.
    """
    if fits(names, max_rows):
        return rows.join(F.broadcast(names), key, "left")
    parts = names.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(spread_by), F.lit(SPREAD)).cast("int"))
    return dealt.join(parts, [key, "_part"], "left").drop("_part")
