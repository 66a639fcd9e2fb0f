"""Connected groups of linked rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.functions.written import written


def components(links: DataFrame) -> DataFrame:
    """Connected components of the links ``a``, ``b`` (long): ``node``, ``component``.

    The component is its smallest node.  Rounds of star contraction run as joins
    until nothing changes: each node's larger neighbours, then its smaller ones,
    are hung on the smallest neighbour.  Nodes without links are not returned.
    """
    edges = written(links.where("a <> b").select(F.greatest("a", "b").alias("high"),
                                               F.least("a", "b").alias("low")).distinct(), "links")
    state = _state(edges)
    while state[0]:
        both = edges.union(edges.select("low", "high"))
        least = both.groupBy("high").agg(F.least("high", F.min("low")).alias("least"))
        large = (both.join(least, "high").where("low > high")
                 .select(F.col("low").alias("high"), F.col("least").alias("low")).distinct())
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        hung = large.join(least, "high").select(F.explode(F.array(
            F.struct("high", F.col("least").alias("low")),
            F.struct(F.col("low").alias("high"), F.col("least").alias("low")))).alias("e"))
        edges = written(hung.select("e.*").where("high <> low").distinct(), "links")
        before, state = state, _state(edges)
        if state == before:
            break
    return (edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
            .union(edges.select("low", "low").distinct()))


def _state(edges: DataFrame) -> tuple[int, int | None]:
    row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
    return row[0], row[1]
