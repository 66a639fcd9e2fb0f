"""Bucketed prefix offsets and global positions equal direct computations."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from hearthbook.functions.ids import global_positions, prefix_offsets

keys = st.lists(st.integers(-10**15, 10**15), min_size=1, max_size=60, unique=True)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(keys=keys, weights=st.lists(st.integers(0, 9), min_size=60, max_size=60),
       per_bucket=st.integers(1, 25))
def test_prefix_offsets(spark, keys, weights, per_bucket):
    rows = [(k, w) for k, w in zip(keys, weights)]
    df = spark.createDataFrame(rows, "k long, w long").repartition(3)
    got = {r.k: (r.rank_before, r.w_before) for r in
           prefix_offsets(df, "k", {"w": "w"}, rows_per_bucket=per_bucket).collect()}
    want, rank, total = {}, 0, 0
    for k, w in sorted(rows):
        want[k] = (rank, total)
        rank += 1
        total += w
    assert got == want


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(names=st.lists(st.one_of(st.none(), st.text(alphabet="aAbB é", max_size=4)),
                      min_size=1, max_size=40))
def test_global_positions(spark, names):
    rows = [(i, n) for i, n in enumerate(names)]
    df = spark.createDataFrame(rows, "id long, name string").repartition(4)
    got = {r.id: r.position for r in
           global_positions(df, [F.col("name").asc_nulls_last(), F.col("id")]).collect()}
    order = sorted(rows, key=lambda r: (r[1] is None, (r[1] or "").encode(), r[0]))
    assert got == {r[0]: i + 1 for i, r in enumerate(order)}
