"""The bucketed previous-value scan equals a per-key sequential scan."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from hearthbook.functions.scans import previous_value

rows = st.lists(st.tuples(st.integers(1, 3), st.one_of(st.none(), st.integers(-50, 50))),
                min_size=1, max_size=80)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=rows, per_bucket=st.integers(1, 20))
def test_matches_sequential_scan(spark, rows, per_bucket):
    data = [(seq * 7 + 3, key, val) for seq, (key, val) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, key long, val long")
    got = {r.seq: r.prev for r in
           previous_value(df, "key", "seq", "val", "prev", rows_per_bucket=per_bucket).collect()}
    last, want = {}, {}
    for seq, key, val in data:
        want[seq] = last.get(key)
        if val is not None:
            last[key] = val
    assert got == want
