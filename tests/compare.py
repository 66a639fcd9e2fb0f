"""Row-set comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb


def duck_connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 6) if not math.isnan(v) else "nan"
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_arrow(table) -> list[tuple]:
    cols = table.column_names
    return [tuple(_norm(r[c]) for c in cols) for r in table.to_pylist()]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    t = df.toArrow()
    return t.column_names, rows_of_arrow(t)


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    t = con.sql(sql).to_arrow_table()
    return t.column_names, rows_of_arrow(t)


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def diff(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """None when both results hold the same rows (order ignored), else a report."""
    s_cols, s = spark_rows(spark_df)
    d_cols, d = duck_rows(con, sql)
    if s_cols != d_cols:
        return f"columns differ: spark {s_cols} vs duckdb {d_cols}"
    s_sorted = sorted(s, key=_key)
    d_sorted = sorted(d, key=_key)
    if s_sorted == d_sorted:
        return None
    from collections import Counter
    cs, cd = Counter(s), Counter(d)
    only_s = list((cs - cd).elements())[:limit]
    only_d = list((cd - cs).elements())[:limit]
    return (f"rows differ: spark {len(s)} vs duckdb {len(d)}\n"
            f"  only in spark: {only_s}\n  only in duckdb: {only_d}")
