"""Intermediate tables that several outputs of a job read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hearthbook.session import scratch_path


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written below the shared checkpoint folder and read again.

    Later steps read the rows instead of making them anew, also after a lost executor.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
