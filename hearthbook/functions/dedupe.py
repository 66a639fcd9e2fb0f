"""Dropping repeated deliveries of requests.

A request log may deliver a request more than once; every delivery of one
``seq`` is the same row.  Whole-row ``distinct()`` therefore keeps one row
per ``seq`` and runs as a hash aggregate, while a keyed ``dropDuplicates``
would need a sort-based aggregate to carry the nested ``items`` array.
Streams of stock moves and updates keep a keyed ``dropDuplicates(["seq"])``,
whose state holds only seqs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def drop_repeats(requests: DataFrame, partitioned: bool = False) -> DataFrame:
    """One row per request: repeated deliveries (identical rows) count once.

    The rows are first hash-partitioned by ``seq`` (copies meet in one task,
    and only the key is hashed), then deduplicated inside each partition.
    Pass ``partitioned=True`` when the input is already clustered by ``seq``
    or by a function of it.
    """
    if not partitioned:
        requests = requests.repartition("seq")
    return requests.distinct()
