"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import scratch_path


def pick(df: DataFrame, **wanted: str) -> DataFrame:
    """The columns named in ``wanted``, under its keys, and no others.

    A name is matched exactly first, so that columns which differ only in case
    don't clash.
    """
    position = {}
    for target, name in wanted.items():
        exact = [i for i, c in enumerate(df.columns) if c == name]
        loose = [i for i, c in enumerate(df.columns) if c.lower() == name.lower()]
        if not exact and not loose:
            raise ValueError(f"no column {name} in {df.columns}")
        position[target] = (exact or loose)[0]
    plain = df.toDF(*(f"_{i}" for i in range(len(df.columns))))
    return plain.select(*(F.col(f"_{i}").alias(target) for target, i in position.items()))


def documents(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``text`` of a table of documents, with their usual types."""
    return pick(df, doc_id=id_col, text=text_col).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written below the shared checkpoint folder and read again.

    It cuts the lineage: a lost executor costs no recomputation, and later steps
    that need the rows twice don't make them twice.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
                block_bytes: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with about ``block_bytes`` of text, one row at least."""
    for batch in batches:
        ends = offsets(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(ends, ends[start] + block_bytes, "right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def offsets(strings: pa.Array) -> np.ndarray:
    """Byte offsets of an Arrow string column within its data buffer."""
    if not len(strings):
        return np.zeros(1, np.int64)
    kind = np.int64 if pa.types.is_large_string(strings.type) else np.int32
    return np.frombuffer(strings.buffers()[1], kind)[
        strings.offset:strings.offset + len(strings) + 1].astype(np.int64)


def text_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of an Arrow string column, and each row's offsets in them."""
    ends = offsets(strings)
    data = strings.buffers()[2] if len(strings) else None
    raw = np.frombuffer(data, np.uint8)[ends[0]:ends[-1]] if data else np.zeros(0, np.uint8)
    return raw, ends - ends[0]


def block_pairs(rows: DataFrame, group: str, member: str, block_rows: int,
                most_blocks: int | None = None, most_rows: int | None = None) -> DataFrame:
    """Deal large groups out as pairs of blocks, so that no task compares more than two.

    ``group`` and ``member`` are long columns.  Adds ``first`` and ``second``, the
    numbers of the two blocks, and ``own``, the row's own block.  Every two rows of
    a group meet in one pair of blocks at least; a group of one block is one pair.

    Each row is repeated once per block of its group.  ``most_blocks`` bounds that: blocks
    of larger groups hold more than ``block_rows``, up to about ``most_rows``.
    """
    blocks = F.ceil(F.col("count") / block_rows)
    if most_blocks and most_rows:
        blocks = F.greatest(F.least(blocks, F.lit(most_blocks)), F.ceil(F.col("count") / most_rows))
    large = (rows.groupBy(group).count().where(F.col("count") > block_rows)
             .select(group, blocks.cast("int").alias("blocks")))
    # A group listed here has over block_rows rows, so there are few.
    dealt = rows.join(F.broadcast(large), group, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    return (dealt.withColumn("own", F.pmod(F.xxhash64(member), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("first", F.least("own", "other"))
            .withColumn("second", F.greatest("own", "other")).drop("blocks", "other"))


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rows sorted by ``key``, cut only between groups of equal keys."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        change = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if held and held[-1].column(key)[-1].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        if len(change):
            cut = int(change[-1])
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = [batch.slice(cut)]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)
