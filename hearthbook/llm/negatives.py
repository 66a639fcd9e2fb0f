"""Hard negatives: rows of another label that score just below an anchor's positives.

Each vector has a code, the signs of its components after a rotation, and the cosine
between code and vector.  Counting the bits that a code shares with a query estimates the
score, and by Cauchy-Schwarz the part of the vector that the code misses can change it
only so much.  Only rows whose interval may reach the result are scored exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import pick, saved

#: Rows that queries are compared with at once, and the least when there are tasks to spare.
BLOCK_ROWS = 16384
LEAST_ROWS = 2048
#: Bits for each component of a rotated query.
QUERY_BITS = 6

_CODED = "vec_id long, label string, anchor boolean, vector binary, code binary, alignment double"


def hard_negatives(rows: DataFrame, positives: int = 5, negatives: int = 10, least_percent: int = 30,
                   most_percent: int = 90, scale: float = 256, anchor_col: str = "anchor", id_col: str = "vec_id",
                   vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id`` and both scores.

    Components become ``floor(scale * x)``, and a score is the integer inner product with
    the anchor.  Higher scores come first, then smaller ids.  An anchor, a row whose
    ``anchor_col`` is true, has the first ``positives`` other rows of its label.  For each, the
    first ``negatives`` rows of other labels follow whose score is at least
    ``least_percent`` and at most ``most_percent`` of the positive's, if there are any.

    Rows without id or label take no part, nor do vectors that are null, empty or too
    long for 64-bit scores, or that have null or non-finite components.  Vectors of
    different dimension are not compared.  Of rows that share an id, one counts: the least by
    label and vector.
    """
    rows = pick(rows, vec_id=id_col, label=label_col, anchor=anchor_col, vector=vector_col).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
        F.coalesce(F.col("anchor").cast("boolean"), F.lit(False)).alias("anchor"),
        F.col("vector").cast("array<double>").alias("vector"))

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _coded(batch, scale)

    least = F.min(F.struct("label", "vector", "code", "alignment", "anchor")).alias("row")
    kept = (rows.where("vec_id is not null and label is not null").mapInArrow(coded, _CODED)
            .groupBy("vec_id").agg(least).select("vec_id", "row.*"))
    kept = saved(kept, "coded-vectors")
    anchors = kept.where("anchor").select("vec_id", "label", "vector")
    first = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    found = _search(kept, anchors, lambda block, asked: _positives(block, asked, positives),
                    "anchor_id long, positive_id long, positive_score long")
    found = saved(found.withColumn("place", F.row_number().over(first)).where(F.col("place") <= positives), "positives")

    pair = F.struct("positive_id", "positive_score")
    asked = anchors.join(found.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(pair).alias("wanted")), "vec_id")
    near = _search(kept, asked, lambda block, rows: _negatives(block, rows, negatives, least_percent, most_percent),
                   "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    first = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return near.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _coded(batch: pa.RecordBatch, scale: float) -> Iterator[pa.RecordBatch]:
    vectors = batch.column("vector")
    sizes = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    for size in np.unique(sizes[sizes > 0]).tolist():
        row = np.flatnonzero(sizes == size)
        points = vectors.take(pa.array(row)).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
        with np.errstate(over="ignore", invalid="ignore"):
            points = np.floor(scale * points)  # null is not a number here
            usable = (points ** 2).sum(1) < 2.0 ** 62
        row, points = pa.array(row[usable]), points[usable]
        turned = rotate(points)
        length = np.sqrt((turned ** 2).sum(1))
        alignment = np.abs(turned).sum(1) / np.maximum(length, 1e-300) / np.sqrt(turned.shape[1])
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c).take(row) for c in ("vec_id", "label", "anchor")), _binary(points.astype("<i4")),
             _binary(np.packbits(turned > 0, axis=1)), pa.array(alignment)],
            ["vec_id", "label", "anchor", "vector", "code", "alignment"])


def _binary(matrix: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in matrix], pa.binary())


def rotate(points: np.ndarray) -> np.ndarray:
    """The points after two rounds of random signs and a Hadamard matrix, padded to whole 64-bit words."""
    size = 1 << max(6, (points.shape[1] - 1).bit_length())
    out = np.zeros((len(points), size))
    out[:, :points.shape[1]] = points
    signs = np.random.default_rng(13).choice([-1.0, 1.0], (2, size))
    for sign in signs:
        out *= sign
        width = 1
        while width < size:
            pairs = out.reshape(len(points), -1, 2, width)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(-1, size)
            width *= 2
    return out / size


def _search(rows: DataFrame, asked: DataFrame, search: Callable[[Block, dict], tuple], schema: str) -> DataFrame:
    """What ``search`` finds for each of the rows ``asked`` in each block of ``rows``."""
    number = rows.count()
    blocks = max(1, -(-number // BLOCK_ROWS), min(rows.sparkSession.sparkContext.defaultParallelism, -(-number // LEAST_ROWS)))
    dealt = rows.drop("anchor").withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    every = asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    both = dealt.withColumn("asks", F.lit(False)).unionByName(every.withColumn("asks", F.lit(True)), allowMissingColumns=True)
    kinds = pa.schema([(part.split()[0], pa.int64()) for part in schema.split(", ")])

    def per_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        block, number = None, None
        for batch in batches:
            key = 2 * batch.column("block").to_numpy() + batch.column("asks").to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(key[1:] != key[:-1]) + 1).tolist(), len(key)]
            for start, end in zip(cuts[:-1], cuts[1:]):
                if start == end:
                    continue
                part, own, asks = batch.slice(start, end - start), key[start] // 2, key[start] % 2
                if own != number:
                    held, block, number = [], None, own
                if not asks:
                    held.append(part)
                elif held or block:
                    if held:
                        block, held = Block(pa.Table.from_batches(held)), []
                    found = [search(block, row) for row in part.to_pylist()]
                    columns = map(np.concatenate, zip(*found))
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], schema=kinds)

    return (both.repartition(blocks, "block").sortWithinPartitions("block", "asks").mapInArrow(per_partition, schema))


class Block:
    """Rows to compare queries with, by the length of their vectors."""

    def __init__(self, rows: pa.Table):
        self.by_size = {}
        vectors, labels = rows.column("vector").to_pylist(), rows.column("label").to_pylist()
        sizes = np.fromiter(map(len, vectors), np.int64, len(vectors))
        for size in np.unique(sizes).tolist():
            own = np.flatnonzero(sizes == size)
            self.by_size[size] = _Vectors(
                rows.column("vec_id").to_numpy()[own], np.array([labels[i] for i in own], object),
                np.frombuffer(b"".join(vectors[i] for i in own), "<i4").reshape(len(own), -1),
                np.frombuffer(b"".join(rows.column("code").take(pa.array(own)).to_pylist()), np.uint64).reshape(len(own), -1),
                rows.column("alignment").to_numpy()[own])


class _Vectors:
    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, codes: np.ndarray, alignment: np.ndarray):
        self.ids, self.labels, self.codes = ids, labels, codes
        self.vectors = vectors.astype(float)
        self.length = np.sqrt((self.vectors ** 2).sum(1))
        self.known = self.length * alignment
        self.missed = self.length * np.sqrt(np.maximum(0, 1 - alignment ** 2))

    def intervals(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bounds of each row's inner product with the query."""
        turned, length = rotate(query[None])[0], np.sqrt((query ** 2).sum())
        low = turned.min()
        step = (turned.max() - low) / ((1 << QUERY_BITS) - 1) or 1.0
        whole = np.rint((turned - low) / step).astype(int)
        # The first plane has all bits, for what every component has at least.
        planes = np.stack([np.ones(len(turned), bool), *(whole >> bit & 1 for bit in range(QUERY_BITS))])
        weights = np.array([low, *(step * (1 << bit) for bit in range(QUERY_BITS))])
        planes = np.packbits(planes.astype(bool), axis=1).view(np.uint64)
        shared = weights @ np.stack([np.bitwise_count(self.codes & plane).sum(1) for plane in planes])
        rounded = low + step * whole
        root = np.sqrt(len(turned))
        # Inner product of the query and the code as a vector of length 1, and how far off it may be.
        along = (2 * shared - rounded.sum()) / root
        off = np.abs(turned - rounded).sum() / root + 1e-9 * length
        across = np.sqrt(np.maximum(0, length ** 2 - np.maximum(0, np.abs(along) - off) ** 2))
        middle, spread = self.known * along, self.known * off + self.missed * across + 1e-9 * self.length * length
        return middle - spread, middle + spread

    def scores(self, at: np.ndarray, query: np.ndarray) -> np.ndarray:
        length = np.sqrt((query ** 2).sum())
        if self.length.max(initial=0) * length < 2 ** 53:  # no partial sum is larger, so all are exact
            return (self.vectors[at] @ query).astype(np.int64)
        return self.vectors[at].astype(np.int64) @ query.astype(np.int64)


def _positives(block: Block, asked: dict, most: int) -> tuple[np.ndarray, ...]:
    """Anchor, row and score of the first ``most`` rows of the anchor's label."""
    query = np.frombuffer(asked["vector"], "<i4").astype(float)
    rows = block.by_size.get(len(asked["vector"]))
    if rows is None:
        return _nothing(3)
    fit = (rows.labels == asked["label"]) & (rows.ids != asked["vec_id"])
    at, score = _first(rows, fit, rows.intervals(query), query, most)
    return np.full(len(at), asked["vec_id"]), rows.ids[at], score


def _negatives(block: Block, asked: dict, most: int, least_percent: int, most_percent: int) -> tuple[np.ndarray, ...]:
    """Anchor, positive, row and both scores of the first ``most`` rows of other labels in range."""
    query = np.frombuffer(asked["vector"], "<i4").astype(float)
    rows = block.by_size.get(len(asked["vector"]))
    if rows is None:
        return _nothing(5)
    other, intervals, found = rows.labels != asked["label"], rows.intervals(query), []
    for positive in asked["wanted"]:
        bound = positive["positive_score"]
        least, top = -(-least_percent * bound // 100), most_percent * bound // 100
        at, score = _first(rows, other, intervals, query, most, least, top)
        found.append((np.full(len(at), asked["vec_id"]), np.full(len(at), positive["positive_id"]), rows.ids[at],
                      np.full(len(at), bound), score))
    return tuple(map(np.concatenate, zip(*found)))


def _first(rows: _Vectors, fit: np.ndarray, intervals: tuple[np.ndarray, np.ndarray], query: np.ndarray, most: int,
           least: float = -np.inf, top: float = np.inf) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the ``most`` best rows that fit and score from ``least`` to ``top``."""
    low, high = intervals
    at = np.flatnonzero(fit & (high >= least) & (low <= top))
    # The rows with the best estimates set a bar that others have to be able to reach.
    likely = at[low[at] + high[at] <= 2 * top]
    if len(likely) > 4 * most:
        likely = likely[np.argpartition(low[likely] + high[likely], -4 * most)[-4 * most:]]
    score = rows.scores(likely, query)
    score = score[(score >= least) & (score <= top)]
    if len(score) >= most:
        at = at[high[at] >= np.partition(score, -most)[-most]]
    score = rows.scores(at, query)
    within = np.flatnonzero((score >= least) & (score <= top))
    best = within[np.lexsort((rows.ids[at[within]], -score[within]))[:most]]
    return at[best], score[best]


def _nothing(columns: int) -> tuple[np.ndarray, ...]:
    return (np.zeros(0, np.int64),) * columns
