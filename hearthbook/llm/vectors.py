"""Near-duplicate embeddings by cosine; a spherical k-means tells which vectors need no comparison."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.groups import components
from .common import block_pairs, pick, saved, text_bytes, whole_groups

#: Vectors that the centres are fitted on; they steer the comparisons, not their results.
SAMPLE_VECTORS = 20_000
#: Vectors a cell should hold, and the most cells.
CELL_VECTORS = 8192
MAX_CELLS = 256
#: Each row is shipped once per block of its label.  So a label is cut into MOST_BLOCKS at
#: most, which grow with it, and into more only when a block would exceed BLOCK_BYTES.
BLOCK_ROWS = 2048
MOST_BLOCKS = 3
BLOCK_BYTES = 1 << 25
#: Rows compared with others at once, and the cosines held for them.
TILE_ROWS = 1024
TILE_COSINES = 1 << 22
#: Pairs computed in double precision at once.
EXACT_PAIRS = 1 << 16


def near_vectors(rows: DataFrame, threshold: float = 0.93, id_col: str = "vec_id",
                 vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Links between vectors of one label with a cosine of ``threshold`` or more.

    Returns ``vec_id``, ``n_links`` (other rows linked directly), ``component_id``
    (the smallest id that links reach) and ``kept`` (whether the row is that one).

    Rows without a label link with nothing, nor do vectors that are null, empty,
    zero or hold null or non-finite components, nor vectors of different length.
    Equal vectors are compared once, as one.  ``threshold`` must be above 0.
    """
    rows = pick(rows, vec_id=id_col, vector=vector_col, label=label_col)
    # Single-precision components are kept as they are, at half the bytes.
    single = rows.schema["vector"].dataType.simpleString() == "array<float>"
    vectors = saved(_vectors(rows, single), "vectors")
    distinct = saved(vectors.where("content is not null and vec_id is not null").groupBy("content").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.min("row").alias("first_row")),
        "distinct-vectors")
    near = saved(_near_nodes(vectors, distinct, threshold, single), "near-vectors")
    links = near.groupBy("node").agg(F.sum("links").alias("links"))
    linked = components(near.select(F.col("node").alias("a"), F.col("root").alias("b")))
    named = (distinct.select("content", "node", "copies").join(links, "node", "left")
             .join(linked, "node", "left")
             .select("content", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component_id")))
    return (vectors.select("vec_id", "content").join(named, "content", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))))


def _vectors(rows: DataFrame, single: bool) -> DataFrame:
    """``vec_id``, ``label``, ``vector`` (as bytes), ``content`` (a digest of its label and
    direction, null if it links with nothing) and ``row``, a number of the row's own."""
    rows = rows.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
        F.col("vector").cast("array<float>" if single else "array<double>").alias("vector"))

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, digests = [], []
            for label, vector in zip(batch.column("label").to_pylist(), batch.column("vector")):
                unit = None
                if label is not None and vector.is_valid and len(vector.values) and not vector.values.null_count:
                    unit = _unit(vector.values.to_numpy().astype(float))
                kept.append(unit and vector.values.to_numpy().tobytes())
                digests.append(unit and xxhash.xxh3_128_digest(unit + label.encode()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array(kept, pa.binary()),
                 pa.array(digests, pa.binary())], ["vec_id", "label", "vector", "content"])

    return rows.mapInArrow(per_batch, "vec_id long, label string, vector binary, content binary") \
        .withColumn("row", F.monotonically_increasing_id())


def _unit(vector: np.ndarray) -> bytes | None:
    most = np.abs(vector).max()
    if not np.isfinite(most) or not most:
        return None
    vector = vector / most
    return (vector / np.sqrt(vector @ vector) + 0.0).tobytes()  # + 0.0 turns -0.0 into 0.0


def _units(vectors: pa.Array, single: bool) -> np.ndarray:
    """Vectors of one length, at length 1 and in double precision."""
    points = text_bytes(vectors)[0].view(np.float32 if single else np.float64).reshape(len(vectors), -1).astype(float)
    points /= np.abs(points).max(1, keepdims=True)
    points /= np.sqrt(np.einsum("ij,ij->i", points, points))[:, None]
    return points


def _near_nodes(vectors: DataFrame, distinct: DataFrame, threshold: float, single: bool) -> DataFrame:
    """``node``, ``links`` found in one comparison of two blocks, and a ``root`` they connect it with."""
    usable = vectors.where("content is not null and vec_id is not null")
    count, longest = usable.agg(F.count("*"), F.max(F.length("vector"))).first()
    centres = fit_centres(usable, count, single)
    # Only vectors with copies are looked up, so that the others stay where they are.
    repeated = saved(distinct.where("copies > 1"), "repeated-vectors")
    placed = (usable.join(repeated, "content", "left").where("first_row is null or first_row = row")
              .select(F.coalesce("node", "vec_id").alias("node"), F.coalesce("copies", F.lit(1)).alias("copies"),
                      F.xxhash64("label", F.length("vector")).alias("alike"), "row", "vector"))
    dealt = block_pairs(placed, "alike", "row", BLOCK_ROWS, MOST_BLOCKS,
                        max(BLOCK_ROWS, BLOCK_BYTES // (longest or 1))).select(
        F.xxhash64("alike", "first", "second").alias("pair"), "node", "copies", "vector",
        (F.col("own") != F.col("first")).alias("late"), (F.col("first") != F.col("second")).alias("two"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "pair"):
            pair = table.column("pair").to_numpy()
            cuts = [0, *(np.flatnonzero(pair[1:] != pair[:-1]) + 1), len(pair)]
            for begin, end in zip(cuts[:-1], cuts[1:]):
                if end - begin > 1:
                    yield _compare(table.slice(begin, end - begin), threshold, centres, single)

    return (dealt.repartition("pair").sortWithinPartitions("pair")
            .mapInArrow(compare, "node long, links long, root long"))


def fit_centres(vectors: DataFrame, count: int, single: bool) -> np.ndarray:
    """Centres of a spherical k-means over a sample of at most about SAMPLE_VECTORS vectors."""
    cells = min(MAX_CELLS, -(-count // CELL_VECTORS))
    if cells < 2:
        return np.zeros((1, 0))
    sample = vectors.select("row", "vector")
    if count > SAMPLE_VECTORS:
        sample = sample.where(F.pmod(F.xxhash64("row"), F.lit(count)) < SAMPLE_VECTORS)
    found = [bytes(r["vector"]) for r in sample.collect()]
    if not found:
        return np.zeros((1, 0))
    sizes = [len(v) for v in found]
    usual = max(set(sizes), key=sizes.count)
    points = _units(pa.array(sorted(v for v in found if len(v) == usual), pa.binary()), single)
    centres = points[np.linspace(0, len(points) - 1, cells).astype(int)]
    for _ in range(10):
        home = (points @ centres.T).argmax(1)
        sums = np.stack([points[home == c].sum(0) for c in range(len(centres))])
        norm = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norm > 0, sums / np.maximum(norm, 1e-300), centres)
    return np.unique(centres, axis=0)


def cells_in_reach(units: np.ndarray, centres: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's cell, and which two cells may hold vectors as near as ``threshold``.

    The angle between two vectors is at least that between their centres, less
    the angles between each of them and its centre.
    """
    if centres.shape[1] != units.shape[1]:
        return np.zeros(len(units), np.int64), np.ones((1, 1), bool)
    score = units @ centres.T
    cell = score.argmax(1)
    radius = np.zeros(len(centres))
    np.maximum.at(radius, cell, np.arccos(np.clip(score.max(1), -1, 1)))
    apart = np.arccos(np.clip(centres @ centres.T, -1, 1))
    return cell, apart <= radius[:, None] + radius + np.arccos(min(threshold, 1)) + 1e-6


def _compare(rows: pa.Table, threshold: float, centres: np.ndarray, single: bool) -> pa.RecordBatch:
    """All links within a block, or between two."""
    units = _units(rows.column("vector").combine_chunks(), single)
    cell, reach = cells_in_reach(units, centres, threshold)
    late = rows.column("late").to_numpy().astype(bool)
    order = np.lexsort((cell, late))
    units, cell = units[order], cell[order]
    node, copies = (rows.column(c).to_numpy()[order] for c in ("node", "copies"))
    small = units.astype(np.float32)
    doubt = (units.shape[1] + 8) * 2.0 ** -23  # more than single precision may be off by
    two = rows.column("two")[0].as_py()
    split = int((~late).sum())
    links, root = np.zeros(len(node), np.int64), np.arange(len(node))
    starts = np.flatnonzero(np.r_[True, cell[1:split] != cell[:split - 1]]) if split else []
    for start, stop in zip(starts, [*starts[1:], split]):
        for begin in range(start, stop, TILE_ROWS):
            end = min(begin + TILE_ROWS, stop)
            first = split if two else begin
            others = first + np.flatnonzero(reach[cell[begin]][cell[first:]])
            step = TILE_COSINES // (end - begin)
            for part in (others[i:i + step] for i in range(0, len(others), step)):
                cosine = (small[begin:end] @ small[part].T).ravel()
                near = np.flatnonzero(cosine >= threshold - doubt)
                a, b = begin + near // len(part), part[near % len(part)]
                linked = (cosine[near] >= threshold + doubt) & (two | (a < b))
                unsure = np.flatnonzero((cosine[near] < threshold + doubt) & (two | (a < b)))
                for i in np.split(unsure, range(EXACT_PAIRS, len(unsure), EXACT_PAIRS)):
                    linked[i] = np.einsum("ij,ij->i", units[a[i]], units[b[i]]) >= threshold
                a, b = a[linked], b[linked]
                links += np.bincount(a, copies[b], len(node)).astype(np.int64)
                links += np.bincount(b, copies[a], len(node)).astype(np.int64)
                _join(root, a, b)
    found = links > 0
    return pa.RecordBatch.from_arrays([pa.array(node[found]), pa.array(links[found]),
                                       pa.array(node[root[found]])], ["node", "links", "root"])


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Hang the roots of both ends of every link on the lower one until all agree."""
    while True:
        high, low = np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
        apart = high != low
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root[:] = root[root]
