"""Near-duplicates by SimHash fingerprints that differ in few bits.

Fingerprints are compared by the general pigeonhole principle.  The bits are cut
into parts, each with a threshold of its own; if the thresholds add up to the
allowed distance minus the number of parts plus one, two fingerprints within the
distance agree up to the threshold in one part at least.  Bits that go together
share a part, and dynamic programming over estimated candidate counts deals the
thresholds out.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.groups import components
from .common import block_pairs, documents, saved, text_blocks, whole_groups

BITS = 64
SEED = 42
#: Rows of one bucket that are compared in one piece.
BLOCK_ROWS = 8192
#: Cost of a probe row relative to the comparison of one candidate pair.
PROBE_COST = 50.0


def fingerprints(docs: DataFrame, shingle_words: int = 4, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a long holding 64 bits) of every document.

    Words are runs without ASCII white space, with A-Z in lower case.  Each
    shingle, repeats included, votes with the bits of its XXH64; a bit is set when
    over half the shingles set it.  Fewer words than a shingle make one shingle;
    null, empty and blank texts have fingerprint zero.
    """
    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            found = [_fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle_words)
                     for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.array(found, np.uint64).view(np.int64))],
                ["doc_id", "fingerprint"])

    return documents(docs, id_col, text_col).mapInArrow(per_batch, "doc_id long, fingerprint long")


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], SEED) for s, e in
                       zip(starts, ends[min(shingle_words, len(words)) - 1:].tolist())], np.uint64)
    votes = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 255):  # 255 votes fit a byte
        part = hashes[at:at + 255].view(np.uint8).reshape(-1, 8)
        votes += np.add.reduce(np.unpackbits(part, axis=1, bitorder="little"), axis=0, dtype=np.uint8)
    return int.from_bytes(np.packbits(votes * 2 > len(hashes), bitorder="little").tobytes(), "little")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every document.

    Documents whose fingerprints differ in ``max_bits`` or fewer bits are linked;
    the component is the smallest id that links reach.  Documents of equal
    fingerprint are compared once, as one.  A row without an id joins its group
    but never names it; an empty table gives an empty result.
    """
    rows = saved(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    distinct = saved(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct")
    linked = components(fingerprint_links(distinct.where("node is not null"), max_bits))
    named = (distinct.join(linked, "node", "left")
             .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return rows.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def fingerprint_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` between ``node`` rows, enough to connect all that are near.

    A link that two rows of a bucket already have through others is left out.
    """
    probes = [_probes(*part) for part in enumerate(bit_parts(*bit_moments(distinct), max_bits))]
    rows = distinct.select("node", "fingerprint", F.explode(F.concat(*probes)).alias("p"))
    dealt = block_pairs(rows.select("node", "fingerprint", "p.*"), "bucket", "fingerprint", BLOCK_ROWS)
    dealt = dealt.select(F.xxhash64("bucket", "first", "second").alias("pair"), "guest", "node", "fingerprint")

    def per_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "pair"):
            rows = {name: np.ascontiguousarray(table.column(name).to_numpy()) for name in table.column_names}
            for a, b in _near(rows["pair"], rows["guest"], rows["fingerprint"].view(np.uint64), max_bits):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows["node"][a]), pa.array(rows["node"][b])], ["a", "b"])

    return (dealt.repartition("pair").sortWithinPartitions("pair", "guest")
            .mapInArrow(per_partition, "a long, b long").distinct())


def _probes(part: int, cut: tuple[int, list[int], int]) -> Column:
    """Buckets of a fingerprint in one part: its own, and as a guest all within the threshold."""
    mask, bits, radius = cut
    flips = [0, *(sum(1 << b for b in some) for n in range(1, radius + 1) for some in combinations(bits, n))]
    value = F.col("fingerprint").bitwiseAND(F.lit(_signed(mask)))
    return F.transform(
        F.array(*(F.lit(_signed(flip)) for flip in flips)),
        lambda flip: F.struct(F.xxhash64(F.lit(part), value.bitwiseXOR(flip)).alias("bucket"),
                              (flip != 0).alias("guest")))


def _near(pair: np.ndarray, guest: np.ndarray, value: np.ndarray,
          max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Compare the rows of every group with its hosts, one host of each group at a time.

    Hosts come first in a group.  Guests are not compared with each other: each
    meets them as a host elsewhere.
    """
    start = np.flatnonzero(np.r_[True, pair[1:] != pair[:-1]])
    size = np.diff(np.r_[start, len(pair)])
    begin = np.repeat(start, size)
    place = np.arange(len(pair)) - begin
    hosts = np.repeat(np.add.reduceat(~guest.astype(bool), start, dtype=np.int64), size)
    known = np.arange(len(pair))  # a row that links already connect it with
    turn = 0
    live = np.flatnonzero((place > 0) & (hosts > 0))
    while len(live):
        host = begin[live] + turn
        near = np.bitwise_count(value[live] ^ value[host]) <= max_bits
        a, b = live[near], host[near]
        new = known[a] != known[b]
        if new.any():
            a, b = a[new], b[new]
            yield a, b
            known[a] = known[b]
        turn += 1
        live = live[(place[live] > turn) & (hosts[live] > turn)]


def bit_moments(distinct: DataFrame) -> tuple[int, np.ndarray]:
    """How many fingerprints there are, and for each two bits how many set both."""
    def per_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS + 1, BITS + 1))
        for batch in batches:
            raw = np.ascontiguousarray(batch.column("fingerprint").to_numpy()).view(np.uint8)
            bits = np.unpackbits(raw.reshape(-1, 8), axis=1, bitorder="little")
            bits = np.c_[bits, np.ones(len(bits))].astype(np.float32)
            total += bits.T @ bits
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "both"])

    rows = (distinct.select("fingerprint").mapInArrow(per_partition, "cell long, both double")
            .groupBy("cell").agg(F.sum("both").alias("both")).collect())
    moments = np.zeros((BITS + 1) ** 2)
    for row in rows:
        moments[row["cell"]] = row["both"]
    moments = moments.reshape(BITS + 1, BITS + 1)
    return int(moments[-1, -1]), moments[:-1, :-1]


def bit_parts(count: int, moments: np.ndarray, max_bits: int) -> list[tuple[int, list[int], int]]:
    """Mask, bits and threshold of every part to probe, at the least estimated cost."""
    share = np.diag(moments) / max(count, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs((moments / max(count, 1) - np.outer(share, share)) / np.outer(spread, spread))
    np.fill_diagonal(related, 0)
    order = [int(related.sum(0).argmax())]
    while len(order) < BITS:  # the bit that goes best with the last few comes next
        rest = [b for b in range(BITS) if b not in order]
        order.append(max(rest, key=lambda b: related[b, order[-4:]].sum()))
    best: tuple[float, list] = (np.inf, [])
    for parts in range(max(1, (max_bits + 3) // 3), max_bits + 2):
        cut = [sorted(map(int, p)) for p in np.array_split(np.array(order), parts)]
        cost = [[0.0, *(_cost(count, share[bits], radius) for radius in range(3))] for bits in cut]
        # cheapest[s]: cost and thresholds of the parts so far, with s = sum of (threshold + 1)
        cheapest: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for of_part in cost:
            step: dict[int, tuple[float, list[int]]] = {}
            for used, (spent, radii) in cheapest.items():
                for more, price in enumerate(of_part):
                    if used + more <= max_bits + 1 and spent + price < step.get(used + more, (np.inf,))[0]:
                        step[used + more] = (spent + price, [*radii, more - 1])
            cheapest = step
        if max_bits + 1 in cheapest and cheapest[max_bits + 1][0] < best[0]:
            spent, radii = cheapest[max_bits + 1]
            best = (spent, [(sum(1 << b for b in bits), bits, r) for bits, r in zip(cut, radii) if r >= 0])
    return best[1]


def _cost(count: int, share: np.ndarray, radius: int) -> float:
    """Estimated cost of probing a part: its rows, and the pairs that agree up to ``radius``."""
    differing = np.zeros(radius + 1)  # chance that so many bits differ between two fingerprints
    differing[0] = 1
    for p in 2 * share * (1 - share):
        differing[1:] = differing[1:] * (1 - p) + differing[:-1] * p
        differing[0] *= 1 - p
    rows = count * sum(comb(len(share), n) for n in range(radius + 1))
    return rows * PROBE_COST + count ** 2 / 2 * float(differing.sum())


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits
