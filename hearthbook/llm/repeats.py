"""Remove passages that documents share or repeat, by content-defined chunks.

A rolling hash over the last few bytes decides where a text is cut, so a passage is
cut alike wherever it stands, and an insertion moves no cut behind it.  Chunks with
equal digests are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import pick, saved, text_blocks, text_bytes

#: Bytes that the rolling hash looks at, a power of two.
HASH_BYTES = 8
#: One in so many places between words is a cut: about 32 bytes of text to a chunk.
WORDS_PER_CUT = 5
#: Text that is cut at once; a task needs some 60 times as much memory.
BLOCK_BYTES = 1 << 19

_GEAR = np.random.default_rng(7).integers(0, 1 << 32, 256, np.uint32)
_LETTER = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])

_SPANS = "array<struct<start:int,end:int>>"


def remove_repeats(docs: DataFrame, min_bytes: int = 128, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """The documents with each repeated passage left in one place, and ``removed``.

    A chunk stays in the document of the smallest id that has it, at its first place
    there.  Elsewhere, runs of such chunks of ``min_bytes`` or more are cut out of the text;
    ``removed`` has their spans in the old text, in code points.  Shorter runs stay.  The
    words before the first cut in a passage and after its last one belong to chunks with
    other text, so they stay too; of passages of 40 words, some 95 % are found, and of
    51 words more than 99 %.  A document whose whole text stands elsewhere keeps its row
    with an empty text.

    All columns are kept, but a column named ``removed`` is replaced.  Rows without id or
    text, and texts without words, come back as they are.  Rows that share id and text
    count as one document.
    """
    rest = [c for c in docs.columns if c.lower() != "removed"]
    rows = pick(docs, **{c: c for c in rest})
    plain = pick(docs, doc_id=id_col, text=text_col).where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    pieces = plain.withColumn("version", F.xxhash64("text")).mapInArrow(
        _chunks, "doc_id long, version long, digest long, place long, again boolean")
    document = F.struct("doc_id", "version")
    # All pieces of a digest but those of its first document are repeats, and so are later ones within a document.
    shared = saved(pieces.groupBy("digest").agg(F.min(document).alias("first"), F.count("*").alias("places"))
                   .where("places > 1").drop("places"), "shared-chunks")
    cuts = (pieces.join(shared, "digest").where((document > F.col("first")) | F.col("again"))
            .groupBy("doc_id", "version").agg(F.sort_array(F.collect_set("place")).alias("_cuts"))
            .withColumnsRenamed({"doc_id": "_id", "version": "_version"}))
    same = F.expr(f"cast(`{id_col}` as long) = _id and xxhash64(cast(`{text_col}` as string)) = _version")
    hit = rows.join(cuts, same, "left").drop("_id", "_version")
    schema = rows.withColumn("removed", F.lit(None).cast(_SPANS)).schema

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = batch.column(text_col), [[] for _ in range(batch.num_rows)]
            found = np.flatnonzero(batch.column("_cuts").is_valid().to_numpy(zero_copy_only=False))
            if len(found):
                texts = texts.to_pylist()
                for row in found.tolist():
                    if texts[row] is not None:
                        texts[row], spans[row] = _without(texts[row], batch.column("_cuts")[row].values.to_numpy(), min_bytes)
                texts = pa.array(texts, pa.string())
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays(
                [*(texts if c == text_col else batch.column(c) for c in rest), pa.array(spans, kind)], schema.names)

    return hit.mapInArrow(per_batch, schema)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each chunk's digest and place (start and length in one number), and whether the text has it before."""
    for batch in text_blocks(batches, block_bytes=BLOCK_BYTES):
        raw, rows = text_bytes(batch.column("text"))
        start = cut_points(raw, rows)
        length = np.diff(np.r_[start, len(raw)])
        view, digest = memoryview(raw), xxhash.xxh3_64_intdigest
        digests = np.fromiter((digest(view[s:s + n]) for s, n in zip(start.tolist(), length.tolist())),
                              np.uint64, len(start))
        row = np.searchsorted(rows, start, "right") - 1
        order = np.lexsort((digests, row))  # keeps the order of the places
        again = np.zeros(len(order), bool)
        again[order[1:]] = (np.diff(row[order]) == 0) & (np.diff(digests[order]) == 0)
        at = pa.array(row)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(at), batch.column("version").take(at), pa.array(digests.view(np.int64)),
             pa.array((start - rows[row] << 32) + length), pa.array(again)],
            ["doc_id", "version", "digest", "place", "again"])


def cut_points(raw: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Where the chunks of all texts start; ``rows`` has the texts' own offsets in ``raw``."""
    gear = _GEAR[raw]
    width = 1
    while width < HASH_BYTES:  # gear[i] covers the bytes up to i; twice as many after each turn
        gear[width:] += gear[:-width] << np.uint32(width)
        width *= 2
    # Between words, or before a character of three bytes or more: those scripts use few spaces.
    between = ~_LETTER[raw[:-1]] & (raw[1:] != 32) | (raw[1:] >= 0xE0)
    cut = np.zeros(len(raw) + 1, bool)
    cut[1:-1] = between & (gear[:-1] < (1 << 32) // WORDS_PER_CUT)
    for skip in range(1, HASH_BYTES):  # the hash must not depend on the text before
        cut[np.minimum(rows[:-1] + skip, len(raw))] = False
    cut[rows] = True
    cut[len(raw)] = False
    return np.flatnonzero(cut)


def _without(text: str, places: np.ndarray, min_bytes: int) -> tuple[str, list[dict]]:
    """The text without runs of adjacent chunks, and their spans in it."""
    raw, kept, spans, done, chars = text.encode(), [], [], 0, 0
    start, end = places >> 32, (places >> 32) + (places & 0xFFFFFFFF)
    first = np.flatnonzero(np.r_[True, start[1:] != end[:-1]])
    for begin, end in zip(start[first].tolist(), end[np.r_[first[1:], len(end)] - 1].tolist()):
        if end - begin >= min_bytes:
            before, gone = raw[done:begin].decode(), raw[begin:end].decode()
            kept.append(before)
            spans.append({"start": chars + len(before), "end": chars + len(before) + len(gone)})
            done, chars = end, spans[-1]["end"]
    return "".join(kept) + raw[done:].decode(), spans
