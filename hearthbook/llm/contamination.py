"""Find benchmark passages in documents by Wu-Manber multi-pattern search over words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import documents, pick, saved, text_blocks, text_bytes

#: Text of the items searched for in one pass; more items take more passes.
PASS_BYTES = 16 << 20
#: Positions that one cursor walks through; cursors advance together.
STRETCH = 512

# Letters A-Z in lower case; ASCII characters other than letters and digits separate words.
_FOLD = np.array([b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32
                  for b in range(256)], np.uint8)
_MIX = np.random.default_rng(11).integers(1, 2 ** 63, 256, np.uint64) | np.uint64(1)
_MIX[32] = 0


def contamination(docs: DataFrame, items: DataFrame, window: int = 10, id_col: str = "doc_id",
                  text_col: str = "text", item_col: str = "item_id",
                  item_text_col: str = "text") -> DataFrame:
    """Passages of ``items`` in every document.

    A document matches an item where ``window`` consecutive words of the item occur
    in it; an item of fewer words must occur as a whole.  Returns ``doc_id``,
    ``n_words``, ``spans`` (array of ``start``, ``end``: the word ranges covered by
    matches, merged and in order) and ``item_ids`` (array of string, sorted).

    Null and empty texts have no words and match nothing, items likewise.  The words
    of an item without an id are found, but it is not listed; items that share an id
    count as one.  Every document row gives one row.
    """
    items = pick(items, item=item_col, text=item_text_col).select(
        F.col("item").cast("string").alias("item"), F.col("text").cast("string").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, -(-size // PASS_BYTES))
    found = documents(docs, id_col, text_col).select(
        "doc_id", "text", F.lit(0).cast("long").alias("n_words"),
        F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("spans"),
        F.expr("cast(array() as array<string>)").alias("item_ids"))
    for number in range(passes):  # each pass holds a bounded share of the items
        share = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == number)
        patterns = Patterns(share.toArrow(), window)
        if number:  # so that the tables of one pass only are in memory at a time
            found = saved(found, "benchmark-pass")
        found = found.mapInArrow(patterns.search, found.schema)
    return found.drop("text")


def split_words(strings: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Folded bytes, start and end of every word, and each row's offsets in the words."""
    raw, ends = text_bytes(strings)
    folded = _FOLD[raw]
    inside = np.r_[False, folded != 32, False]
    row_start = np.zeros(len(inside), bool)
    row_start[ends] = True  # a word never runs on from one row into the next
    edge = row_start[:len(folded) + 1]
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    stops = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    return folded, starts, stops, np.searchsorted(starts, ends)


def word_hashes(folded: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word; equal words have equal hashes."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = stops - starts
    power = np.cumprod(np.full(int(lengths.max()) + 1, 0x9E3779B97F4A7C15, np.uint64))
    mixed = _MIX[folded]
    inside = np.flatnonzero(mixed)
    first = np.cumsum(lengths) - lengths
    mixed = mixed[inside] * power[np.arange(len(inside)) - np.repeat(first, lengths)]
    return np.add.reduceat(mixed, first)


class Patterns:
    """Texts of the items, each held once, with the tables of every window length."""

    def __init__(self, items: pa.Table, window: int):
        joined, hashes, sizes, counts = [], [np.zeros(0, np.uint64)], [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for batch in text_blocks(iter(items.to_batches()), block_bytes=1 << 20):
            folded, starts, stops, rows = split_words(batch.column("text"))
            raw = folded.tobytes()
            joined.append(b"".join([raw[a:b] + b" " for a, b in zip(starts.tolist(), stops.tolist())]))
            hashes.append(word_hashes(folded, starts, stops))
            sizes.append((stops - starts + 1).astype(np.int32))
            counts.append(np.diff(rows))
        self.names = items.column("item").combine_chunks()
        self.text, count = b"".join(joined), np.concatenate(counts)
        self.starts = np.r_[0, np.cumsum(np.concatenate(sizes), dtype=np.int64)]
        self.rows = np.r_[0, np.cumsum(count)]
        words, lengths = np.concatenate(hashes), np.minimum(count, window)
        self.tables = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            own = np.flatnonzero(lengths == length)
            windows = count[own] - length + 1
            first = np.repeat(self.rows[own] - np.cumsum(windows) + windows, windows) + np.arange(windows.sum())
            self.tables.append(_Table(length, words, first, self.rows[own]))

    def search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            folded, starts, stops, rows = split_words(batch.column("text"))
            hashes = word_hashes(folded, starts, stops)
            change = np.zeros(len(starts) + 1, np.int64)
            items = [set(x) for x in batch.column("item_ids").to_pylist()]
            for row, spans in enumerate(batch.column("spans").to_pylist()):
                for span in spans:
                    change[rows[row] + span["start"]] += 1
                    change[rows[row] + span["end"]] -= 1
            for table in self.tables:
                known: dict[bytes, set[str] | None] = {}  # a text repeated in the block is looked up once
                for last, place in zip(*(x.tolist() for x in table.candidates(hashes, rows))):
                    first = last - table.length + 1
                    text = b" ".join([folded[a:b].tobytes() for a, b in
                                      zip(starts[first:last + 1], stops[first:last + 1])])
                    if text not in known:
                        known[text] = self._items(table, place, text)
                    if known[text] is not None:
                        change[first] += 1
                        change[last + 1] -= 1
                        items[np.searchsorted(rows, first, "right") - 1] |= known[text]
            yield _with_hits(batch, rows, np.cumsum(change[:-1]) > 0, items)

    def _items(self, table: _Table, place: int, text: bytes) -> set[str] | None:
        """Ids of the items that hold ``text``, from its place in the table on; None if no item does."""
        end = np.searchsorted(table.keys, table.keys[place], "right")
        first = table.first[place:end]
        same = [at for at in first.tolist()
                if self.text[self.starts[at]:self.starts[at + table.length] - 1] == text]
        if not same:
            return None
        items = np.unique(np.searchsorted(self.rows, same, "right") - 1)
        return set(self.names.take(pa.array(items)).to_pylist()) - {None}


def _with_hits(batch: pa.RecordBatch, rows: np.ndarray, hit: np.ndarray,
               items: list[set[str]]) -> pa.RecordBatch:
    before = np.r_[False, hit[:-1]] if len(hit) else hit
    after = np.r_[hit[1:], False] if len(hit) else hit
    row_start = np.zeros(len(hit) + 1, bool)
    row_start[rows] = True
    begin = np.flatnonzero(hit & (~before | row_start[:-1]))
    end = np.flatnonzero(hit & (~after | row_start[1:])) + 1
    first = rows[np.searchsorted(rows, begin, "right") - 1]
    spans = pa.StructArray.from_arrays([pa.array((begin - first).astype(np.int32)),
                                        pa.array((end - first).astype(np.int32))], ["start", "end"])
    spans = pa.ListArray.from_arrays(pa.array(np.searchsorted(begin, rows).astype(np.int32)), spans)
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id"), batch.column("text"), pa.array(np.diff(rows)), spans,
         pa.array([sorted(x) for x in items], pa.list_(pa.string()))], batch.schema.names)


class _Table:
    """Wu-Manber tables for windows of one length; a block is two words, or the only one.

    ``first`` holds the first word of each window, in the order of ``keys``: the hash of
    the window's last block, which is its bucket, and within a bucket the hash of all its words.
    ``heads`` are the first words of the items.
    """

    def __init__(self, length: int, words: np.ndarray, first: np.ndarray, heads: np.ndarray):
        self.length, self.block = length, min(2, length)
        self.bits = min(24, max(12, len(first).bit_length() + 2))
        self.shift = np.full(1 << self.bits, length - self.block + 1, np.int32)
        for last in range(self.block - 1, length - 1):  # later blocks of an item end a window
            np.minimum.at(self.shift, self._slots(self._suffix(words, heads + last)), length - 1 - last)
        self.shift[self._slots(self._suffix(words, first + length - 1))] = 0
        keys = self._keys(words, first + length - 1)
        order = np.argsort(keys)
        self.keys, self.first = keys[order], first[order].astype(np.int32)

    def _suffix(self, hashes: np.ndarray, last: np.ndarray) -> np.ndarray:
        key = hashes[last]
        if self.block == 2:
            key = key + hashes[last - 1] * np.uint64(0xD6E8FEB86659FD93)
        return (key ^ (key >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)

    def _slots(self, suffix: np.ndarray) -> np.ndarray:
        return (suffix >> np.uint64(64 - self.bits)).astype(np.int64)

    def _keys(self, hashes: np.ndarray, last: np.ndarray) -> np.ndarray:
        whole = np.zeros(len(last), np.uint64)
        for back in range(self.length):
            whole = (whole + hashes[last - back]) * np.uint64(0x2545F4914F6CDD1D)
        bucket = self._suffix(hashes, last) >> np.uint64(40)
        return (bucket << np.uint64(40)) | (whole >> np.uint64(24))

    def candidates(self, hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Last words of the windows whose text is worth comparing, and their first places in the table.

        Cursors start at even distances in every row and jump as the shift table
        allows.  Where the shift is zero, the hash of the last block selects the bucket
        of windows, and the hash of all words those to compare.
        """
        begin, end = rows[:-1] + self.length - 1, rows[1:]
        stretches = np.maximum(0, -(-(end - begin) // STRETCH))
        number = np.arange(stretches.sum()) - np.repeat(np.cumsum(stretches) - stretches, stretches)
        cursor = np.repeat(begin, stretches) + number * STRETCH
        stop = np.minimum(cursor + STRETCH, np.repeat(end, stretches))
        found = []
        while len(cursor):
            shift = self.shift[self._slots(self._suffix(hashes, cursor))]
            found.append(cursor[shift == 0])
            cursor = cursor + np.maximum(shift, 1)
            left = cursor < stop
            cursor, stop = cursor[left], stop[left]
        last = np.sort(np.concatenate(found)) if found else np.zeros(0, np.int64)
        keys = self._keys(hashes, last)
        place = np.searchsorted(self.keys, keys)
        same = self.keys[np.minimum(place, len(self.keys) - 1)] == keys
        return last[same], place[same]
