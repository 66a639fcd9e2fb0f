"""Texts to the ids of a byte-level BPE vocabulary, and back.

A text is split into pieces by a pattern.  Pieces that are no token themselves are
merged together, as padded rows of one matrix for each range of lengths: in each round
every row merges its leftmost pair of the least rank and moves up what follows.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import documents, text_blocks

#: Contractions, then runs of letters, numbers, other signs and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Characters that became letters or numbers after Unicode 16, the version that
# vocabularies are applied with; there they are other signs.
_NEWER = (r"\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd-\ua7f1"
          r"\uab6c-\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010eee\U00011b0a"
          r"\U00011db0-\U00011df1\U0001246f-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016ed3"
          r"\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda\U00018d09-\U000191d2"
          r"\U0001b123-\U0001b128\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001dfff"
          r"\U0001e6c0-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U0003fc3f")

#: Text that is split at once, and pieces that a task remembers before it starts anew.
BLOCK_BYTES = 1 << 19
CACHE_PIECES = 300_000
#: Longer pieces are merged one by one: rounds over a matrix cost time in the square of its width.
MATRIX_BYTES = 512

_NONE = np.iinfo(np.int32).max


def encode(docs: DataFrame, ranks: str, pattern: str = PATTERN, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``tokens`` (little-endian unsigned 32-bit ids) of whole texts.

    ``ranks`` is the path of a rank file that every worker can read: on each line a token
    in base64 and its rank.  Special tokens are ordinary text.  A null or empty text has
    no ids; rows without id and repeated rows are encoded like others.
    """
    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary(ranks), pattern)
        for batch in text_blocks(batches, block_bytes=BLOCK_BYTES):
            tokens = encoder(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(t) // 4 for t in tokens], pa.int64()),
                 pa.array(tokens, pa.binary())], ["doc_id", "n_tokens", "tokens"])

    return documents(docs, id_col, text_col).mapInArrow(per_batch, "doc_id long, n_tokens long, tokens binary")


def decode(rows: DataFrame, ranks: str, tokens_col: str = "tokens") -> DataFrame:
    """Adds ``decoded``, the bytes that the ids of each row stand for; null where these are null.

    The bytes are valid UTF-8 if the ids are those of whole texts.  A column named
    ``decoded`` is replaced.  An id that the vocabulary lacks is an error.
    """
    rows = rows.drop("decoded")
    schema = rows.withColumn("decoded", F.lit(None).cast("binary")).schema

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = vocabulary(ranks).tokens
        for batch in batches:
            texts = [None if ids is None else b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))
                     for ids in batch.column(tokens_col).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], schema.names)

    return rows.mapInArrow(per_batch, schema)


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    with open(path, "rb") as file:
        return Vocabulary({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)})


class Vocabulary:
    """Tokens by id, ids by token, and a hash table from pairs of ids to the id of both together."""

    def __init__(self, ids: dict[bytes, int]):
        self.ids = ids
        self.tokens = {rank: token for token, rank in ids.items()}
        self.single = np.array([ids[bytes([b])] for b in range(256)], np.int32)
        pairs = [(ids[token[:cut]], ids[token[cut:]], rank) for token, rank in ids.items()
                 for cut in range(1, len(token)) if token[:cut] in ids and token[cut:] in ids]
        left, right, rank = np.array(pairs, np.int64).reshape(-1, 3).T
        self.bits = max(4, (4 * len(pairs)).bit_length())
        self.keys = np.zeros(1 << self.bits, np.uint64)
        self.ranks = np.full(1 << self.bits, _NONE, np.int32)
        key, slot = self._places(left, right)
        while len(key):  # the first of those that want an empty slot gets it, the rest go one further
            _, first = np.unique(slot, return_index=True)
            first = first[self.keys[slot[first]] == 0]
            self.keys[slot[first]], self.ranks[slot[first]] = key[first], rank[first]
            key, slot, rank = (np.delete(a, first) for a in (key, slot, rank))
            slot = slot + 1 & len(self.keys) - 1

    def _places(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = (left.astype(np.uint64) << np.uint64(32)) + right.astype(np.uint64) + np.uint64(1)
        return key, (key * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id, which is also the rank, of each pair as one token; the greatest int32 if it is none."""
        key, slot = self._places(left.ravel(), right.ravel())
        found = np.full(len(key), _NONE, np.int32)
        open_ = np.arange(len(key))
        while len(open_):
            held = self.keys[slot[open_]]
            hit = open_[held == key[open_]]
            found[hit] = self.ranks[slot[hit]]
            open_ = open_[(held != key[open_]) & (held != 0)]
            slot[open_] = slot[open_] + 1 & len(self.keys) - 1
        return found.reshape(left.shape)


class Encoder:
    """Encodes texts and remembers the ids of pieces."""

    def __init__(self, vocabulary: Vocabulary, pattern: str = PATTERN):
        self.vocabulary = vocabulary
        self.split = regex.compile(pattern).findall
        self.newer = regex.compile(f"[{_NEWER}]").search
        classes = {r"[^\s\p{L}\p{N}]": rf"[[^\s\p{{L}}\p{{N}}]||[{_NEWER}]]",
                   r"\p{L}": rf"[\p{{L}}--[{_NEWER}]]", r"\p{N}": rf"[\p{{N}}--[{_NEWER}]]"}
        exact = regex.sub("|".join(map(regex.escape, classes)), lambda m: classes[m[0]], pattern)
        self.split_newer = regex.compile(exact, regex.V1).findall
        self.known: dict[str, bytes] = {}

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        pieces = [self.pieces(text) if text else [] for text in texts]
        if len(self.known) > CACHE_PIECES:
            self.known.clear()
        new = set().union(*pieces).difference(self.known)
        self.known.update(zip(new, merge_pieces([p.encode() for p in new], self.vocabulary)))
        return [b"".join(map(self.known.__getitem__, p)) for p in pieces]

    def pieces(self, text: str) -> list[str]:
        split = self.split if text.isascii() or not self.newer(text) else self.split_newer
        return split(text)


def merge_pieces(pieces: list[bytes], vocabulary: Vocabulary) -> Iterable[bytes]:
    """The ids of each piece, as little-endian unsigned 32-bit numbers."""
    out: list[bytes] = [b""] * len(pieces)
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    whole = np.zeros(len(pieces), bool)
    for at, piece in enumerate(pieces):
        if piece in vocabulary.ids:
            whole[at], out[at] = True, np.array([vocabulary.ids[piece]], "<u4").tobytes()
        elif len(piece) > MATRIX_BYTES:
            out[at] = _merge_one(piece, vocabulary)
    width = 2
    while width < 2 * MATRIX_BYTES:
        rows = np.flatnonzero(~whole & (sizes > width // 2) & (sizes <= min(width, MATRIX_BYTES)))
        if len(rows):
            raw = np.frombuffer(b"".join(pieces[r].ljust(width, b"\0") for r in rows), np.uint8).reshape(-1, width)
            ids = np.where(np.arange(width) < sizes[rows, None], vocabulary.single[raw], _NONE)
            for row, tokens in _merge_rows(ids, vocabulary):
                out[rows[row]] = tokens
        width *= 2
    return out


def _merge_rows(ids: np.ndarray, vocabulary: Vocabulary) -> Iterator[tuple[int, bytes]]:
    """Merges all rows at once; each is padded with the greatest int32, which pairs with nothing."""
    row = np.arange(len(ids))
    rank = vocabulary.merged(ids[:, :-1], ids[:, 1:])
    while len(row):
        at = rank.argmin(1) if rank.shape[1] else np.zeros(len(row), np.int64)
        least = rank[np.arange(len(row)), at] if rank.shape[1] else np.full(len(row), _NONE)
        done = least == _NONE
        if done.any():
            size = (ids[done] != _NONE).sum(1)
            tokens, step = ids[done].astype("<u4").tobytes(), 4 * ids.shape[1]
            for n, (r, s) in enumerate(zip(row[done].tolist(), size.tolist())):
                yield r, tokens[n * step:n * step + 4 * s]
            row, ids, rank, at, least = (a[~done] for a in (row, ids, rank, at, least))
        if not len(row):
            return
        every = np.arange(len(row))
        ids[every, at] = least
        column = np.arange(ids.shape[1] - 1)
        ids = np.take_along_axis(ids, column + (column > at[:, None]), 1)
        column = column[:-1]
        rank = np.take_along_axis(rank, column + (column >= at[:, None]), 1)
        for side in (at - 1, at):  # the pairs that the merged token now forms
            own = np.flatnonzero((side >= 0) & (side < rank.shape[1]))
            rank[own, side[own]] = vocabulary.merged(ids[own, side[own]], ids[own, side[own] + 1])


def _merge_one(piece: bytes, vocabulary: Vocabulary) -> bytes:
    """The same merges in one long piece, with its pairs in a heap by rank and place."""
    ids, tokens = vocabulary.ids, vocabulary.tokens
    held: list[int | None] = vocabulary.single[np.frombuffer(piece, np.uint8)].tolist()
    after = list(range(1, len(held) + 1))
    before = list(range(-1, len(held) - 1))

    def pair(at: int) -> tuple[int, int, int, int] | None:
        if at < 0 or after[at] >= len(held):
            return None
        left, right = held[at], held[after[at]]
        rank = ids.get(tokens[left] + tokens[right])
        return None if rank is None else (rank, at, left, right)

    heap = [p for p in map(pair, range(len(held))) if p]
    heapify(heap)
    while heap:
        rank, at, left, right = heappop(heap)
        next_ = after[at]
        if held[at] != left or next_ >= len(held) or held[next_] != right:
            continue  # one of the two has been merged since
        held[at], held[next_], after[at] = rank, None, after[next_]
        if after[at] < len(held):
            before[after[at]] = at
        for changed in (pair(before[at]), pair(at)):
            if changed:
                heappush(heap, changed)
    return np.array([h for h in held if h is not None], "<u4").tobytes()
