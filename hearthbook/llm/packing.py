"""Tokenize documents and pack them into training sequences of bounded length."""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator
from functools import lru_cache
from sys import byteorder

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .common import documents, saved, text_blocks, whole_groups

#: Pieces that are packed together; each such group wastes half a sequence at most or so.
GROUP_PIECES = 8192
#: Entries that a worker keeps of each word cache before it starts anew.
CACHE_WORDS = 300_000


def token_pieces(docs: DataFrame, tokenizer: str, max_tokens: int = 4096, end_id: int = 1,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents as token ids, cut only where they exceed ``max_tokens``.

    ``tokenizer`` is the path of a tokenizer file that every worker can read.  The
    ids of a text are followed by ``end_id``; a null or empty text has that id
    alone.  Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document
    before the piece), ``length`` and ``tokens`` (little-endian unsigned 32-bit ids).
    """
    end = np.array([end_id], "<u4").tobytes()

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for batch in text_blocks(batches):
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = encode(text or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * max_tokens)):
                    part = ids[at:at + 4 * max_tokens]
                    rows.append((doc, piece, at // 4, len(part) // 4, part))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(),
                                                             pa.int64(), pa.binary()))],
                ["doc_id", "piece", "start", "length", "tokens"])
        encode.forget()

    return documents(docs, id_col, text_col).mapInArrow(
        per_batch, "doc_id long, piece int, start long, length long, tokens binary")


@lru_cache(maxsize=2)
def encoder(path: str) -> "_Encoder":
    return _Encoder(path)


class _Encoder:
    """Texts to little-endian 32-bit ids, equal to the tokenizer's own.

    A tokenizer that drops white space and splits the rest by one pattern treats
    each run without white space alone, so runs and their words are encoded once
    and remembered.  Any other tokenizer, and texts that hold its special strings
    or rare separators, go through it whole.
    """

    def __init__(self, path: str):
        self.whole = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        self.special = [t["content"] for t in config["added_tokens"]]
        steps = (config.get("pre_tokenizer") or {}).get("pretokenizers", [{}])
        lower = (config.get("normalizer") or {}).get("normalizers", [{}])
        self.by_word = (
            [s.get("type") for s in steps] == ["Split", "ByteLevel"] and steps[0]["invert"]
            and steps[0]["behavior"] == "Removed" and not steps[1]["add_prefix_space"]
            and not steps[1]["use_regex"]
            and [s.get("type") for s in lower] == ["NFC", "Replace", "Lowercase"])
        self.pattern = regex.compile(steps[0]["pattern"]["Regex"]) if self.by_word else None
        self.words = _Words(self.whole)
        self.runs = _Runs(self)

    def __call__(self, text: str) -> bytes:
        # Python takes the last four for white space, the tokenizer doesn't.
        if not self.by_word or any(s in text for s in (*self.special, "\x1c", "\x1d", "\x1e", "\x1f")):
            return _packed(self.whole.encode(text, add_special_tokens=False).ids)
        if max(len(self.runs), len(self.words)) > CACHE_WORDS:
            self.forget()
        return b"".join(map(self.runs.__getitem__, text.split()))

    def forget(self) -> None:
        """Free the memory of both caches: workers outlive their tasks."""
        self.runs.clear()
        self.words.clear()


class _Runs(dict):
    """Ids of runs without white space, found when first asked for."""

    def __init__(self, owner: _Encoder):
        super().__init__()
        self.owner = owner

    def __missing__(self, run: str) -> bytes:
        if not run.isascii() and max(run) >= "\u0130" or not run.isprintable():
            # From there on, case and composition get intricate.
            ids = _packed(self.owner.whole.encode(run, add_special_tokens=False).ids)
        else:
            words, low = self.owner.words, run.lower()
            if low.isalpha():
                ids = words[low]
            elif low[:-1].isalpha() and low[-1] in ".,":
                ids = words[low[:-1]] + words[low[-1]]
            else:
                ids = b"".join(map(words.__getitem__, self.owner.pattern.findall(low)))
        self[run] = ids
        return ids


class _Words(dict):
    """Ids of single words in lower case."""

    def __init__(self, whole: Tokenizer):
        super().__init__()
        self.model, self.split = whole.model, whole.pre_tokenizer

    def __missing__(self, word: str) -> bytes:
        spelt = word if word.isascii() else self.split.pre_tokenize_str(word)[0][0]  # bytes as characters
        self[word] = ids = _packed([t.id for t in self.model.tokenize(spelt)])
        return ids


def _packed(ids: list[int]) -> bytes:
    return array("I", ids).tobytes() if byteorder == "little" else np.array(ids, "<u4").tobytes()


def pack(pieces: DataFrame, max_tokens: int = 4096, max_documents: int | None = None,
         max_attention: int | None = None,
         weights: tuple[float, float, float] | None = None) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces with a ``length`` column.

    Vector best-fit: a sequence has room for ``max_tokens`` tokens,
    ``max_documents`` pieces and ``max_attention`` attention cost (the sum of
    squared lengths); None leaves the last two unbounded in effect.  Pieces go by
    falling length; each goes where all three fit and the weighted norm of the room
    left over is least, else into a new sequence.  Each limit weighs as much as the
    pieces need of it, unless ``weights`` says otherwise.

    Large tables are packed in groups of any pieces that fit one task each.  Other
    columns are kept; columns that are named like the new ones are replaced.  Length
    null counts as 0.  A piece that no empty sequence could hold is an error.
    """
    room = np.array([max_tokens, max_documents or max_tokens, max_attention or max_tokens ** 2], float)
    pieces = pieces.drop("sequence_id", "offset", "_group")
    pieces = saved(pieces, "pieces")
    groups = max(1, -(-pieces.count() // GROUP_PIECES))
    # By their places in the written table: equal pieces, however many, go to different groups.
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")

    def per_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, "_group"):
            group = rows.column("_group").to_numpy()
            length = rows.column("length").fill_null(0).to_numpy().astype(np.int64)
            sequence, offset = np.zeros(len(group), np.int64), np.zeros(len(group), np.int64)
            for one in np.unique(group):
                own = np.flatnonzero(group == one)
                bins, offset[own] = best_fit(length[own], room, weights)
                sequence[own] = (int(one) << 32) + bins
            out = rows.drop_columns(["_group"]).append_column("sequence_id", pa.array(sequence))
            yield from out.append_column("offset", pa.array(offset)).to_batches()

    return dealt.repartition("_group").sortWithinPartitions("_group").mapInArrow(per_partition, schema)


def best_fit(lengths: np.ndarray, room: np.ndarray,
             weights: tuple[float, float, float] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of every piece, numbered from 0, and its offset there."""
    if weights is None:
        needs = np.array([lengths.sum(), len(lengths), (lengths.astype(float) ** 2).sum()]) / room
        weights = needs / needs.sum()
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    left = np.empty((3, len(lengths)))  # as shares of the room, for sequences that have tokens left
    used, number = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    active = made = 0
    for at in np.argsort(-lengths, kind="stable").tolist():
        need = np.array([lengths[at], 1, lengths[at] ** 2]) / room
        if need.max() > 1:
            raise ValueError(f"a piece of {lengths[at]} tokens does not fit an empty sequence")
        over = left[:, :active] - need[:, None]
        cost = np.where(over.min(0) >= -1e-12, np.dot(weights, over * over), np.inf) if active else []
        chosen = int(np.argmin(cost)) if active else -1
        if chosen < 0 or cost[chosen] == np.inf:
            chosen, active = active, active + 1
            left[:, chosen], used[chosen], number[chosen] = 1, 0, made
            made += 1
        sequence[at], offset[at] = number[chosen], used[chosen]
        left[:, chosen] -= need
        used[chosen] += lengths[at]
        if used[chosen] >= room[0]:  # full: the last active one takes its place
            active -= 1
            left[:, chosen], used[chosen], number[chosen] = left[:, active], used[active], number[active]
    return sequence, offset
