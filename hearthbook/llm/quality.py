"""Tell well-formed prose from junk without labels.

Heuristic labellers judge every text.  How they agree over all texts shows how far
each can be trusted; the labels that follow train a linear scorer of word shapes.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple
from unicodedata import category
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .common import documents, text_blocks
from .web_text import STOP_WORDS
from .weak_labels import ABSTAIN, Reading, estimate_labels, fit_linear, sample, score

#: Texts whose probability to be junk is above this are rejected.
JUNK = 0.5
#: Share of good texts that a labeller calls junk, at most.  Kinds of junk have little in common, so without
#: this bound the rarer kinds could pass as good.
MOST_FALSE = 0.02
SHAPE_BITS = 12
#: Features besides the shapes: repeated words, repeated phrases.
SIZE = (1 << SHAPE_BITS) + 2
CACHE_WORDS = 300_000

# Flags of a word, above the bits of its shape.
SYMBOLS, SHOUTED, FUNCTION, DIGITS = (1 << SHAPE_BITS + n for n in range(4))
# The shape of a word as prose has it: marks before and after, some signs inside.
_PLAIN = re.compile(r"""[(\["'«“„‘¿¡]*[Aa0][Aa0'’@/:.,=_+&%-]*[)\]"'»”“’.,;:!?…。、%]*""")


class Labeller(NamedTuple):
    """Votes junk where a share of the words exceeds ``junk``, and good where it is ``good`` or less."""

    least_words: int
    good: float
    junk: float


LABELLERS = {
    "symbols": Labeller(3, 0.05, 0.2),  # words with symbols that prose doesn't have
    "shouted": Labeller(5, 0.1, 0.4),  # words in upper case
    "repeated words": Labeller(8, 0.05, 0.2),  # the word before, again
    "repeated phrases": Labeller(30, 0.15, 0.4),  # four words that stood in the text before
    "content words": Labeller(20, 0.9, 0.97),  # words that are no function words
    "digits": Labeller(10, 0.1, 0.5),  # words with digits
}


def fit_quality(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Weights of the scorer: votes are counted over all texts, the scorer is fitted on a sample."""
    texts = documents(docs, text_col, text_col).select("text")
    labels = estimate_labels(texts, reader, len(LABELLERS), most_false=MOST_FALSE)
    return fit_linear(sample(texts.where("text is not null"), "text"), reader, labels, SIZE)


def judge(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``score`` (from 0 to 1, higher is better) and ``accepted`` of every document.

    A text without words, also a null one, has score 0 and is rejected.  Rows that share
    an id are judged each.
    """
    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        good = quality_of(weights)
        for batch in text_blocks(batches):
            scores = np.array([good(t) for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores), pa.array(scores >= 1 - JUNK)],
                                             ["doc_id", "score", "accepted"])

    return documents(docs, id_col, text_col).mapInArrow(per_batch, "doc_id long, score double, accepted boolean")


def accepted(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that a scorer fitted on them accepts, with all their columns."""
    weights = fit_quality(docs, text_col)
    column = next(n for n, c in enumerate(docs.columns) if c == text_col)

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        good = quality_of(weights)
        for batch in batches:
            keep = [good(t.as_py()) >= 1 - JUNK for t in batch.column(column)]
            yield batch.filter(pa.array(keep, pa.bool_()))

    return docs.mapInArrow(per_batch, docs.schema)


def quality_of(weights: np.ndarray) -> Callable[[str | None], float]:
    read = reader()
    return lambda text: 1 - score(read(text), weights) if text and not text.isspace() else 0.0


def reader() -> Callable[[str], Reading]:
    words = _Words()

    def read(text: str) -> Reading:
        if len(words) > CACHE_WORDS:
            words.clear()
        own = text.split()
        number = len(own)
        codes = np.fromiter(map(words.__getitem__, own), np.int64, number)
        ids = np.fromiter(map(hash, text.lower().split()), np.int64, number)
        again = np.count_nonzero(ids[1:] == ids[:-1])
        phrases = ids[:-3] * 3 + ids[1:-2] * 5 + ids[2:-1] * 7 + ids[3:] * 11 if number > 3 else ids[:0]
        known = len(phrases) - len(np.unique(phrases))
        flags = [np.count_nonzero(codes & flag) for flag in (SYMBOLS, SHOUTED, FUNCTION, DIGITS)]
        shares = np.array([flags[0], flags[1], again, known, number - flags[2], flags[3]]) / max(number, 1)
        votes = 0
        for at, (share, rule) in enumerate(zip(shares.tolist(), LABELLERS.values())):
            vote = ABSTAIN if number < rule.least_words or rule.good < share <= rule.junk else int(share > rule.junk)
            votes |= vote << 2 * at
        slots, counts = np.unique(codes & (1 << SHAPE_BITS) - 1, return_counts=True)
        return Reading(votes, np.r_[slots, SIZE - 2, SIZE - 1], np.r_[counts / max(number, 1), shares[2:4]])

    return read


class _Words(dict):
    """Hashed shape and flags of words, found when first asked for."""

    def __init__(self) -> None:
        super().__init__()
        self.classes, self.shapes = _Classes(), _Shapes()

    def __missing__(self, word: str) -> int:
        code = self.shapes[word.translate(self.classes)]
        if word.lower().strip(".,;:!?\"'()") in STOP_WORDS:
            code |= FUNCTION
        self[word] = code
        return code


class _Classes(dict):
    """Characters as ``A`` for upper case, ``a`` for other letters and marks, ``0`` for digits, or themselves."""

    def __missing__(self, code: int) -> str:
        char = chr(code)
        kind = category(char)
        self[code] = found = "A" if kind == "Lu" else "a" if kind[0] in "LM" else "0" if kind[0] == "N" else char
        return found


class _Shapes(dict):
    """Hash and flags of a shape."""

    def __missing__(self, shape: str) -> int:
        code = crc32(re.sub(r"(.)\1+", r"\1", shape)[:8].encode()) >> 32 - SHAPE_BITS
        if not _PLAIN.fullmatch(shape):
            code |= SYMBOLS
        if shape.count("A") > 1 and "a" not in shape:
            code |= SHOUTED
        if "0" in shape:
            code |= DIGITS
        if len(self) < CACHE_WORDS:
            self[shape] = code
        return code
