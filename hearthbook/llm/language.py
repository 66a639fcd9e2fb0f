"""Identify languages by error-correcting output codes.

Every language gets a codeword of bits.  For each bit, a classifier over byte n-grams
tells the languages that have it from those that don't; the language whose codeword
fits all answers best is chosen.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import documents, pick, text_blocks, text_bytes

GRAM_BYTES = (2, 4)
GRAM_BITS = 14
#: Weight of the mean evidence of a text's n-grams, and how many n-grams halve it.
SHARPNESS = 4.0
FEW_GRAMS = 20
#: A choice whose share is below this is ambiguous.
CLEAR_SHARE = 0.6
UNKNOWN = "und"

# Letters A-Z in lower case, other ASCII characters as spaces.
_FOLD = np.array([b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256)], np.uint32)


class LanguageModel(NamedTuple):
    languages: list[str]
    codes: np.ndarray  # languages x bits, of -1 and 1
    weights: np.ndarray  # bits x grams


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from all texts that have a language; each language keeps 2 ** 15 counts at most.

    Null languages and null texts are left out.
    """
    rows = pick(labelled, text=text_col, lang=lang_col).where("text is not null and lang is not null")

    def per_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in text_blocks(batches, block_bytes=1 << 20):
            langs = np.array(batch.column("lang").to_pylist(), object)
            for slots, begin, end in _grams(batch.column("text")):
                for lang in set(langs):
                    total = counts.setdefault(lang, np.zeros(len(GRAM_BYTES) << GRAM_BITS, np.int64))
                    for row in np.flatnonzero(langs == lang):
                        own = slots[begin[row]:end[row]]
                        if len(own):
                            total += np.bincount(own, minlength=len(total))
        for lang, total in counts.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used),
                                              pa.array(total[used])], ["lang", "gram", "n"])

    found = (rows.select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
             .mapInArrow(per_partition, "lang string, gram long, n long")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(found["lang"].unique())
    counts = np.zeros((len(languages), len(GRAM_BYTES) << GRAM_BITS))
    counts[np.searchsorted(languages, found["lang"]), found["gram"]] = found["n"]
    codes = codewords(len(languages))
    shares = counts.reshape(len(languages), len(GRAM_BYTES), 1 << GRAM_BITS) + 0.5
    shares = (shares / shares.sum(2, keepdims=True)).reshape(counts.shape)
    ones, zeros = (codes > 0).astype(float), (codes < 0).astype(float)
    weights = (np.log(ones.T @ shares / np.maximum(ones.sum(0), 1)[:, None])
               - np.log(zeros.T @ shares / np.maximum(zeros.sum(0), 1)[:, None])) if codes.size else np.zeros((0, 1))
    return LanguageModel(languages, codes, weights.astype(np.float32))


def codewords(count: int) -> np.ndarray:
    """Codewords of -1 and 1 that lie far apart.

    Few languages have every way to split them as a bit, more have random bits, the best
    of several draws.
    """
    if count < 2:
        return np.zeros((count, 0))
    if count <= 6:
        splits = np.arange(1, 1 << (count - 1))
        return np.where(splits[None] >> np.arange(count)[:, None] & 1, 1.0, -1.0)
    rng, bits = np.random.default_rng(3), int(np.ceil(8 * np.log2(count)))
    draws = [np.where(rng.random((count, bits)) < 0.5, -1.0, 1.0) for _ in range(50)]
    draws = [d[:, np.abs(d.sum(0)) < count] for d in draws]
    return min(draws, key=lambda d: np.abs(d @ d.T - np.diag([d.shape[1]] * count)).max())


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``lang`` and ``score`` of every document, and whether it is ``ambiguous``.

    ``score`` is the share of the chosen language, from 0 to 1.  A null text, one without
    a letter, and every text if the model knows no language, is ``und`` with score 0.
    """
    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, block_bytes=1 << 20):
            texts = batch.column("text")
            known = np.array([bool(model.languages and t and any(map(str.isalpha, t))) for t in texts.to_pylist()], bool)
            best, share = decode(_answers(texts, model), model)
            langs = [model.languages[b] if k else UNKNOWN for b, k in zip(best, known)]
            share = np.where(known, share, 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(langs, pa.string()), pa.array(share), pa.array(share < CLEAR_SHARE)],
                ["doc_id", "lang", "score", "ambiguous"])

    return documents(docs, id_col, text_col).mapInArrow(
        per_batch, "doc_id long, lang string, score double, ambiguous boolean")


def _answers(texts: pa.Array, model: LanguageModel) -> np.ndarray:
    """What each bit's classifier says of each text; the sign is its answer."""
    total = np.zeros((len(texts), len(model.weights)))
    number = np.zeros(len(texts))
    for slots, begin, end in _grams(texts):
        full = np.flatnonzero(end > begin)
        number += np.maximum(end - begin, 0)
        if len(full):
            edges = np.c_[begin[full], end[full]].ravel()
            for bit, weights in enumerate(model.weights):
                total[full, bit] += np.add.reduceat(np.append(weights[slots], 0), edges, dtype=float)[::2]
    return SHARPNESS * total / (number + FEW_GRAMS)[:, None]


def decode(answers: np.ndarray, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """The language with the least logistic loss over its codeword, and its share."""
    if not model.languages:
        return np.zeros(len(answers), np.int64), np.zeros(len(answers))
    loss = np.stack([np.logaddexp(0, -answers * code).sum(1) for code in model.codes], axis=1)
    share = np.exp(loss.min(1, keepdims=True) - loss)
    return loss.argmin(1), 1 / share.sum(1)


def _grams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each n-gram length: the slot of every n-gram, and the first and last of each text."""
    raw, rows = text_bytes(texts)
    folded = _FOLD[raw]
    for number, size in enumerate(GRAM_BYTES):
        mixed = np.zeros(max(0, len(folded) - size + 1), np.uint32)
        for at in range(size):
            mixed = (mixed ^ folded[at:at + len(mixed)]) * np.uint32(0x9E3779B1)
            mixed ^= mixed >> np.uint32(15)
        slots = (mixed >> np.uint32(32 - GRAM_BITS)).astype(np.int64) + (number << GRAM_BITS)
        yield slots, rows[:-1], rows[1:] - size + 1
