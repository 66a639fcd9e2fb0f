"""Labels from voters of unknown accuracy, and linear classifiers that learn from them.

A reader turns a text into its votes and its features.  Voters vote 1, vote 0 or
abstain.  How often each combination of votes occurs is enough to estimate how far
every voter can be trusted.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import text_blocks

#: Texts that a classifier is fitted on, at most about.
TRAINING_TEXTS = 16_384
ABSTAIN = 2
#: How much a slot must explain to have a weight at all.
THRIFT = 3e-4


class Reading(NamedTuple):
    votes: int  # two bits for each voter: 0, 1 or ABSTAIN
    slots: np.ndarray
    values: np.ndarray


#: Gets made in each task, so that it can hold a cache.
Reader = Callable[[], Callable[[str], Reading]]


def estimate_labels(texts: DataFrame, reader: Reader, voters: int, correlated: bool = False,
                    most_false: float = 0.5) -> dict[int, float]:
    """The probability of label 1 for each combination of votes on the texts.

    There is a row at most for each combination, whatever the number of texts.
    """
    def per_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = reader()
        counts = Counter(read(t).votes for b in text_blocks(batches) for t in b.column("text").to_pylist())
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.int64()), pa.array(list(counts.values()), pa.int64())],
                                         ["votes", "n"])

    rows = (texts.select("text").where("text is not null").mapInArrow(per_partition, "votes long, n long")
            .groupBy("votes").agg(F.sum("n").alias("n")).orderBy("votes").collect())
    packed = np.array([r["votes"] for r in rows], np.int64)
    votes = packed[:, None] >> 2 * np.arange(voters) & 3
    labels = label_probabilities(votes, np.array([r["n"] for r in rows], float), correlated, most_false)
    return dict(zip(packed.tolist(), labels.tolist()))


def label_probabilities(votes: np.ndarray, counts: np.ndarray, correlated: bool = False,
                        most_false: float = 0.5) -> np.ndarray:
    """Expectation-maximisation over rows of votes that occur ``counts`` times.

    Every voter has a chance to vote 1 under either label, at least as high under
    label 1, and ``most_false`` at most under label 0.  If ``correlated``, voters that agree more than their labels explain
    share their weight.
    """
    if not len(votes):
        return np.zeros(0)
    yes, no = (votes == 1).astype(float), (votes == 0).astype(float)
    chance = np.array([[0.05], [0.5]]).repeat(votes.shape[1], 1)  # of a vote for 1, by label
    share, weight = 0.1, np.ones(votes.shape[1])
    for _ in range(100):
        evidence = yes * np.log(chance[1] / chance[0]) + no * np.log((1 - chance[1]) / (1 - chance[0]))
        label = 1 / (1 + np.exp(-np.clip(np.log(share / (1 - share)) + evidence @ weight, -50, 50)))
        by_label = np.stack([counts * (1 - label), counts * label])
        share = (by_label[1].sum() + 1) / (counts.sum() + 10)
        # Counts of made-up votes keep chances off 0 and 1.
        chance = (by_label @ yes + [[0.05], [0.5]]) / (by_label @ (yes + no) + 1)
        chance[0] = np.minimum(chance[0], most_false)
        chance[1] = np.maximum(chance[1], chance[0])
        if correlated:
            cast = yes + no
            over = [cast * (yes - c) for c in chance]
            within = sum((o * n[:, None]).T @ o for o, n in zip(over, by_label))
            spread = np.sqrt(np.diag(within)) + 1e-9
            weight = 1 / np.maximum(within / np.outer(spread, spread), 0).sum(0).clip(1)
    return label


def fit_linear(texts: DataFrame, reader: Reader, labels: dict[int, float], size: int) -> np.ndarray:
    """Weights of ``size`` slots and a bias, by logistic regression on the labels of the texts' votes.

    If there is a column ``label``, true or false, scores are then stretched and shifted
    to fit it.  All texts go to one task, so they should be a sample of TRAINING_TEXTS or so.
    """
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = reader()
        found, known = [], []
        for batch in text_blocks(batches):
            found += map(read, batch.column("text").to_pylist())
            known += batch.column("label").to_pylist()
        weights = logistic_weights(found, np.array([labels.get(f.votes, 0.5) for f in found]), size)
        margins = np.array([weights[f.slots] @ f.values + weights[-1] for f, k in zip(found, known) if k is not None])
        slope, shift = calibration(margins, np.array([k for k in known if k is not None], float))
        weights *= slope
        weights[-1] += shift
        used = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(weights[used])], ["slot", "weight"])

    if "label" not in texts.columns:
        texts = texts.withColumn("label", F.lit(None).cast("boolean"))
    rows = (texts.select("text", "label").where("text is not null").repartition(1).sortWithinPartitions("text")
            .mapInArrow(train, "slot long, weight double").toPandas())
    weights = np.zeros(size + 1)
    weights[rows["slot"]] = rows["weight"]
    return weights


def logistic_weights(found: list[Reading], labels: np.ndarray, size: int, steps: int = 768,
                     batch_rows: int = 256) -> np.ndarray:
    """Weights by gradient steps whose size adapts to each slot; the last one is the bias."""
    weights, squares = np.zeros(size + 1), np.full(size + 1, 1e-8)
    rng = np.random.default_rng(5)
    for _ in range(-(-steps * batch_rows // max(len(found), batch_rows)) if found else 0):
        order = rng.permutation(len(found))
        for at in range(0, len(order), batch_rows):
            rows = order[at:at + batch_rows]
            slots = np.concatenate([np.append(found[r].slots, size) for r in rows])
            values = np.concatenate([np.append(found[r].values, 1.0) for r in rows])
            number = np.repeat(np.arange(len(rows)), [len(found[r].slots) + 1 for r in rows])
            margin = np.bincount(number, weights[slots] * values, len(rows))
            error = 1 / (1 + np.exp(-np.clip(margin, -50, 50))) - labels[rows]
            step = np.bincount(slots, error[number] * values, size + 1) / len(rows)
            squares += step * step
            rate = 0.3 / np.sqrt(squares)
            weights -= rate * step
            weights[:-1] = np.sign(weights[:-1]) * np.maximum(np.abs(weights[:-1]) - rate[:-1] * THRIFT, 0)
    return weights


def calibration(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift that make margins fit labels, by Newton's method; 1 and 0 if a label is missing."""
    if not 0 < labels.sum() < len(labels):
        return 1.0, 0.0
    inputs = np.c_[np.clip(margins, -10, 10), np.ones(len(margins))]
    found = np.array([0.1, 0.0])
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ found, -30, 30)))
        slope = inputs.T @ (labels - chance) - 0.1 * found
        curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 0.1 * np.eye(2)
        found = found + np.clip(np.linalg.solve(curve, slope), -2, 2)
    return (float(found[0]), float(found[1])) if found[0] > 0 else (1.0, 0.0)


def score(found: Reading, weights: np.ndarray) -> float:
    """The probability of label 1."""
    margin = float(weights[found.slots] @ found.values + weights[-1])
    return float(1 / (1 + np.exp(-min(max(margin, -50), 50))))


def sample(rows: DataFrame, key: str, most: int = TRAINING_TEXTS) -> DataFrame:
    """About ``most`` of the rows, chosen by the hash of ``key``; all if there are no more."""
    count = rows.count()
    return rows.where(F.pmod(F.xxhash64(key), F.lit(count)) < most) if count > most else rows
