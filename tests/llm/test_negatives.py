"""Hard negatives against a ranking of all rows."""

import math

import numpy as np
import pytest

from hearthbook.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, anchor boolean, code string"


def brute_force(rows):
    points = {}
    for vec, vector, label, anchor, _ in rows:
        if vec is not None and vector and label is not None and None not in vector and all(map(math.isfinite, vector)) \
                and max(map(abs, vector)) < 1e6:
            points[vec] = (label, [math.floor(256 * float(np.float32(x))) for x in vector], anchor)
    for anchor, (label, query, wanted) in points.items():
        if wanted:
            score = {i: sum(a * b for a, b in zip(v, query)) for i, (_, v, _) in points.items() if len(v) == len(query)}
            order = sorted(score, key=lambda i: (-score[i], i))
            for positive in [i for i in order if points[i][0] == label and i != anchor][:5]:
                top = score[positive]
                fit = [i for i in order if points[i][0] != label and 30 * top <= 100 * score[i] <= 90 * top]
                yield from ((anchor, positive, n, i, top, score[i]) for n, i in enumerate(fit[:10], 1))


def made_up_rows():
    rng = np.random.default_rng(2)
    rows = []
    for centre in rng.normal(size=(30, 70)):
        for _ in range(15):
            near = (centre + rng.normal(size=70) * rng.choice([0, 0.2, 0.6])) * rng.choice([0.1, 1])
            rows.append((len(rows), near.tolist(), int(rng.integers(3)), len(rows) % 9 == 0, "clashes"))
    for v in ([0.0] * 70, None, [], [1.0, None], [math.nan] * 70, [math.inf] * 70, [1e30] * 70, [1.0, 2.0], [2.0, 3.0], [3.0, 1.0]):
        rows += [(len(rows), v, 1, True, ""), (len(rows) + 1, v, 2, False, ""), (len(rows) + 2, v, None, True, "")]
    return [*rows, *rows[:40], (None, [1.0] * 70, 1, True, "")]


@pytest.mark.parametrize("block", [16384, 50])
def test_negatives_equal_a_full_ranking(spark, monkeypatch, block):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", block)
    rows = made_up_rows()
    got = negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA))
    want = set(brute_force(rows))
    assert len(want) > 500 and set(map(tuple, got.collect())) == want


def test_intervals_hold_the_scores_and_narrow_the_search():
    rng = np.random.default_rng(3)
    points = np.floor(256 * rng.normal(size=(2000, 100)))
    points[:5] = points[5] + np.floor(20 * rng.normal(size=(5, 100)))
    turned = negatives.rotate(points)
    assert np.allclose(turned @ turned.T, points @ points.T)
    aligned = np.abs(turned).sum(1) / np.linalg.norm(turned, axis=1) / np.sqrt(turned.shape[1])
    codes = np.packbits(turned > 0, axis=1).view(np.uint64)
    vectors = negatives._Vectors(np.arange(2000), np.zeros(2000), points.astype("<i4"), codes, aligned)
    low, high = vectors.intervals(points[5])
    score = points @ points[5]
    assert (low <= score).all() and (score <= high).all()
    assert (high >= np.sort(score)[-5]).sum() < 100


def test_no_rows(spark):
    assert negatives.hard_negatives(spark.createDataFrame([], SCHEMA)).count() == 0
