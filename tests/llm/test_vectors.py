"""Links and components of vectors against all pairs."""

import math

import numpy as np
import pytest

from hearthbook.llm import vectors
from hearthbook.llm.common import block_pairs

SCHEMA = "vec_id long, embedding array<float>, label int, kept string"


def all_pairs(rows, threshold=0.93):
    """n_links and component of every row, each pair compared on its own."""
    def unit(v):
        if not v or None in v or not all(map(math.isfinite, v)) or not any(v):
            return None
        v = np.array(v, np.float32).astype(float)
        return v / np.linalg.norm(v)

    units = [unit(v) for _, v, *_ in rows]
    links, least = {r[0]: 0 for r in rows}, {r[0]: r[0] for r in rows}
    pairs = [(a, b) for a in range(len(rows)) for b in range(a)
             if rows[a][2] is not None and rows[a][2] == rows[b][2] and units[a] is not None
             and units[b] is not None and len(units[a]) == len(units[b]) and units[a] @ units[b] >= threshold]
    for a, b in pairs:
        links[rows[a][0]] += 1
        links[rows[b][0]] += 1
    while True:
        before = dict(least)
        for a, b in pairs:
            a, b = rows[a][0], rows[b][0]
            least[a] = least[b] = min(least[a], least[b])
        if before == least:
            return {i: (links[i], least[i], i == least[i]) for i in links}


def made_up_rows():
    rng = np.random.default_rng(1)
    rows = []
    for centre in rng.normal(size=(40, 12)):
        for _ in range(8):
            near = centre + rng.normal(size=12) * rng.choice([0, 0.1, 0.3, 0.5])
            rows.append((len(rows) * 3, near.tolist(), int(rng.integers(2)), "x"))
    for v in ([0.0] * 12, None, [], [1.0, None], [math.nan] * 12, [math.inf] * 12, [1.0, 2.0], [2.0, 4.0]):
        rows += [(len(rows) * 3, v, 1, "x"), (len(rows) * 3 + 1, v, None, "x")]
    return rows


@pytest.mark.parametrize("cell, block", [(8192, 2048), (30, 16)])
def test_links_equal_all_pairs(spark, monkeypatch, cell, block):
    monkeypatch.setattr(vectors, "CELL_VECTORS", cell)
    monkeypatch.setattr(vectors, "BLOCK_ROWS", block)
    rows = made_up_rows()
    got = vectors.near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == all_pairs(rows)


def test_no_id_and_no_rows(spark):
    got = vectors.near_vectors(spark.createDataFrame([(None, [1.0], 1, "x"), (4, [1.0], 1, "x")], SCHEMA))
    assert {(r.vec_id, r.n_links, r.kept) for r in got.collect()} == {(None, 0, False), (4, 0, True)}
    assert vectors.near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_rows_are_shipped_a_bounded_number_of_times(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 16)
    dealt = []
    monkeypatch.setattr(vectors, "block_pairs", lambda *a: dealt.append(block_pairs(*a)) or dealt[-1])
    points = np.random.default_rng(2).normal(size=(600, 8)).tolist()
    rows = [(i, v, 1, "x") for i, v in enumerate(points)]
    got = vectors.near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == all_pairs(rows)
    assert dealt[0].count() <= vectors.MOST_BLOCKS * len(rows)
