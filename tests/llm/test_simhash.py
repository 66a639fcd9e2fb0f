"""Fingerprints against a plain version, and components against all pairs."""

import random

import numpy as np
import pytest
import xxhash

from hearthbook.functions.groups import components
from hearthbook.llm.simhash import bit_parts, fingerprint_links, near_duplicates


def plain_fingerprint(text, size=4):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(values, links):
    """The smallest id that links reach, by repeated sweeps."""
    least = {v: v for v in values}
    while True:
        before = dict(least)
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
        if before == least:
            return least


def test_components_follow_all_pairs(spark):
    # Made-up texts: copies, copies with a changed word, and odd ones.
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(rng.choices(words, k=400)) for _ in range(12)]
    for t in texts[:6]:
        for _ in range(5):
            w = t.split()
            w[rng.randrange(len(w))] = "changed"
            texts.append(" ".join(w))
    texts += [None, "", " \n\t ", "One", "ONE", "a b c", "é b", texts[0].upper(), "x " * 3000]
    rows = [(i + 10, t, "extra") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    got = {r.doc_id: r for r in near_duplicates(df).collect()}
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    assert {i: r.fingerprint % 2 ** 64 for i, r in got.items()} == prints
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    assert {i: r.component_id for i, r in got.items()} == plain_components(prints, links)


@pytest.mark.parametrize("block", [4, 8192])
def test_links_connect_every_near_pair(spark, monkeypatch, block):
    monkeypatch.setattr("hearthbook.llm.simhash.BLOCK_ROWS", block)
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2 ** 63, 30)
    values = {int(c) for c in centres}
    for c in centres:
        for _ in range(10):
            v = int(c)
            for bit in rng.choice(63, rng.integers(1, 8), replace=False):
                v ^= 1 << int(bit)
            values.add(v)
    values = sorted(values)
    df = spark.createDataFrame(list(enumerate(values)), "node long, fingerprint long")
    links = fingerprint_links(df, 4)
    assert all((values[r.a] ^ values[r.b]).bit_count() <= 4 for r in links.collect())
    got = {r.node: r.component for r in components(links).collect()}
    near = [(a, b) for a in range(len(values)) for b in range(a) if (values[a] ^ values[b]).bit_count() <= 4]
    want = plain_components(range(len(values)), near)
    assert {n: got.get(n, n) for n in want} == want


def test_thresholds_add_up():
    for count in (100, 10 ** 6, 10 ** 10):
        parts = bit_parts(count, np.full((64, 64), count / 4) + np.eye(64) * count / 4, 4)
        assert sum(radius + 1 for *_, radius in parts) == 5
        assert sum(mask for mask, *_ in parts) < 2 ** 64


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
