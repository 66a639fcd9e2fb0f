"""Benchmark passages found by shift tables against a search at every position."""

import random
import re

from hearthbook.llm.contamination import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def fold(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def search(text, items, window):
    words = fold(text)
    hit, found = set(), set()
    for item, item_text in items:
        own = fold(item_text)
        size = min(window, len(own))
        windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if size else set()
        for at in range(len(words) - size + 1):
            if tuple(words[at:at + size]) in windows:
                hit |= set(range(at, at + size))
                found |= {item} - {None}
    return len(words), hit, sorted(map(str, found))


def test_equal_to_plain_search(spark, monkeypatch):
    rng = random.Random(2)
    words = ["a", "b", "É", "été", "x1", "Zoo", "of"]

    def text(n):
        return "".join(rng.choice(words) + rng.choice([" ", ", ", "\n", "-"]) for _ in range(n))

    items = [(i, text(rng.choice([1, 3, 5, 6, 9]))) for i in range(12)] + [(50, None), (51, " .!"), (None, "x1 x1 x1 of")]
    items += [(7, text(8)), items[0]]
    docs = [(i, text(rng.choice([0, 2, 30, 1500])), "x") for i in range(60)]
    docs += [(100, None, "x"), (None, items[3][1], "x"), (101, items[3][1].rstrip(), "x"), (101, items[3][1], "x")]
    frames = (spark.createDataFrame(docs, "doc_id long, text string, spans string"),
              spark.createDataFrame(items, "item_id long, text string"))
    want = sorted((str(d), *search(t, items, 5)) for d, t, _ in docs)
    for size in (1 << 25, 60):  # in one pass, and in several
        monkeypatch.setattr("hearthbook.llm.contamination.PASS_BYTES", size)
        rows = contamination(*frames, window=5).collect()
        got = sorted((str(r.doc_id), r.n_words, {w for s in r.spans for w in range(s.start, s.end)}, r.item_ids)
                     for r in rows)
        assert got == want
        assert all(a.end < b.start for r in rows for a, b in zip(r.spans, r.spans[1:]))


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_words, r.spans, r.item_ids) for r in contamination(docs, items).collect()] == [(2, [], [])]
    assert contamination(docs.limit(0), docs.withColumnRenamed("doc_id", "item_id")).count() == 0
