"""Shared passages in texts that are made up for the tests."""

import random

import numpy as np
import pytest

from hearthbook.llm.repeats import cut_points, remove_repeats

RNG = random.Random(1)


def words(n):
    return " ".join("".join(RNG.choices("abcdefghiéß漢", k=RNG.randint(1, 9))) for _ in range(n))


def test_cuts_follow_content():
    passage, found = words(400), []
    for before in ("", "x ", "some other words "):
        raw = np.frombuffer((before + passage).encode(), np.uint8)
        cuts = cut_points(raw, np.array([0, len(raw)]))
        assert all(raw[s] & 0xC0 != 0x80 for s in cuts)
        found.append({len(raw) - s for s in cuts} - {len(raw)})
    assert len(found[0]) > 40 and found[0] == {s for s in found[1] if s < len(passage.encode()) - 7}
    assert len(found[0] ^ found[2]) <= 3


def test_shared_passages_are_found(spark):
    """Against a search for the whole passage: 51 words in more than 99 of 100 cases, 40 in more than 90."""
    for size, recall in ((51, 0.99), (40, 0.9)):
        passages = [" ".join("".join(RNG.choices("abcdefghijklm", k=RNG.randint(2, 9))) for _ in range(size)) for _ in range(1500)]
        rows = [(i, f"{words(9)} before{i} {passages[i % 1500]} after{i} {words(9)}") for i in range(3000)]
        got = {r.doc_id: r.text for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
        assert all(got[i] == rows[i][1] for i in range(1500))
        assert sum(passages[i - 1500] not in got[i] for i in range(1500, 3000)) > 1500 * recall
        assert all(f"before{i} " in got[i] and f" after{i} " in got[i] for i in range(1500, 3000))


@pytest.fixture(scope="module")
def made(spark):
    passages = [words(60) for _ in range(20)]
    own = [words(RNG.randint(30, 200)) for _ in range(80)]
    rows = [(i, f"{own[i]} {passages[i % 20]} {own[79 - i]}" if i < 40 else own[i], "kept", i) for i in range(80)]
    rows = [(i, t if i < 60 else words(90), k, n) for i, t, k, n in rows]
    rows += [(100, rows[70][1], "copy", 0), (100, rows[70][1], "copy", 0), (101, None, None, 0), (None, rows[70][1], "x", 0),
             (102, "", "x", 0), (103, " \n", "x", 0), (104, (words(40) + " ") * 3, "own repeats", 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, note string, Removed int")
    return passages, rows, remove_repeats(df).collect()


def test_a_passage_stays_once(made):
    passages, rows, got = made
    texts = {r.doc_id: r.text for r in got}
    for n, passage in enumerate(passages):
        middle = " ".join(passage.split()[25:35])
        assert [i for i in range(40) if middle in texts[i]] == [n]
        assert len(texts[n + 20]) < len(dict((r[0], r[1]) for r in rows)[n + 20]) - 128


def test_other_text_stays(made):
    _, rows, got = made
    before = {r[0]: r[1] for r in rows}
    assert len(got) == len(rows)
    for r in got:
        if r.doc_id == 104:  # three times the same words, of which one stays and the chunks at both ends
            assert r.text.startswith(before[104][:len(before[104]) // 3])
            assert sum(x.end - x.start for x in r.removed) > len(before[104]) // 3
        elif r.doc_id is None or r.doc_id >= 60 and r.doc_id != 100:
            assert (r.text, r.removed) == (before[r.doc_id], [])
        else:
            text = before[r.doc_id]
            for s in reversed(r.removed):
                text = text[:s.start] + text[s.end:]
            assert text == r.text
    assert [r.text for r in got if r.doc_id == 100] == ["", ""]


def test_rows_of_one_id_with_different_texts(spark):
    first, second = words(60), words(60)
    rows = [(1, f"one {first}"), (2, f"two {first}"), (2, "é" * 30 + words(90)), (3, f"three {second}"), (3, f"four {second}")]
    got = [r.text for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert {rows[0][1], rows[2][1]} < set(got)
    for passage in (first, second):
        middle = " ".join(passage.split()[25:35])
        assert sum(middle in text for text in got) == 1
    assert all(any(text.startswith(word) for text in got) for word in ("two ", "three ", "four "))


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
