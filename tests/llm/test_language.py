"""Languages of texts that are made up for the tests."""

import random

import numpy as np
import pytest

from hearthbook.llm.language import codewords, fit_languages, identify

PARTS = {"aa": "ka lo mi tu re", "bb": "sch ung ein ver ß", "cc": "ção nho que lh é", "dd": "zzy wix qua jor", "ee": "ой на ст ре"}


def text(lang, n, rng):
    return " ".join("".join(rng.choices(PARTS[lang].split(), k=3)) for _ in range(n))


def test_held_out_accuracy(spark):
    rng = random.Random(1)
    rows = [(i, text(lang, rng.choice([2, 5, 80]), rng), lang, "x") for i, lang in enumerate(list(PARTS) * 40)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    model = fit_languages(df.where("doc_id < 100").union(df.limit(1).selectExpr("1", "text", "null", "''")))
    got = {r.doc_id: r for r in identify(df, model).collect()}
    held = [r for r in rows if r[0] >= 100]
    assert np.mean([got[i].lang == lang for i, _, lang, _ in held]) > 0.97
    assert all(0 <= r.score <= 1 for r in got.values())
    halves = text("aa", 40, rng) + " " + text("bb", 40, rng)
    mixed = identify(spark.createDataFrame([(1, halves)], "doc_id long, text string"), model).first()
    assert mixed.score < min(r.score for r in got.values() if len(rows[r.doc_id][1]) > 200)


def test_odd_rows(spark):
    df = spark.createDataFrame([(1, None, "aa"), (2, "", "aa"), (3, "12 _!½²", "aa"), (None, "a", None), (5, "é" * 9, "aa"), (5, "é", "aa")],
                               "doc_id long, text string, lang string")
    got = identify(df, fit_languages(df)).collect()
    assert [(r.doc_id, r.lang) for r in got] == [(1, "und"), (2, "und"), (3, "und"), (None, "aa"), (5, "aa"), (5, "aa")]
    assert {r.lang for r in identify(df, fit_languages(df.limit(0))).collect()} == {"und"}
    assert identify(df.limit(0), fit_languages(df)).count() == 0


@pytest.mark.parametrize("count", [2, 4, 6, 7, 60])
def test_codewords_lie_apart(count):
    codes = codewords(count)
    apart = [(a != b).sum() for i, a in enumerate(codes) for b in codes[:i]]
    assert min(apart) >= codes.shape[1] / 4
