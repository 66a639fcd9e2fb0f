"""Quality and toxicity of texts that are made up for the tests."""

import random

import numpy as np
import pytest

from hearthbook.llm.quality import accepted, fit_quality, judge
from hearthbook.llm.toxicity import cover, fit_toxicity, toxicity
from hearthbook.llm.weak_labels import calibration, label_probabilities

RNG = random.Random(4)
WORDS = "stone river walk green letter table winter road music small house garden bread early light".split()
SMALL = "the of and to in is it was for on".split()


def prose(n):
    return " ".join(RNG.choice(SMALL if RNG.random() < 0.4 else WORDS) + ("." if i % 9 == 8 else "") for i in range(n))


def junk(n):
    kind = RNG.randrange(4)
    words = prose(n).split()
    if kind == 0:
        return " ".join(w + RNG.choice(["###", "&&&"]) for w in words)
    if kind == 1:
        return prose(n).upper() + "!!! " + prose(12).upper() * 9
    return " ".join(w for w in words for _ in range(6)) if kind == 2 else " | ".join(RNG.choices(WORDS, k=n))


def test_label_model_finds_the_good_voters():
    rng = np.random.default_rng(1)
    truth = rng.random(20000) < 0.2
    right = [0.95, 0.9, 0.8, 0.8, 0.55]
    votes = np.stack([np.where(rng.random(len(truth)) < r, truth, ~truth) for r in right], axis=1).astype(int)
    votes[rng.random(votes.shape) < 0.1] = 2
    cases, where, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    for correlated in (False, True):
        found = label_probabilities(cases, counts.astype(float), correlated)[where.ravel()]
        assert ((found > 0.5) == truth).mean() > 0.95
    copied = np.c_[cases, cases[:, 2], cases[:, 2]]  # one opinion, three times
    loss = [-np.log(np.where(truth, p, 1 - p) + 1e-9).mean() for correlated in (False, True)
            for p in [label_probabilities(copied, counts.astype(float), correlated)[where.ravel()]]]
    assert loss[1] < loss[0]


def test_calibration():
    margins = np.random.default_rng(1).normal(0, 4, 5000)
    labels = (np.random.default_rng(2).random(5000) < 1 / (1 + np.exp(-(margins / 5 - 1)))).astype(float)
    slope, shift = calibration(margins, labels)
    assert 0.15 < slope < 0.3 and -1.5 < shift < -0.5
    assert calibration(margins, labels * 0) == (1.0, 0.0)


def test_quality(spark):
    rows = [(i, junk(60) if i % 5 == 0 else prose(RNG.choice([4, 40, 200])), "kept", i) for i in range(400)]
    rows += [(1000, None, None, 0), (1001, "", "", 0), (1002, " \n", "", 0), (None, prose(50), "", 0), (1, prose(50), "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string, accepted int")
    got = judge(docs, fit_quality(docs)).collect()
    assert len(got) == len(rows)
    good = [r.accepted == (r.doc_id is None or r.doc_id % 5 > 0) for r in got if r.doc_id is None or r.doc_id < 1000]
    assert np.mean(good) > 0.97
    assert {r.accepted for r in got if r.doc_id and r.doc_id >= 1000} == {False}
    kept = accepted(docs)
    assert kept.columns == docs.columns and kept.count() == sum(r.accepted for r in got)
    assert accepted(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def toxic(spark):
    rows = []
    for i in range(600):
        words = prose(RNG.choice([10, 60])).split()
        if i % 6 == 0:
            for _ in range(3):
                words.insert(RNG.randrange(len(words)), RNG.choice(["idiot", "scum!", "Gruk" + RNG.choice(WORDS)]))
        rows.append((i, " ".join(words), i))
    docs = spark.createDataFrame([*rows, (None, "x", 0), (9000, None, 0), (9001, "", 0)], "doc_id long, text string, toxic int")
    labels = spark.createDataFrame([(i, int(i % 6 == 0)) for i in range(400)] + [(1, 0), (5, None), (None, 1), (77777, 1)],
                                   "doc_id long, toxic int")
    return docs, labels


def test_toxicity_of_held_out_texts(toxic):
    docs, labels = toxic
    got = toxicity(docs, fit_toxicity(docs.where("doc_id < 400"), labels)).collect()
    assert len(got) == 603 and all(0 <= r.score <= 1 for r in got)
    assert np.mean([r.toxic == (r.doc_id % 6 == 0) for r in got if r.doc_id and 400 <= r.doc_id < 9000]) > 0.97
    assert not any(r.toxic for r in got if r.doc_id is None or r.doc_id >= 9000)


def test_labels_of_other_documents_take_no_place_in_the_sample(spark, toxic):
    docs, labels = toxic
    others = spark.range(100_000, 3_000_000).selectExpr("id as doc_id", "0L as toxic")
    training = docs.where("doc_id < 400")
    assert "gruk" in " ".join(fit_toxicity(training, labels.union(others)).voters)


def test_toxicity_without_labels_or_documents(toxic):
    docs, labels = toxic
    assert toxicity(docs, fit_toxicity(docs, labels.limit(0))).count() == 603
    assert toxicity(docs.limit(0), fit_toxicity(docs.limit(0), labels)).count() == 0


def test_words_beside_telling_ones_are_left_out():
    texts = [{"bad", "chair"}] * 6 + [{"bad"}] * 20 + [{"worse"}] * 9
    assert cover(texts, {"bad": 0, "chair": 3, "worse": 0}, 1.0) == ["bad", "worse"]
