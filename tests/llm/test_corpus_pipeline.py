"""The whole pipeline over documents that are made up for the test."""

import os
import random

import pytest

import corpus_pipeline

RNG = random.Random(6)


def prose(n):
    small = "the of and to in is it was for on".split()
    return " ".join(RNG.choice(small) if RNG.random() < 0.4 else "".join(RNG.choices("aeioulmnrst", k=6)) for _ in range(n))


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder of tokenizers")
def test_stages(spark, tmp_path):
    shared, item = prose(80), prose(30)
    rows = [(i, prose(150)) for i in range(60)]
    rows += [(100, rows[3][1]), (101, rows[4][1] + " end"), (102, prose(99) + " " + shared + " " + prose(99)),
             (103, prose(99) + " " + shared + " " + prose(99)), (104, prose(50) + " " + item + " " + prose(50)),
             (105, " ".join(w + "###" for w in prose(90).split())), (106, None), (107, ""), (None, prose(120))]
    docs = spark.createDataFrame([(i, t, "en", None, len(t or "")) for i, t in [*rows, rows[5]]],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("q1", item)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    kept = {r.doc_id: r for r in docs.collect()}
    assert set(kept) == {*range(60), 102, 103, None}
    assert shared[50:400] in kept[102].text and shared[50:400] not in kept[103].text
    assert all(r.n_chars == len(r.text) for r in kept.values())
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == set(kept)


def test_documents_without_an_id(spark, tmp_path):
    shared, item = prose(80), prose(30)
    texts = [(1, prose(150)), (2, f"{prose(99)} {shared} {prose(99)}")]
    own = prose(120)
    texts += [(None, texts[0][1] + " end"), (None, f"{prose(99)} {shared} {prose(99)}"), (None, f"{prose(50)} {item} {prose(50)}"),
              (None, own)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    spark.createDataFrame([("q1", item)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        docs = stage(spark, docs, str(tmp_path))
    kept = docs.collect()
    assert {r.text for r in kept} >= {texts[0][1], texts[1][1], own} and len(kept) == 4
    assert [shared in r.text for r in kept].count(True) == 1
