"""Token ids against the tokenizer itself, and packings against their limits."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hearthbook.llm.packing import best_fit, encoder, pack, token_pieces

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR names no tokenizer")


@needs_tokenizer
@settings(max_examples=400, deadline=None)
@given(st.text(max_size=30) | st.text("aZ'stΣσİ ́é1²_.\x1c\x85 \n<|endoftext|>", max_size=40)
       | st.just("a<|endoftext|>b"))
def test_ids_equal_the_tokenizer(text):
    want = encoder(PATH).whole.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(encoder(PATH)(text), "<u4").tolist() == want


@needs_tokenizer
def test_pieces_join_to_the_document(spark):
    texts = ["one two three, four's", None, "", "word " * 100, "word " * 7, "x"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = token_pieces(df, PATH, max_tokens=8).orderBy("doc_id", "piece").collect()
    tokenizer = Tokenizer.from_file(PATH)
    for doc, text in enumerate(texts):
        own = [r for r in rows if r.doc_id == doc]
        ids = np.frombuffer(b"".join(r.tokens for r in own), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert [r.piece for r in own] == list(range(len(own)))
        assert [r.start for r in own] == [8 * i for i in range(len(own))]
        assert all(r.length == 8 for r in own[:-1]) and own[-1].length == len(ids) - 8 * (len(own) - 1)


def test_sequences_keep_every_limit(spark):
    rng = np.random.default_rng(4)
    lengths = [int(x) for x in np.minimum(100, rng.exponential(25, 3000) + 1)]
    df = spark.createDataFrame([(i, n, "kept", 5) for i, n in enumerate(lengths)],
                               "doc_id long, length long, note string, offset int")
    short = [n for n in lengths if n < 70]
    for limits, least in (({}, sum(lengths) / 100), ({"max_documents": 3}, 1000),
                          ({"max_attention": 5000}, max(sum(short) / 100, sum(n * n for n in short) / 5000))):
        own = df.where("length < 70") if "max_attention" in limits else df
        rows = pack(own, 100, **limits).collect()
        assert len(rows) == own.count() and all(r.note == "kept" for r in rows)
        bins = {}
        for r in rows:
            bins.setdefault(r.sequence_id, []).append(r)
        for held in bins.values():
            held.sort(key=lambda r: r.offset)
            assert [r.offset for r in held] == np.cumsum([0, *(r.length for r in held)])[:-1].tolist()
            assert sum(r.length for r in held) <= 100
            assert len(held) <= limits.get("max_documents", 100)
            assert sum(r.length ** 2 for r in held) <= limits.get("max_attention", 10_000)
        assert len(bins) <= (1.2 if limits else 1.01) * least + 1


def test_many_groups_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr("hearthbook.llm.packing.GROUP_PIECES", 50)
    df = spark.range(1000).selectExpr("if(id % 9 = 0, null, id) doc_id", "if(id % 7 = 0, null, id % 10) length")
    rows = pack(df, 10).collect()
    assert len(rows) == 1000
    assert len({(r.sequence_id, r.offset) for r in rows if r.length}) == sum(bool(r.length) for r in rows)
    same = pack(spark.range(1000).selectExpr("cast(null as long) doc_id", "3L length"), 10).collect()
    assert len({r.sequence_id >> 32 for r in same}) > 10  # equal pieces are spread over the groups
    assert pack(df.limit(0), 10).count() == 0
    with pytest.raises(ValueError):
        best_fit(np.array([11]), np.array([10.0, 10, 100]))
