"""Token ids against the tokenizer library, and back to the texts."""

import os
import random

import numpy as np
import pytest
import tiktoken

from hearthbook.llm.byte_bpe import MATRIX_BYTES, PATTERN, decode, encode, vocabulary

SCHEMA = "doc_id long, text string, tokens int, Decoded string"


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=vocabulary(ranks).ids, special_tokens={})


def made_up_texts():
    rng = random.Random(4)
    signs = [chr(c) for c in [*range(1, 0x3000), *rng.sample(range(0x10000, 0x110000), 2000)]] + list(" \n\t'strevm012") * 300
    texts = ["".join(rng.choices(signs, k=rng.randint(1, 40))) for _ in range(2000)]
    texts += ["".join(rng.choices("etaoinshr中文", k=rng.randint(1, 400))) for _ in range(300)]
    texts += [letter * n for letter in ("a", "=", " ", "é") for n in (1, MATRIX_BYTES - 1, MATRIX_BYTES, MATRIX_BYTES + 1, 9000)]
    return [*texts, "it's ՘ new", "\U000323b0中", "<|endoftext|>", "", None, "again", "again"]


def test_ids_equal_the_library_and_decode_to_the_text(spark, ranks, library):
    texts = made_up_texts()
    rows = [(i if i % 50 else None, t, i, "clashes") for i, t in enumerate(texts)]
    got = decode(encode(spark.createDataFrame(rows, SCHEMA), ranks), ranks).collect()
    want = [(r[0], library.encode_ordinary(r[1] or ""), (r[1] or "").encode()) for r in rows]
    assert sorted(((r.doc_id, np.frombuffer(r.tokens, "<u4").tolist(), bytes(r.decoded)) for r in got), key=repr) == \
        sorted(want, key=repr)
    assert all(r.n_tokens * 4 == len(r.tokens) for r in got)


def test_every_character_is_split_as_the_library_does(ranks, library):
    from hearthbook.llm.byte_bpe import Encoder

    texts = [f"a{chr(c)}b 1{chr(c)}2" for c in range(0x110000) if not 0xD800 <= c < 0xE000 and (c < 0x30000 or c % 97 == 0)]
    encoder = Encoder(vocabulary(ranks))
    for at in range(0, len(texts), 20_000):
        part = texts[at:at + 20_000]
        assert encoder(part) == [np.array(ids, "<u4").tobytes() for ids in library.encode_ordinary_batch(part)]


def test_no_ids_and_no_rows(spark, ranks):
    got = decode(spark.createDataFrame([(None,), (b"",)], "tokens binary"), ranks).collect()
    assert [r.decoded for r in got] == [None, b""]
    assert decode(encode(spark.createDataFrame([], SCHEMA), ranks), ranks).count() == 0
