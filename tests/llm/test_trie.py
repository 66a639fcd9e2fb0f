"""Tries of conversations that are made up for the tests, against plain dictionaries."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from hearthbook.llm.queries import conversation_prefixes
from hearthbook.llm.trie import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, node string"


def made_up_rows():
    rng = random.Random(5)
    rows = []
    for conv in range(150):
        turns = [(rng.choice(["user", "assistant", None]), rng.choice(["hi", "é漢", "", None])) for _ in range(rng.randint(1, 6))]
        turns = [("user", "a common start"), ("assistant", "yes")] * (conv % 3 > 0) + turns * (conv % 4 > 0)
        rows += [(conv * 7, i or None, role, text, "clashes") for i, (role, text) in enumerate(turns)]
    rows += [(2000, i, "user", f"long {i}", "") for i in range(300)] + [(2000, 5, "user", "long 5", "")]
    rng.shuffle(rows)
    return rows


def brute_force(rows, ids):
    turns = {i: [] for i in ids}
    for conv, turn, role, text, _ in rows:
        turns[conv].append((-1 if turn is None else turn, role or "", text or ""))
    paths = {conv: [t[1:] for t in sorted(found)] for conv, found in turns.items()}
    members, children = defaultdict(list), defaultdict(set)
    for conv in sorted(paths):
        for depth in range(len(paths[conv]) + 1):
            members[tuple(paths[conv][:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].add(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * len(node[-1][1].encode() if node else b"")
    for node, convs in members.items():
        ends = ",".join(str(c) for c in convs if len(paths[c]) == len(node))
        yield (convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), len(children[node]),
               leaves[node], saved[node], sha256(ends.encode()).hexdigest())


@pytest.mark.parametrize("shard", [2, 4096])
def test_nodes_equal_a_brute_force_trie(spark, monkeypatch, shard):
    monkeypatch.setattr("hearthbook.llm.queries.prefix_trie", lambda *a: prefix_trie(*a, shard_conversations=shard))
    rows = made_up_rows()
    ids = sorted({r[0] for r in rows} | {3, 5000})  # two without turns
    got = conversation_prefixes(spark.createDataFrame([*rows, (None, 1, "user", "no id", "")], SCHEMA),
                                spark.createDataFrame([(i,) for i in ids], "conv_id long"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(brute_force(rows, ids), key=str)


def test_ends_are_the_conversations_without_further_turns(spark):
    rows = [(c, 0, "user", "copy", "") for c in range(9)] + [(4, 1, "user", "more", "")]
    trie = prefix_trie(spark.createDataFrame(rows, SCHEMA), shard_conversations=2)
    depth = {bytes(r.node): r.depth for r in trie.nodes.collect()}
    ends = sorted((depth[bytes(r.node)], r.conv_ids) for r in trie.ends.collect())
    assert [i for d, ids in ends if d == 1 for i in ids] == [0, 1, 2, 3, 5, 6, 7, 8] and ends[-1] == (2, [4])
    assert len(ends) > 2


def test_no_rows(spark):
    assert conversation_prefixes(spark.createDataFrame([], SCHEMA)).count() == 0
