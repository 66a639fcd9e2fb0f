"""A trie of whole conversations: which of them start alike, and how much text they share.

Conversations are sorted by their turns and cut into shards.  Each shard has an index
from (position, turn) to a bitset of conversations; a node's children are the
intersections of its own bitset with the entries of the next position.  Only nodes at
the edges of a shard can go on in the next one, so only those are put together after.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from hashlib import blake2b
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import pick, saved

#: A shard has at most so many conversations, and so many turns unless one has more.
SHARD_CONVERSATIONS = 4096
SHARD_TURNS = 1 << 16

_ROOT = bytes(16)
_LOCAL = ("shard long, node binary, parent binary, depth long, conv_id long, parent_conv_id long, n_convs long, "
          "size long, n_children long, n_leaves long, saved_bytes long, edge boolean, edge_parent boolean, "
          "ends array<long>")


class Trie(NamedTuple):
    """``nodes`` and, for nodes where conversations end, ``ends``.

    ``nodes``: ``node`` and ``parent`` (digests of the turns up to there; the root has no
    parent), ``conv_id`` and ``parent_conv_id`` (smallest members), ``depth``, ``n_convs``
    (members), ``n_children``, ``n_leaves`` (childless nodes from here down) and
    ``saved_bytes`` (text of all nodes from here down that would be stored again
    without the trie, in UTF-8).

    ``ends``: ``node`` and ``conv_ids``, the members without further turns, ascending.  A
    node has several rows if they are many; each row's ids are above or below all of another's.
    """

    nodes: DataFrame
    ends: DataFrame


def prefix_trie(rows: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id",
                turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
                shard_conversations: int = SHARD_CONVERSATIONS) -> Trie:
    """The trie of all conversations, by role and text of their turns.

    ``rows`` has a turn each; ``conversations`` may name others that have no turns and
    end at the root.  Turns go by ``turn``, null first, then by content; repeated rows are
    repeated turns.  Null roles and texts are empty.  Rows without ``conv_id`` are left
    out; without any conversation there are no nodes.  Turns are reduced to digests
    before they are shuffled, and those of one conversation have to fit a task.
    """
    turns = pick(rows, conv_id=conv_col, turn=turn_col, role=role_col, text=text_col).select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    content = F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text")
    turns = turns.select("conv_id", F.struct(
        "turn", F.substring(F.unhex(F.sha2(content, 256)), 1, 16).alias("digest"),
        F.octet_length("text").cast("long").alias("size")).alias("entry"))
    if conversations is not None:
        turns = turns.unionByName(pick(conversations, conv_id=conv_col).select(
            F.col("conv_id").cast("long").alias("conv_id"), F.lit(None).cast(turns.schema["entry"].dataType).alias("entry")))
    whole = (turns.where("conv_id is not null").groupBy("conv_id")
             .agg(F.sort_array(F.collect_list("entry")).alias("entries"))
             .select("conv_id", F.col("entries.digest").alias("path"), F.col("entries.size").alias("sizes")))
    ordered = saved(whole, "conversation-paths").repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    local = saved(ordered.mapInArrow(partial(_shards, shard_conversations), _LOCAL), "trie-shards")
    edges = _edges(local.where("edge"))

    keys = ["node", "parent", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"]
    smallest = edges.select("node", F.col("conv_id").alias("smallest"))
    # By shard and parent, so that the many children of a common beginning are not one group.
    parents = (local.where("edge").select("shard", "node").join(smallest, "node")
               .select("shard", F.col("node").alias("parent"), "smallest"))
    inner = local.where("not edge")
    below = (inner.where("edge_parent").join(parents, ["shard", "parent"])
             .withColumn("parent_conv_id", F.col("smallest")))
    tops = (edges.join(smallest.withColumnRenamed("node", "parent"), "parent", "left")
            .withColumn("parent_conv_id", F.col("smallest")))
    nodes = inner.where("not edge_parent").select(keys).union(below.select(keys)).union(tops.select(keys))
    return Trie(nodes, local.where("size(ends) > 0").select("node", F.col("ends").alias("conv_ids")))


def _shards(conversations: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = count(TaskContext.get().partitionId() << 32)
    for batch in batches:
        turns = np.r_[0, np.cumsum(batch.column("path").value_lengths().to_numpy(zero_copy_only=False))]
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(turns, turns[start] + SHARD_TURNS, "right")) - 1
            end = min(max(end, start + 1), start + conversations, batch.num_rows)
            part = batch.slice(start, end - start)
            found = shard_nodes(*(part.column(c).to_pylist() for c in ("conv_id", "path", "sizes")))
            own = next(number)
            yield pa.RecordBatch.from_pylist([{"shard": own, **row} for row in found], _arrow_schema())
            start = end


def _arrow_schema() -> pa.Schema:
    kinds = {"long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_(), "array<long>": pa.list_(pa.int64())}
    return pa.schema([(name, kinds[kind]) for name, kind in map(str.split, _LOCAL.split(", "))])


def shard_nodes(conv_ids: list[int], paths: list[list[bytes]], sizes: list[list[int]]) -> list[dict]:
    """All nodes of conversations that are sorted by path and id, each with its parent before it.

    For nodes at an edge, which the first or the last conversation passes, sums of
    children hold those that are at no edge, for the rest may be incomplete.
    """
    order = sorted(range(len(conv_ids)), key=conv_ids.__getitem__)  # the lowest bit is the smallest id
    index: list[dict[bytes, int]] = []
    longer: list[int] = []  # conversations that have a turn at the position
    for bit, place in enumerate(order):
        path = paths[place]
        while len(index) < len(path):
            index.append(defaultdict(int))
            longer.append(0)
        for position, turn in enumerate(path):
            index[position][turn] |= 1 << bit
            longer[position] |= 1 << bit
    longer.append(0)
    outermost = 1 << order.index(0) | 1 << order.index(len(order) - 1)

    members = [(1 << len(order)) - 1]
    nodes = [{"node": _ROOT, "parent": None, "depth": 0, "size": 0, "edge": True, "edge_parent": False,
              "parent_conv_id": None}]
    above, open_ = [-1], [0]
    while open_:
        at = open_.pop()
        node, own, depth = nodes[at], members[at], nodes[at]["depth"]
        rest = own & longer[depth]
        ids = [conv_ids[order[b]] for b in _bits(own ^ rest)]
        node |= {"conv_id": conv_ids[order[_lowest(own)]], "n_convs": own.bit_count(), "ends": ids,
                 "n_children": 0, "n_leaves": 0, "saved_bytes": 0}
        while rest:
            place = order[_lowest(rest)]
            turn = paths[place][depth]
            child = own & index[depth][turn]
            rest ^= child
            open_.append(len(nodes))
            above.append(at)
            members.append(child)
            nodes.append({"node": blake2b(node["node"] + turn, digest_size=16).digest(), "parent": node["node"],
                          "depth": depth + 1, "size": sizes[place][depth], "edge": bool(child & outermost),
                          "edge_parent": node["edge"], "parent_conv_id": node["conv_id"]})
    for at in range(len(nodes) - 1, 0, -1):
        node, parent = nodes[at], nodes[above[at]]
        if not node["edge"]:
            node["n_leaves"] = node["n_leaves"] or 1
            node["saved_bytes"] += (node["n_convs"] - 1) * node["size"]
            for name, value in (("n_children", 1), ("n_leaves", node["n_leaves"]), ("saved_bytes", node["saved_bytes"])):
                parent[name] += value
    return nodes


def _lowest(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _bits(bits: int) -> Iterator[int]:
    while bits:
        yield _lowest(bits)
        bits &= bits - 1


def _edges(local: DataFrame) -> DataFrame:
    """Nodes at edges, put together from all shards that have a part of them."""
    total = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_bytes")]
    whole = saved(local.groupBy("node").agg(F.first("parent").alias("parent"), F.first("depth").alias("depth"),
                                            F.first("size").alias("size"), F.min("conv_id").alias("conv_id"), *total), "trie-edges")
    children = whole.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("more"))
    whole = whole.join(children, "node", "left").withColumn("n_children", F.expr("n_children + coalesce(more, 0)"))
    sums = whole.select("node", F.col("parent").alias("up"),
                        F.expr("if(n_children = 0, 1, n_leaves)").alias("leaves"),
                        F.expr("saved_bytes + (n_convs - 1) * size").alias("bytes"))
    # Each node adds its sums to the ancestor 1, 2, 4, ... levels above until all have reached the root.
    while True:
        sums = saved(sums, "trie-sums")
        if sums.where("up is not null").isEmpty():
            break
        added = (sums.where("up is not null").groupBy(F.col("up").alias("node"))
                 .agg(F.sum("leaves").alias("more_leaves"), F.sum("bytes").alias("more_bytes")))
        further = sums.select(F.col("node").alias("up"), F.col("up").alias("next"))
        sums = sums.join(added, "node", "left").join(further, "up", "left").select(
            "node", F.col("next").alias("up"), F.expr("leaves + coalesce(more_leaves, 0)").alias("leaves"),
            F.expr("bytes + coalesce(more_bytes, 0)").alias("bytes"))
    return (whole.drop("n_leaves", "saved_bytes").join(sums.drop("up"), "node")
            .withColumnsRenamed({"leaves": "n_leaves", "bytes": "saved_bytes"}))
