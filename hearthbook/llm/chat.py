"""Render conversations as training text and find each turn in it.

The template is a black box: it gets a list of turns and returns their text.  To
find a turn, successive prefixes of the conversation are rendered and compared.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import pick

Turns = list[tuple[str, str]]  # role and text

_SPANS = "array<struct<start:long,end:long,text_start:long,text_end:long,trained:boolean>>"


def format_conversations(rows: DataFrame, template: Callable[[Turns], str] | None = None,
                         trained_roles: tuple[str, ...] = ("assistant",), conv_col: str = "conv_id",
                         turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted``, ``spans`` and ``rewritten_turn``.

    ``spans`` holds, for each turn in order, where it starts and ends in
    ``formatted`` (code points), where its text does, and whether training counts
    its loss.  ``rewritten_turn`` is null, or the number of the first turn (from 0)
    whose coming changes what was rendered before it, or whose text the template
    doesn't copy in one piece; ``spans`` is null then, as the text cannot be masked.

    Turns go by ``turn``, null first, then by role and text; repeated rows are
    repeated turns.  Null roles and texts are empty, rows without ``conv_id`` are one
    conversation, and a table without rows gives none.  A conversation is one row, so
    it has to fit a task; prefixes cost time in the square of its turns.
    """
    template = template or instruction_template
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = (pick(rows, conv_id=conv_col, turn=turn_col, role=role_col, text=text_col)
             .select("conv_id", F.col("turn").cast("long").alias("turn"), F.col("role").cast("string").alias("role"),
                     F.col("text").cast("string").alias("text"))
             .groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns")))
    schema = whole.select("conv_id", F.lit("").alias("formatted"), F.lit(None).cast(_SPANS).alias("spans"),
                          F.lit(None).cast("int").alias("rewritten_turn")).schema

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [render([(t["role"], t["text"]) for t in turns], template, trained_roles)
                     for turns in batch.column("turns").to_pylist()]
            spans = [f.spans and [s._asdict() for s in f.spans] for f in found]
            kind = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("text_start", pa.int64()),
                              ("text_end", pa.int64()), ("trained", pa.bool_())])
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array([f.text for f in found], pa.string()),
                 pa.array(spans, pa.list_(kind)), pa.array([f.rewritten for f in found], pa.int32())], schema.names)

    return whole.mapInArrow(per_batch, schema)


class Span(NamedTuple):
    start: int
    end: int
    text_start: int
    text_end: int
    trained: bool


class Rendered(NamedTuple):
    text: str
    spans: list[Span] | None
    rewritten: int | None


def render(turns: Turns, template: Callable[[Turns], str], trained_roles: tuple[str, ...]) -> Rendered:
    spans: list[Span] = []
    before = template([])
    for number, (role, text) in enumerate(turns):
        after = template(turns[:number + 1])
        # Two texts that share no character show what the template puts around any text.
        probes = [template([*turns[:number], (role, mark)]) for mark in "xy"]
        if not all(p.startswith(before) for p in (after, *probes)):
            return Rendered(template(turns), None, number)
        new, first, second = (p[len(before):] for p in (after, *probes))
        head, tail = len(commonprefix([first, second])), len(commonprefix([first[::-1], second[::-1]]))
        if len(new) < head + tail or not new.startswith(first[:head]) or not new.endswith(first[len(first) - tail:]):
            return Rendered(template(turns), None, number)
        spans.append(Span(len(before), len(after), len(before) + head, len(after) - tail, role in trained_roles))
        before = after
    return Rendered(before, spans, None)


# A control string, or one that is escaped by backslashes before its last character.
_CONTROL = re.compile(r"(\[/?INST|</?s)(\\*)(?=[\]>])")
_ESCAPED = re.compile(r"(\[/?INST|</?s)\\(\\*)(?=[\]>])")


def instruction_template(turns: Turns) -> str:
    """``[INST]role[/INST]text</s>`` for every turn, with control strings inside texts escaped."""
    return "".join(f"[INST]{escape(role)}[/INST]{escape(text)}</s>" for role, text in turns)


@lru_cache(maxsize=4096)  # each turn is rendered once for every turn after it
def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def read_turn(text: str) -> tuple[str, str]:
    """Role and text of one turn that :func:`instruction_template` wrote."""
    role, text = text.removeprefix("[INST]").removesuffix("</s>").split("[/INST]", 1)
    return unescape(role), unescape(text)
