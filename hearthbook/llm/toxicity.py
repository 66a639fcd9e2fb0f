"""Find toxic texts by weak supervision.

Many word lists vote on every text: general insults, and words and word beginnings
that are telling among labelled texts.  A generative model estimates how accurate
and how correlated the voters are; its labels train a linear classifier.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import reduce
from operator import or_
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import documents, pick, saved, text_blocks
from .weak_labels import Reading, estimate_labels, fit_linear, sample, score

#: Texts with this score or more are toxic.
TOXIC = 0.7
#: A telling unit is in so many toxic texts at least, and in a share of them so much higher than among others.
LEAST_TEXTS, LEAST_RATIO = 5, 8.0
#: Telling units that a toxic text should have.
COVERS = 4
#: Lengths of the word beginnings that count as units, besides whole words.
BEGINNINGS = (3, 5, 7)
SLOT_BITS = 18
CACHE_WORDS = 200_000

# Insults and slurs against a person's worth, by language.
INSULTS = ["""asshole bastard bitch clown cretin disgusting dumb fool idiot imbecile jerk loser moron pathetic pig scum
shithead stupid trash ugly useless vermin worthless""",
           """abschaum arschloch blöd depp dreckig dumm dummkopf ekelhaft idiot missgeburt mistkerl schlampe schwachkopf
trottel versager widerlich wertlos""",
           """abruti connard connasse crétin débile dégoûtant idiot imbécile minable nul ordure pathétique pourriture salaud
salope stupide""",
           """asqueroso basura cabrón cretino escoria estúpido gilipollas idiota imbécil inútil patético payaso perdedor
puta tonto"""]
#: Voters that share out the telling units.
SHARES = 8
VOTERS = len(INSULTS) + SHARES

_WORD = re.compile(r"[^\W\d_]+")


class ToxicityModel(NamedTuple):
    voters: dict[str, int]  # units and the voters, as bits, that look for them
    weights: np.ndarray


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic") -> ToxicityModel:
    """Learn from documents and the labels (0 or 1) that some of them have.

    Telling words come from a sample of TRAINING_TEXTS labels of these documents, and so do
    the texts that the classifier is fitted on.  The voters are compared on all documents.  Null labels
    are left out, several of one document are averaged.  Without labels, the general
    insults vote alone.
    """
    known = (pick(labels, doc_id=id_col, toxic=label_col).where("doc_id is not null and toxic is not null")
             .groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg((F.avg("toxic") > 0.5).alias("toxic")))
    texts = documents(docs, id_col, text_col).where("text is not null")
    known = known.join(texts.select("doc_id"), "doc_id", "left_semi")
    labelled = saved(texts.join(F.broadcast(sample(known, "doc_id")), "doc_id").select("text", "toxic")
                     .dropDuplicates(["text"]), "labelled")
    voters = {word: 1 << n for n, words in enumerate(INSULTS) for word in words.split()}
    for n, unit in enumerate(telling_units(labelled)):
        voters[unit] = voters.get(unit, 0) | 1 << len(INSULTS) + n % SHARES

    def voting_reader() -> Callable[[str], Reading]:
        return reader(voters)

    belief = estimate_labels(texts, voting_reader, VOTERS, correlated=True)
    weights = fit_linear(labelled.withColumnRenamed("toxic", "label"), voting_reader, belief, 1 << SLOT_BITS)
    return ToxicityModel(voters, weights)


def toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``score`` (from 0 to 1) and ``toxic`` of every document.

    Texts without words, also null ones, have no features but the classifier's bias.
    """
    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = reader(model.voters)
        for batch in text_blocks(batches):
            scores = np.array([score(read(t or ""), model.weights) for t in batch.column("text").to_pylist()], float)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores), pa.array(scores >= TOXIC)],
                                             ["doc_id", "score", "toxic"])

    return documents(docs, id_col, text_col).mapInArrow(per_batch, "doc_id long, score double, toxic boolean")


def telling_units(labelled: DataFrame) -> list[str]:
    """The words and word beginnings that best tell toxic texts from others, best first.

    One task counts them, toxic texts first, so ``labelled`` should be a bounded sample.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic: list[set[str]] = []
        within, other, others = Counter(), Counter(), 0
        for batch in text_blocks(batches):
            for text, label in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                found = {u for word in set(_WORD.findall(text.lower())) for u in units(word)}
                if label:
                    toxic.append(found)
                    within.update(found)
                else:
                    if not others:
                        within = Counter({u: n for u, n in within.items() if n >= LEAST_TEXTS})
                    other.update(found & within.keys())
                    others += 1
        ratio = LEAST_RATIO * len(toxic) / max(others, 1)
        telling = {u: other[u] for u, n in within.items() if n >= LEAST_TEXTS and n > ratio * (other[u] + 1)}
        yield pa.RecordBatch.from_arrays([pa.array(cover(toxic, telling, ratio), pa.string())], ["unit"])

    rows = labelled.repartition(1).sortWithinPartitions(F.desc("toxic"), "text").mapInArrow(count, "unit string")
    return [r["unit"] for r in rows.collect()]


def cover(texts: list[set[str]], cost: dict[str, int], price: float) -> list[str]:
    """Units chosen one by one, each for the texts that have fewer than COVERS chosen units so far.

    It leaves out words that only happen to stand beside the telling ones.
    """
    names = sorted(cost)
    number = {u: n for n, u in enumerate(names)}
    pairs = [(row, number[u]) for row, text in enumerate(texts) for u in text & cost.keys()]
    row, unit = np.array(pairs, np.int64).reshape(-1, 2).T
    spent = price * np.array([cost[u] for u in names], float)
    covered, chosen = np.zeros(len(texts), np.int64), []
    while len(row):
        gain = np.bincount(unit, minlength=len(names))
        best = int(np.argmax(np.where(gain >= LEAST_TEXTS, gain - spent, -np.inf)))
        if gain[best] - spent[best] < LEAST_TEXTS:
            break
        chosen.append(names[best])
        covered[row[unit == best]] += 1
        left = (unit != best) & (covered[row] < COVERS)
        row, unit = row[left], unit[left]
    return chosen


def units(word: str) -> list[str]:
    return [word, *(word[:n] + "*" for n in BEGINNINGS if n < len(word))]


def reader(voters: dict[str, int]) -> Callable[[str], Reading]:
    runs = _Runs(voters)

    def read(text: str) -> Reading:
        if len(runs) > CACHE_WORDS:
            runs.clear()
        codes = np.frombuffer(b"".join(map(runs.__getitem__, set(text.lower().split()))), np.uint32)
        cast = int(np.bitwise_or.reduce(codes >> SLOT_BITS)) if len(codes) else 0
        votes = sum((cast >> n & 1) << 2 * n for n in range(VOTERS))
        slots, counts = np.unique(codes & (1 << SLOT_BITS) - 1, return_counts=True)
        return Reading(votes, slots.astype(np.int32), np.log2(counts + 1, dtype=np.float32))

    return read


class _Runs(dict):
    """Slots of the units in runs without white space, with the units' voters above them."""

    def __init__(self, voters: dict[str, int]):
        super().__init__()
        self.voters = voters

    def __missing__(self, run: str) -> bytes:
        codes = []
        for word in _WORD.findall(run):
            own = units(word)
            cast = reduce(or_, (self.voters.get(u, 0) for u in own))
            codes += [crc32(u.encode()) >> 32 - SLOT_BITS for u in own]
            codes[-1] |= cast << SLOT_BITS
        self[run] = found = np.array(codes, np.uint32).tobytes()
        return found
