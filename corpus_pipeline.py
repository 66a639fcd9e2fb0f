"""Turn a folder of documents into packed training sequences.

Each stage works on all documents that the stage before kept: junk goes, one document
of each group of near-duplicates stays, passages that an earlier document has are cut
out, documents with benchmark passages go, and the rest is tokenized and packed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.llm.common import saved
from hearthbook.llm.contamination import contamination
from hearthbook.llm.packing import pack, token_pieces
from hearthbook.llm.quality import accepted
from hearthbook.llm.queries import table, tokenizer_file
from hearthbook.llm.repeats import remove_repeats
from hearthbook.llm.simhash import near_duplicates


def key() -> Column:
    """What tells documents apart: the id, or for those without one a number from their text.

    Such numbers are high, so that of equal passages the one in a document with an id stays.
    """
    return F.coalesce(F.col("doc_id").cast("long"), F.pmod(F.xxhash64("text"), F.lit(1 << 62)) + F.lit(1 << 62))


def drop_junk(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return accepted(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document of the smallest id in each group; rows that share id and text count once.

    A document without an id stays only where no other of its group has one.
    """
    keyed = docs.withColumn("_key", key())
    groups = near_duplicates(keyed, shingle_words=4, max_bits=4, id_col="_key").withColumnRenamed("doc_id", "_key")
    copies = groups.groupBy("_key").agg(F.max(F.col("_key") == F.col("component_id")).alias("first")).where("not first")
    return keyed.join(copies, "_key", "left_anti").select(docs.columns).dropDuplicates(["doc_id", "text"])


def cut_shared_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that had nothing but shared passages stay with an empty text."""
    cut = remove_repeats(docs.withColumn("_key", key()), id_col="_key")
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with ten consecutive words of a benchmark item, or a whole shorter one, go."""
    keyed = docs.withColumn("_key", key())
    hits = contamination(keyed, table(spark, data_dir, "benchmark"), window=10, id_col="_key")
    hits = hits.where("size(spans) > 0").select(F.col("doc_id").alias("_key")).distinct()
    return keyed.join(hits, "_key", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, with the training sequence and the place there of each piece."""
    return pack(token_pieces(docs, tokenizer_file(), max_tokens=4096), max_tokens=4096)


STAGES = [
    ("quality", drop_junk),
    ("near_duplicates", drop_near_duplicates),
    ("shared_passages", cut_shared_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, each written as Parquet below the checkpoint folder and read by the next."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name)
    return docs
