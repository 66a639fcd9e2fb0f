"""Ready-to-run jobs over the text tables of a data set folder.

Each takes ``(spark, data_dir)`` and returns the operator's results with texts and
token lists reduced to counts and digests, so that they are cheap to store and compare.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .byte_bpe import decode, encode
from .chat import format_conversations, read_turn, unescape
from .contamination import contamination
from .language import fit_languages, identify
from .negatives import hard_negatives
from .packing import pack, token_pieces
from .quality import fit_quality, judge
from .repeats import remove_repeats
from .simhash import near_duplicates
from .toxicity import fit_toxicity, toxicity
from .trie import prefix_trie
from .vectors import near_vectors
from .web_text import extract_text


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file() -> str:
    """The tokenizer of the training sequences, below the folder TOKENIZER_DIR of every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def formatted_conversations(rows: DataFrame) -> DataFrame:
    """Digests of all turns and of the trained text, read back from formatted conversations."""
    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch.column("formatted").to_pylist(), batch.column("spans").to_pylist()):
                turns = "".join("{}\n{}\n".format(*read_turn(text[s["start"]:s["end"]])) for s in spans)
                loss = "".join(unescape(text[s["text_start"]:s["text_end"]]) for s in spans if s["trained"])
                out.append((len(spans), sha256(turns.encode()).hexdigest(), len(loss),
                            sha256(loss.encode()).hexdigest(), len(text)))
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            columns = zip(*out) if out else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return format_conversations(rows).mapInArrow(
        per_batch, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                   "formatted_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    texts = extract_text(table(spark, data_dir, "pages"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents after passages that an earlier document has are cut out, and where they stood."""
    return remove_repeats(table(spark, data_dir, "documents")).select("doc_id", "text", "removed")


def held_out() -> Column:
    """Whether a document is kept from all training, to measure models on: one in three, by its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model of the documents that are not held out."""
    docs = table(spark, data_dir, "documents")
    found = identify(docs, fit_languages(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), F.col("lang").alias("lang_pred"), "score", "ambiguous")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are well-formed prose, by heuristics that are weighed without labels."""
    docs = table(spark, data_dir, "documents")
    return judge(docs, fit_quality(docs))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic every document is, by a model of the documents that are not held out."""
    docs = table(spark, data_dir, "documents")
    found = toxicity(docs, fit_toxicity(docs.where(~held_out()), table(spark, data_dir, "labels")))
    return found.select("doc_id", held_out().alias("held_out"), "score", F.col("toxic").cast("int").alias("predicted"))


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in passages of ten benchmark words, and of which items."""
    found = contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), window=10)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
                        _digest(F.concat_ws(",", "item_ids")).alias("items_sha256"), (hit > 0).alias("contaminated"))


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors of one label with a cosine of 0.93 or more, as link counts and groups."""
    return near_vectors(table(spark, data_dir, "embeddings"), threshold=0.93)


def training_negatives(rows: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth vector and each of its five nearest of the same label."""
    return hard_negatives(rows.withColumn("anchor", F.expr("vec_id % 100 = 0")))


def near_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints of four-word shingles differ in 4 bits or fewer."""
    found = near_duplicates(table(spark, data_dir, "documents"), shingle_words=4, max_bits=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of at most 4096 tokens."""
    pieces = token_pieces(table(spark, data_dir, "documents"), tokenizer_file(), max_tokens=4096)
    return pack(pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens"), max_tokens=4096)


def byte_encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, and digests of their token ids and of the text decoded from these."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    found = decode(encode(table(spark, data_dir, "documents"), ranks), ranks)
    return found.select("doc_id", "n_tokens", _digest("tokens").alias("ids_sha256"), _digest("decoded").alias("decoded_sha256"))


def conversation_prefixes(rows: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What conversations share at each common beginning, and a digest of the ids of those that end there."""
    def per_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, sha256()
        for batch in batches:
            done = []
            for key, ids in zip(batch.column("node").to_pylist(), batch.column("conv_ids").to_pylist()):
                if key != node:
                    if node is not None:
                        done.append((node, digest.hexdigest()))
                    node, digest = key, sha256()
                else:
                    digest.update(b",")
                digest.update(",".join(map(str, ids)).encode())
            yield _end_digests(done)
        if node is not None:
            yield _end_digests([(node, digest.hexdigest())])

    trie = prefix_trie(rows, conversations)
    ends = (trie.ends.repartition("node").sortWithinPartitions("node", F.col("conv_ids")[0])
            .mapInArrow(per_partition, "node binary, ends_sha256 string"))
    return trie.nodes.join(ends, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("saved_bytes").alias("saved_tokens"), F.coalesce("ends_sha256", _digest(F.lit(""))).alias("ends_sha256"))


def _end_digests(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    nodes, digests = zip(*rows) if rows else ([], [])
    return pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(digests, pa.string())], ["node", "ends_sha256"])


def _digest(text: Column | str) -> Column:
    return F.sha2(text, 256)
