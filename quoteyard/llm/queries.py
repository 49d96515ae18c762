"""The operators of this subpackage, each applied to whole tables of a source folder.

Every query takes ``(spark, root)``, where ``root`` holds the tables as
``<root>/<table>.parquet``, and returns one row per document unless it says
otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteyard.llm import (
    alignment,
    byte_pairs,
    decontaminate,
    jaccard_join,
    language,
    mixing,
    quality_net,
    quality_rules,
    repeats,
    sharding,
    toxicity,
    whitening,
)
from quoteyard.sources.tables import table_path

SHARDS = 8
# Weights of the sources in turn, by name.
MIX_WEIGHTS = [5, 2, 1]


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def _fold(parts: int) -> Column:
    """A document's part for holding out labels, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def _labelled(spark: SparkSession, root: str, label: str) -> DataFrame:
    """``doc_id`` and ``label`` of the documents that have this label."""
    return _table(spark, root, "labels").select("doc_id", F.col(label).alias("label")).where("label is not null")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Each document's language, learned from two thirds of the documents whose language is known."""
    documents = _table(spark, root, "documents").select("doc_id", "text", "lang", (_fold(3) == 1).alias("held_out"))
    model = language.train(documents.where("not held_out"))
    scored = documents.select("doc_id", "held_out", language.identify(model, F.col("text")).alias("found"))
    return scored.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Where each document lies among eight equal shards, and where with a ninth."""
    return sharding.place_documents(_table(spark, root, "documents"), sharding.even_tree(SHARDS))


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Each document's text counts and the verdict of fixed and learned quality rules."""
    return quality_rules.judge(_table(spark, root, "documents"), _labelled(spark, root, "quality"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Each document's probability of being good text, learned from four fifths of the labelled documents."""
    documents = _table(spark, root, "documents").select("doc_id", "text", (_fold(5) == 0).alias("held_out"))
    net = quality_net.train(documents.where("not held_out"), _labelled(spark, root, "quality"))
    scored = documents.select("doc_id", "held_out", quality_net.quality(net, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Each document's probability of being toxic, with the labelled examples that say so."""
    documents = _table(spark, root, "documents").select("doc_id", "text", (_fold(3) == 1).alias("held_out"))
    index = toxicity.train(documents.where("not held_out"), _labelled(spark, root, "toxic"))
    scored = documents.select("doc_id", "held_out", toxicity.toxicity(index, F.col("text")).alias("found"))
    return scored.select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.7).cast("int").alias("predicted"), "found.evidence")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Each pair of a document and a benchmark item of which it holds a passage."""
    return decontaminate.find_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def encode_and_check(documents: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` of each document, with SHA-256 digests of the ids and of the bytes that they decode to."""
    ranks = byte_pairs.read_ranks(vocabulary)
    return byte_pairs.encode(documents, ranks, as_bytes=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2("packed", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Digests of each document's byte-level BPE tokens; the vocabulary lies in the folder TOKENIZER_DIR names."""
    return encode_and_check(_table(spark, root, "documents"), tokenizer_file()).drop("ids")


def tokenizer_file(name: str = "byte_bpe_50k.tiktoken") -> str:
    """Path of a vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document is left without the 200-byte strings that occur elsewhere too."""
    left = repeats.remove_repeats(_table(spark, root, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Each document's number of five-word shingles and the group of similar documents it belongs to."""
    return jaccard_join.group_similar(_table(spark, root, "documents"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The leading whitened components of each embedding, counted in 1024ths from -100000 up."""
    vectors = _table(spark, root, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return whitening.whiten(vectors, "vec_id", whitening.Steps(1024, 100_000))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How a byte-level BPE and a SentencePiece model cut each document, and how common its token pairs are."""
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    return alignment.align_corpus(_table(spark, root, "documents"), alignment.Tokenizers.read(*files))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    return mixing.mix_documents(_table(spark, root, "documents"), MIX_WEIGHTS)
