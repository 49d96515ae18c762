"""Turn a table of raw documents into token ids for training.

Documents of no known language go, one document of each group of near
duplicates stays, passages that occur more than once are cut, documents with
benchmark passages go, and what is left is encoded. Each stage reads what the
one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteyard.llm import decontaminate, jaccard_join, language, queries, repeats
from quoteyard.session import new_output_dir
from quoteyard.sources.tables import table_path

# The most likely language of a kept text is at least this likely.
LEAST_SCORE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is in one of the languages that the table names; ``lang`` stays as it was."""
    model = language.train(docs)
    fits = F.lit(False)
    for lang, least in language.least_fits(model, docs).items():
        fits |= (F.col("_found.lang") == lang) & (F.col("_found.fit") >= least)
    found = language.identify(model, F.col("text"))
    return docs.withColumn("_found", found).where((F.col("_found.score") >= LEAST_SCORE) & fits).drop("_found")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document of smallest id of each group of near duplicates."""
    first = jaccard_join.group_similar(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi")


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that stand elsewhere too; those of which nothing is left go."""
    cut = repeats.remove_repeats(docs, as_text=True).withColumn("text", F.col("kept"))
    left = cut.where(F.trim("text") != "")
    sized = {"n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {}
    return left.withColumns(sized).select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontaminate.remove_leaks(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, ``ids`` and their number, with a digest of the bytes that they decode to."""
    return queries.encode_and_check(docs, queries.tokenizer_file())


STAGES = [
    ("language identification", known_language),
    ("n-gram Jaccard join", one_of_each_group),
    ("suffix-array dedup", without_repeats),
    ("benchmark decontamination", without_benchmarks),
    ("byte-level BPE", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each written under the shared folder and read again."""
    folder = new_output_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
