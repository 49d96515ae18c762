"""Readers of the warehouse tables, each with its explicit schema.

A warehouse root holds one Parquet dataset per table
(``<root>/<name>.parquet``). Readers only declare the scan; column pruning
and filter pushdown are left to Catalyst and the Parquet reader.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from quoteyard import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(table_path(root, name))


def stored_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """A table that jobs append to; empty as long as nothing was written. Any other read error is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class Tables:
    """The source tables under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def quote_pages(self) -> DataFrame:
        return read_table(self.spark, self.root, "quote_pages")

    def fetch_log(self) -> DataFrame:
        return read_table(self.spark, self.root, "fetch_log")

    def stock_prices(self) -> DataFrame:
        return read_table(self.spark, self.root, "stock_prices")

    def published_rankings(self) -> DataFrame:
        return read_table(self.spark, self.root, "published_rankings")

    def run_requests(self) -> DataFrame:
        return read_table(self.spark, self.root, "run_requests")

    def recorded_answers(self) -> DataFrame:
        return read_table(self.spark, self.root, "recorded_answers")
