"""Streaming Raw ingest: store each arriving page key exactly once.

Pages arrive as Parquet files in a landing folder. Each micro-batch keeps the
first arrival of every page key (by collected_at, then response_id) and
appends only keys the Raw table does not hold yet. Because "not stored yet"
is re-checked against the table itself, a micro-batch replayed after a
restart (the checkpoint had not recorded it) stores nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteyard import schemas
from quoteyard.operators.raw import new_pages, of_same_dates
from quoteyard.sources.tables import stored_table

RAW_COLUMNS = [f.name for f in schemas.RAW.fields]


def file_source(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming Parquet source over a folder or a single file.

    A single file is addressed by a one-character glob, since a file stream
    source needs a folder (or glob) to list.
    """
    target = path if not path.endswith(".parquet") else path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(target)


def append_batch(spark: SparkSession, batch: DataFrame, raw_path: str) -> None:
    stored = of_same_dates(stored_table(spark, raw_path, schemas.RAW), batch)
    fresh = new_pages(batch.select(*RAW_COLUMNS), stored).cache()
    if fresh.limit(1).count() > 0:
        fresh.hint("rebalance", F.col("requested_base_date")).write.mode("append").partitionBy("requested_base_date").parquet(raw_path)
    fresh.unpersist()


def stream_raw_append(
    spark: SparkSession,
    landing_path: str,
    raw_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the stream until the landing folder is drained (availableNow) and
    return the stored Raw table."""
    source = file_source(spark, landing_path, schemas.RAW, max_files_per_trigger)
    query = (
        source.writeStream.option("checkpointLocation", checkpoint_path)
        .foreachBatch(lambda df, _batch_id: append_batch(spark, df, raw_path))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return stored_table(spark, raw_path, schemas.RAW).select(*RAW_COLUMNS)
