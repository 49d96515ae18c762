"""Streaming collection ingest: judge each run once all its requests are in.

Recorded responses arrive as files. Each micro-batch adds its rows to a
pending store (``pending/batch=N``, overwritten on replay), then judges every
not-yet-judged run that is finished: it has a failed response (a run stops
at its first failure) or all pages planned from page 1. Kept pages and
receipts of the runs judged in batch N go to ``raw/batch=N`` and
``runs/batch=N``, also overwritten on replay, so a restart never stores a
run twice. When the input is drained, runs still unfinished are reported as
they are (a missing last page makes them incomplete), but nothing is stored of
them: a run whose next page arrives later is judged with all its pages, so the
result does not depend on where the stream was stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteyard import schemas
from quoteyard.plans.ingest import RECEIPT_COLUMNS, judge_runs
from quoteyard.operators.raw import new_pages
from quoteyard.sources.tables import stored_table
from quoteyard.streaming.raw_stream import file_source


def _batch_label(batch_id: int) -> str:
    return f"{batch_id:012d}"


class IngestStream:
    def __init__(self, spark: SparkSession, out_root: str, stored_raw: DataFrame):
        self.spark = spark
        self.root = out_root.rstrip("/")
        self.stored_raw = stored_raw

    def _read(self, name: str, schema) -> DataFrame:
        full = T.StructType(schema.fields + [T.StructField("batch", T.StringType())])
        return stored_table(self.spark, f"{self.root}/{name}", full)

    def receipts(self) -> DataFrame:
        return self._read("runs", _receipt_schema())

    def raw(self) -> DataFrame:
        return self._read("raw", schemas.RAW)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Store the batch, then judge the runs it touched that are finished now.

        Stores are date-partitioned, so the semi-joins on the touched dates
        prune partitions."""
        label = _batch_label(batch_id)
        arrived = batch.select(*schemas.FETCH_LOG.fieldNames())
        arrived.write.mode("overwrite").partitionBy("base_date").parquet(f"{self.root}/pending/batch={label}")
        dates = F.broadcast(arrived.select("base_date").distinct())
        pending = (
            self._read("pending", schemas.FETCH_LOG)
            .where(F.col("batch") <= label)
            .join(dates, "base_date", "left_semi")
            .join(arrived.select("run_id").distinct(), "run_id", "left_semi")
        )
        judged = self.receipts().where(F.col("batch") != label)
        receipts, pages = judge_runs(_open_rows(pending, judged))
        ready = receipts.where("ready").checkpoint()
        kept = pages.join(ready.select("run_id"), "run_id", "left_semi")
        stored = self.stored_raw.select(*schemas.RAW_KEY).unionByName(
            self.raw().where(F.col("batch") != label).select(*schemas.RAW_KEY)
        )
        stored = stored.join(dates.withColumnRenamed("base_date", "requested_base_date"), "requested_base_date", "left_semi")
        fresh = new_pages(kept, stored)
        fresh.write.mode("overwrite").partitionBy("requested_base_date").parquet(f"{self.root}/raw/batch={label}")
        ready.select(*RECEIPT_COLUMNS).coalesce(1).write.mode("overwrite").parquet(f"{self.root}/runs/batch={label}")

    def all_receipts(self) -> DataFrame:
        """Receipts of the judged runs, and what the open ones would get if nothing more came."""
        judged = self.receipts()
        still_open, _ = judge_runs(_open_rows(self._read("pending", schemas.FETCH_LOG), judged))
        return judged.select(*RECEIPT_COLUMNS).unionByName(still_open.select(*RECEIPT_COLUMNS)).checkpoint()


def _open_rows(pending: DataFrame, judged: DataFrame) -> DataFrame:
    """Responses of the runs without a receipt, each once."""
    return pending.drop("batch").dropDuplicates(["request_id"]).join(judged.select("run_id"), "run_id", "left_anti")


def _receipt_schema():
    return T.StructType(
        [
            T.StructField("run_id", T.StringType()),
            T.StructField("base_date", T.DateType()),
            T.StructField("status", T.StringType()),
            T.StructField("failure", T.StringType()),
            T.StructField("raw_page_count", T.LongType()),
            T.StructField("raw_item_count", T.LongType()),
        ]
    )


def stream_ingest_runs(
    spark: SparkSession,
    landing_path: str,
    stored_raw: DataFrame,
    out_root: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Drain the landing folder of recorded responses; return the receipts."""
    job = IngestStream(spark, out_root, stored_raw)
    source = file_source(spark, landing_path, schemas.FETCH_LOG, max_files_per_trigger)
    query = (
        source.writeStream.option("checkpointLocation", checkpoint_path)
        .foreachBatch(job.process)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return job.all_receipts()
