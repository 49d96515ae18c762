"""Streaming publish: publish and verify collection runs as they land in Raw.

Each micro-batch stores its pages under ``raw_pages/batch=N`` (overwritten on
replay), then re-decides the dates it touched from all pages stored so far
for those dates: run statuses, the last published run of each date by
earliest collection time, and a new audited version only where the visible
run changes. Because a date's outcome depends only on the pages of that date,
the final tables and receipts do not depend on how the input was cut into
batches, and a replayed batch publishes nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteyard import schemas
from quoteyard.plans import publish
from quoteyard.plans.warehouse import Warehouse
from quoteyard.sources.tables import stored_table
from quoteyard.streaming.raw_stream import RAW_COLUMNS, file_source

_PAGES = T.StructType(schemas.RAW.fields + [T.StructField("batch", T.StringType())])


class PublishStream:
    def __init__(self, wh: Warehouse):
        self.wh = wh
        self.spark = wh.spark

    def pages(self) -> DataFrame:
        return stored_table(self.spark, self.wh.path("raw_pages"), _PAGES)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        label = f"{batch_id:012d}"
        batch.select(*RAW_COLUMNS).write.mode("overwrite").partitionBy("requested_base_date").parquet(
            self.wh.path(f"raw_pages/batch={label}")
        )
        touched = batch.select("requested_base_date").distinct()
        pages = (
            self.pages()
            .where(F.col("batch") <= label)
            .join(F.broadcast(touched), "requested_base_date", "left_semi")
            .select(*RAW_COLUMNS)
        )
        publish.publish(self.wh, pages)
        dates = touched.withColumnRenamed("requested_base_date", "base_date")
        failed = publish.verify(self.wh, dates).where(F.col("verification_status") == "failed").count()
        if failed:
            raise RuntimeError(f"{failed} published dates of batch {batch_id} do not read back as written")


def incremental_publish(
    spark: SparkSession,
    landing_path: str,
    wh: Warehouse,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Drain the landing folder of Raw pages, publishing and verifying batch
    by batch; returns each run's outcome."""
    job = PublishStream(wh)
    source = file_source(spark, landing_path, schemas.RAW, max_files_per_trigger)
    query = (
        source.writeStream.option("checkpointLocation", checkpoint_path)
        .foreachBatch(job.process)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return publish.latest_receipts(wh).select(*publish.OUTCOME_COLUMNS)
