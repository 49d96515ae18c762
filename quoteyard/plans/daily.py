"""The scheduled end-to-end job: resolve each trigger's date, collect its
pages, keep valid runs in Raw, publish Staging and Mart, and verify.

A failed collection is retried as a new run (a fresh run id), up to
``max_attempts`` runs per date; only dates still failing are fetched again.
All dates of all triggers move through each step together.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteyard.operators.raw import distinct_pages
from quoteyard.plans import dates as date_plans
from quoteyard.plans import ingest, publish
from quoteyard.plans.warehouse import Warehouse

DEFAULT_MAX_ATTEMPTS = 3
RESOLVED = ["explicit", "range", "resolved"]


def daily_run(
    spark: SparkSession,
    wh: Warehouse,
    requests: DataFrame,
    stored_pages: DataFrame,
    transport_for_attempt,
    max_attempts: int = DEFAULT_MAX_ATTEMPTS,
) -> DataFrame:
    """Run every request end to end; one row per request and date with the
    attempts used, the final run, its collection and publish outcome and the
    verification of the date."""
    resolved = date_plans.resolve_run_dates(requests, stored_pages).persist()
    wanted = (
        resolved.where(F.col("status").isin(*RESOLVED) & F.col("base_date").isNotNull() & (F.col("page_size") > 0))
        .groupBy("base_date")
        .agg(F.max("page_size").alias("page_size"))
        .persist()
    )
    stored = distinct_pages(stored_pages)
    attempts = None
    pending = wanted
    for attempt in range(1, max_attempts + 1):
        if pending.limit(1).count() == 0:
            break
        responses = ingest.paged_fetch(pending, transport_for_attempt(attempt), job_id=str(uuid.uuid4()))
        receipts, appended = ingest.ingest(spark, responses, stored, wh.path(f"collect/attempt={attempt}"))
        receipts = receipts.withColumn("attempt", F.lit(attempt)).persist()
        attempts = receipts if attempts is None else attempts.unionByName(receipts)
        stored = stored.unionByName(appended)
        kept = receipts.where(F.col("status") == "kept").select("base_date")
        pending = pending.join(kept, "base_date", "left_anti").persist()

    wanted.unpersist()
    if attempts is None:  # no request resolved to a date, so nothing was collected
        results = {"attempts": "int", "run_id": "string", "collection_status": "string", "failure": "string",
                   "publish_status": "string", "error_class": "string", "verification_status": "string"}
        asked = resolved.select("request_id", "base_date", F.col("status").alias("resolution"), "page_size")
        return asked.withColumns({name: F.lit(None).cast(kind) for name, kind in results.items()})
    new_pages = stored.join(attempts.where(F.col("status") == "kept").select("run_id"), "run_id", "left_semi")
    outcomes = publish.publish(wh, new_pages)
    verified = publish.verify(wh).select("run_id", "verification_status")
    last = attempts.groupBy("base_date").agg(F.max_by(F.struct("attempt", "run_id", "status", "failure"), "attempt").alias("a"))
    per_date = (
        last.select("base_date", "a.attempt", "a.run_id", F.col("a.status").alias("collection_status"), "a.failure")
        .join(outcomes.select("run_id", F.col("status").alias("publish_status"), "error_class"), "run_id", "left")
        .join(verified, "run_id", "left")
    )
    return resolved.join(per_date, "base_date", "left").select(
        "request_id",
        "base_date",
        F.col("status").alias("resolution"),
        "page_size",
        F.col("attempt").alias("attempts"),
        "run_id",
        "collection_status",
        "failure",
        "publish_status",
        "error_class",
        "verification_status",
    )
