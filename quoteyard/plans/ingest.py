"""Collection: fetch pages, judge each run, keep only valid runs in Raw.

A run is kept only when every response is 'ok', its pages break no Raw
page or pagination rule, and it holds exactly the pages 1..N planned from
page 1 (N = max(1, ceil(total / page size))). A failed run stores nothing;
a kept run appends its pages (skipping page keys already stored) and one
receipt to the runs table. Everything is judged per run with grouping, so
many dates are collected and judged in one job.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteyard import schemas
from quoteyard.operators import triage
from quoteyard.operators.raw import new_pages, of_same_dates
from quoteyard.operators.raw_checks import BATCH_RULES, PAGE_RULES, batch_checks, page_checks
from quoteyard.session import shared_dir
from quoteyard.sources.tables import stored_table

log = logging.getLogger(__name__)

RECEIPT_COLUMNS = ["run_id", "base_date", "status", "failure", "raw_page_count", "raw_item_count"]
RAW_COLUMNS = [f.name for f in schemas.RAW.fields]


def _rule_order(col: str, rules: list[str]):
    order = F.lit(None).cast("int")
    for i, r in enumerate(rules):
        order = F.when(F.col(col) == r, F.lit(i)).otherwise(order)
    return order


def judge_runs(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Judge every run of fetch-log-shaped ``responses``.

    Returns (receipts, pages of kept runs as Raw records).
    """
    t = triage._with_outcome(responses)
    runs = responses.groupBy("run_id").agg(F.min("base_date").alias("base_date"))
    failing = (
        t.where(F.col("outcome") != "ok")
        .groupBy("run_id")
        .agg(F.min_by("outcome", F.struct("page_no", "request_id")).alias("transport_failure"))
    )
    clean = t.join(failing.select("run_id"), "run_id", "left_anti")
    # Stored, as every check below reads them.
    shared_dir(responses.sparkSession)
    pages = triage.raw_envelope(responses, triaged=clean).checkpoint()

    page_v = (
        page_checks(pages)
        .withColumn("o", _rule_order("rule", PAGE_RULES))
        .groupBy("run_id")
        .agg(F.min_by("rule", "o").alias("page_failure"))
    )
    run_keys = pages.select(*schemas.RUN_KEY).distinct()
    batch_v = (
        batch_checks(run_keys, pages)
        .withColumn("o", _rule_order("rule", BATCH_RULES))
        .groupBy("run_id")
        .agg(F.min_by("rule", "o").alias("batch_failure"))
    )
    first = pages.where(F.col("page_no") == 1).groupBy("run_id").agg(
        F.first("response_total_count").alias("total"), F.first("requested_num_of_rows").alias("size")
    )
    stats = pages.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.countDistinct("page_no").alias("nd"),
        F.min("page_no").alias("mn"),
        F.max("page_no").alias("mx"),
    )
    planned = F.greatest(F.lit(1), F.ceil(F.col("total") / F.col("size")))
    complete = (
        F.col("total").isNotNull()
        & (F.col("size") > 0)
        & (F.col("n") == planned)
        & (F.col("nd") == F.col("n"))
        & (F.col("mn") == 1)
        & (F.col("mx") == F.col("n"))
    )
    j = (
        runs.join(failing, "run_id", "left")
        .join(page_v, "run_id", "left")
        .join(batch_v, "run_id", "left")
        .join(first, "run_id", "left")
        .join(stats, "run_id", "left")
    )
    failure = F.coalesce(
        F.col("transport_failure"),
        F.col("page_failure"),
        F.col("batch_failure"),
        F.when(~F.coalesce(complete, F.lit(False)), F.lit("incomplete")),
    )
    kept = failure.isNull()
    ready = F.col("transport_failure").isNotNull() | F.coalesce(complete, F.lit(False))
    receipts = j.select(
        "run_id",
        "base_date",
        F.when(kept, F.lit("kept")).otherwise(F.lit("failed")).alias("status"),
        failure.alias("failure"),
        F.when(kept, F.col("n")).otherwise(F.lit(0)).cast("bigint").alias("raw_page_count"),
        F.when(kept, F.col("total")).otherwise(F.lit(0)).cast("bigint").alias("raw_item_count"),
        ready.alias("ready"),
    )
    kept_pages = pages.join(receipts.where(F.col("status") == "kept").select("run_id"), "run_id", "left_semi")
    return receipts, kept_pages.select(*RAW_COLUMNS)


def ingest(
    spark: SparkSession,
    responses: DataFrame,
    stored_raw: DataFrame,
    out_root: str,
) -> tuple[DataFrame, DataFrame]:
    """Judge runs, then append kept pages (new page keys only) and receipts.

    Receipts are materialised before anything is written, so a failed run is
    never partly stored. Returns (receipts of all runs, appended pages).
    """
    receipts, kept_pages = judge_runs(responses)
    receipts = receipts.select(*RECEIPT_COLUMNS).checkpoint()
    kept = kept_pages.join(receipts.where(F.col("status") == "kept").select("run_id"), "run_id", "left_semi")
    appended = new_pages(kept, stored_raw).checkpoint()
    root = out_root.rstrip("/")
    if appended.limit(1).count() > 0:
        appended.hint("rebalance", F.col("requested_base_date")).write.mode("append").partitionBy("requested_base_date").parquet(
            f"{root}/raw"
        )
    kept_receipts = receipts.where(F.col("status") == "kept")
    if kept_receipts.limit(1).count() > 0:
        kept_receipts.coalesce(1).write.mode("append").parquet(f"{root}/runs")
    return receipts, appended


def raw_append(spark: SparkSession, arriving: DataFrame, raw_path: str) -> tuple[DataFrame, DataFrame]:
    """Append arriving pages to the Raw table at ``raw_path``: one row per page
    key, the first arrival (by collected_at, then response_id) wins, and a key
    already stored is never written again. Returns (pages saved per run, the
    stored table read back)."""
    stored = of_same_dates(stored_table(spark, raw_path, schemas.RAW), arriving)
    fresh = new_pages(arriving, stored).checkpoint()
    if fresh.limit(1).count() > 0:
        fresh.hint("rebalance", F.col("requested_base_date")).write.mode("append").partitionBy("requested_base_date").parquet(raw_path)
    saved = fresh.groupBy(*schemas.RUN_KEY).agg(F.count(F.lit(1)).alias("pages_saved")).checkpoint()
    log.info("saved %d pages of %d runs", *saved.agg(F.coalesce(F.sum("pages_saved"), F.lit(0)), F.count(F.lit(1))).first())
    table = stored_table(spark, raw_path, schemas.RAW).select(*RAW_COLUMNS)
    return saved, table


def page_requests(dates: DataFrame, pages: DataFrame | None = None, job_id: str | None = None) -> DataFrame:
    """Page-1 requests for ``dates`` (base_date, page_size), one run per date.

    A run id is the job's UUID joined with the date, so it is fixed on the
    driver and stable across task retries.
    """
    jid = job_id or str(uuid.uuid4())
    return dates.select(
        F.concat(F.lit(jid + "-"), F.date_format("base_date", "yyyyMMdd")).alias("run_id"),
        "base_date",
        F.lit(1).alias("page_no"),
        F.col("page_size").cast("int").alias("num_of_rows"),
    )


def paged_fetch(dates: DataFrame, transport, job_id: str | None = None) -> DataFrame:
    """Fetch every page of each date once: page 1 first, then pages 2..N
    planned from its total. Both are stored, so later reads fetch nothing.

    Returns the responses in fetch-log shape with a stable request_id.
    """
    first_req = page_requests(dates, job_id=job_id)
    first = transport.fetch(first_req).checkpoint()
    sized = triage.raw_envelope(first.withColumn("request_id", F.lit(0).cast("bigint"))).select(
        "run_id", F.col("requested_base_date").alias("base_date"), "requested_num_of_rows", "response_total_count"
    )
    n = F.greatest(F.lit(1), F.ceil(F.col("response_total_count") / F.col("requested_num_of_rows")).cast("int"))
    rest_req = sized.where((F.col("requested_num_of_rows") > 0) & (n >= 2)).select(
        "run_id",
        "base_date",
        F.explode(F.sequence(F.lit(2), n)).alias("page_no"),
        F.col("requested_num_of_rows").alias("num_of_rows"),
    )
    rest = transport.fetch(rest_req).checkpoint()
    both = first.unionByName(rest)
    return both.withColumn("request_id", F.xxhash64("run_id", "page_no"))
