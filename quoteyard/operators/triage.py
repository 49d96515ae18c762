"""Recorded HTTP responses of the quote API: classify them and turn the
successful ones into Raw page records.

A response's outcome is the first that applies: 'timeout', 'http_error'
(status 400-599), 'non_json' (empty or unparseable body), 'api_error'
(result code absent or not '00'), else 'ok'. Error details never carry the
request URL or its service key: only the outcome, status, result code and,
for non-JSON bodies, a bounded one-line preview.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteyard.functions import json as pj
from quoteyard.functions.parse import parse_bigint
from quoteyard.functions.text import one_line_preview


def _with_outcome(fetch_log: DataFrame) -> DataFrame:
    v = pj.variant(F.col("body"))
    code = pj.header_text(v, "resultCode")
    code_kind = pj.kind(pj.node(v, "$.response.header.resultCode"))
    outcome = (
        F.when(F.col("timed_out"), F.lit("timeout"))
        .when(F.col("http_status").between(400, 599), F.lit("http_error"))
        .when(v.isNull(), F.lit("non_json"))
        .when(F.coalesce((code_kind == "STRING") & (code == "00"), F.lit(False)), F.lit("ok"))
        .otherwise(F.lit("api_error"))
    )
    return fetch_log.withColumn("__v", v).withColumn("outcome", outcome).withColumn(
        "result_code", F.when(F.col("__v").isNotNull(), pj.header_text(F.col("__v"), "resultCode"))
    )


def response_triage(fetch_log: DataFrame) -> DataFrame:
    """One row per recorded request with its outcome."""
    t = _with_outcome(fetch_log)
    return t.select(
        "request_id",
        "run_id",
        "base_date",
        "page_no",
        "outcome",
        "http_status",
        "result_code",
        F.when(F.col("outcome") == "non_json", one_line_preview(F.col("body"))).alias("preview"),
    )


def raw_envelope(fetch_log: DataFrame, triaged: DataFrame | None = None) -> DataFrame:
    """One Raw page record per successful response.

    ``response_id`` is a 64-bit hash of the page key, so it is stable across
    task retries and replays; ``collected_at`` is the run's first request time.
    """
    t = triaged if triaged is not None else _with_outcome(fetch_log)
    ok = t.where(F.col("outcome") == "ok")
    v = F.col("__v")
    shape = pj.item_shape(v)
    starts = ok.groupBy("run_id").agg(F.min("requested_at").alias("run_start"))
    return ok.join(starts, "run_id").select(
        F.xxhash64("run_id", "base_date", "page_no").alias("response_id"),
        "run_id",
        F.col("base_date").alias("requested_base_date"),
        "page_no",
        F.col("num_of_rows").alias("requested_num_of_rows"),
        parse_bigint(pj.text_of(pj.body_node(v, "totalCount"))).try_cast("int").alias("response_total_count"),
        pj.item_count(v, shape).cast("int").alias("returned_item_count"),
        "http_status",
        pj.header_text(v, "resultCode").alias("result_code"),
        pj.header_text(v, "resultMsg").alias("result_message"),
        F.col("run_start").alias("collected_at"),
        F.col("body").alias("payload"),
    )
