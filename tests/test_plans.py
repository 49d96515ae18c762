"""Plan checks: no Python code runs in the queries over the tables, the date
filter of a Mart scan reaches Parquet, and the flagship shuffles once."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from quoteyard import jobs
from quoteyard.plans import publish
from quoteyard.plans.warehouse import Warehouse

PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF"]

PLAIN_QUERIES = [
    "daily_rankings", "market_overview", "daily_top_report", "raw_page_checks", "raw_quality_report",
    "explode_items", "typed_prices", "transform_runs", "cast_failures", "warehouse_audit", "mart_rank_checks",
    "mart_metric_checks", "lineage_trace", "published_check", "latest_available_date", "resolve_run_dates",
    "response_triage", "raw_envelope", "load_corrections",
]


def plan_text(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


@pytest.mark.parametrize("name", PLAIN_QUERIES)
def test_no_python_in_plan(spark, name):
    text = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert not any(node in text for node in PYTHON_NODES)


def test_mart_scan_pushes_date_filter(spark):
    text = plan_text(jobs.mart_scan(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(base_date), EqualTo(base_date,2024-09-13)]" in text


def test_flagship_shuffles_once(spark):
    df = jobs.daily_rankings(spark, data_dir("sf0.001"))
    optimized = plan_text(df, "extended").split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert optimized.count("RepartitionByExpression") == 1
    assert optimized.count("Window [") == 3


def test_deleted_dates_read_as_empty(spark):
    root = data_dir("sf0.001")
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-delete-"), base_root=root)
    day = dt.date(2024, 7, 1)
    before = wh.staging().where(F.col("base_date") == day).count()
    lost = publish.snapshot_delete(wh, spark.createDataFrame([(day,)], "base_date date")).collect()
    assert [(r.base_date, r.staging_deleted) for r in lost] == [(day, before)]
    assert wh.staging().where(F.col("base_date") == day).count() == 0
    assert wh.mart().where(F.col("base_date") == day).count() == 0
    assert wh.staging().where(F.col("base_date") != day).count() == wh.base_staging().where(F.col("base_date") != day).count()


def test_raw_is_scanned_once_for_all_gates(spark):
    text = plan_text(jobs.transform_runs(spark, data_dir("sf0.001")), "simple")
    assert text.count("FileScan") == 1


def test_rankings_read_only_their_columns(spark):
    text = plan_text(jobs.volume_rank(spark, data_dir("sf0.001")), "simple")
    assert "trading_volume" in text and not any(c in text for c in ("item_name", "market_cap", "low_price"))


def test_recent_trend_reads_recent_dates_only(spark):
    text = plan_text(jobs.recent_trend(spark, data_dir("sf0.001")), "formatted")
    assert "GreaterThanOrEqual(base_date" in text
