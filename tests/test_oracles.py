"""Every query that has DuckDB SQL stating its result matches it on the small and the odd
tables (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from conftest import assert_matches_sql, data_dir
from quoteyard import jobs
from quoteyard.operators import audits, co_movement, history, mart, raw, raw_checks, reports
from quoteyard.plans import dates, publish
from quoteyard.sources.tables import read_table

ORACLES = {
    "daily_rankings": (jobs.daily_rankings, mart.DAILY_RANKINGS_SQL),
    "top_movers": (jobs.top_movers, reports.TOP_MOVERS_SQL),
    "top_volume": (jobs.top_volume, reports.TOP_VOLUME_SQL),
    "top_value": (jobs.top_value, reports.TOP_VALUE_SQL),
    "daily_top_report": (jobs.daily_top_report, reports.DAILY_TOP_REPORT_SQL),
    "market_overview": (jobs.market_overview, reports.MARKET_OVERVIEW_SQL),
    "recent_trend": (jobs.recent_trend, reports.RECENT_TREND_SQL),
    "staging_stats": (jobs.staging_stats, reports.STAGING_STATS_SQL),
    "load_check": (jobs.load_check, reports.LOAD_CHECK_SQL),
    "warehouse_status": (jobs.warehouse_status, reports.WAREHOUSE_STATUS_SQL),
    "mart_scan": (jobs.mart_scan, reports.MART_SCAN_SQL),
    "lineage_trace": (jobs.lineage_trace, reports.LINEAGE_TRACE_SQL),
    "key_reconciliation": (jobs.key_reconciliation, audits.KEY_RECONCILIATION_SQL),
    "key_set_diff": (jobs.key_set_diff, audits.KEY_SET_DIFF_SQL),
    "orphan_staging": (jobs.orphan_staging, audits.ORPHAN_STAGING_SQL),
    "orphan_mart": (jobs.orphan_mart, audits.ORPHAN_MART_SQL),
    "raw_constraints": (jobs.raw_constraints, audits.RAW_CONSTRAINTS_SQL),
    "staging_constraints": (jobs.staging_constraints, audits.STAGING_CONSTRAINTS_SQL),
    "mart_constraints": (jobs.mart_constraints, audits.MART_CONSTRAINTS_SQL),
    "warehouse_audit": (jobs.warehouse_audit, audits.WAREHOUSE_AUDIT_SQL),
    "mart_metric_checks": (jobs.mart_metric_checks, audits.MART_METRIC_CHECKS_SQL),
    "mart_rank_checks": (jobs.mart_rank_checks, audits.MART_RANK_CHECKS_SQL),
    "published_check": (jobs.published_check, audits.PUBLISHED_CHECK_SQL),
    "raw_scan": (jobs.raw_scan, raw.RAW_SCAN_SQL),
    "run_summary": (jobs.run_summary, raw.RUN_SUMMARY_SQL),
    "page_plan": (jobs.page_plan, raw.PAGE_PLAN_SQL),
    "page_gaps": (jobs.page_gaps, raw.PAGE_GAPS_SQL),
    "raw_batch_checks": (jobs.raw_batch_checks, raw_checks.RAW_BATCH_CHECKS_SQL),
    "current_snapshot": (jobs.current_snapshot, mart.CURRENT_SNAPSHOT_SQL),
    "intraday_change": (jobs.intraday_change, mart.INTRADAY_CHANGE_SQL),
    "intraday_rate": (jobs.intraday_rate, mart.INTRADAY_RATE_SQL),
    "movement_direction": (jobs.movement_direction, mart.MOVEMENT_DIRECTION_SQL),
    "movement_rank": (jobs.movement_rank, mart.MOVEMENT_RANK_SQL),
    "volume_rank": (jobs.volume_rank, mart.VOLUME_RANK_SQL),
    "value_rank": (jobs.value_rank, mart.VALUE_RANK_SQL),
    "latest_available_date": (jobs.latest_available_date, dates.LATEST_AVAILABLE_DATE_SQL),
    "resolve_run_dates": (jobs.resolve_run_dates, dates.RESOLVE_RUN_DATES_SQL),
    "snapshot_delete": (jobs.snapshot_delete, publish.SNAPSHOT_DELETE_SQL),
    "mart_upsert": (jobs.mart_upsert, publish.mart_upsert_sql(mart.DAILY_RANKINGS_SQL)),
    "instrument_history": (jobs.instrument_history, history.INSTRUMENT_HISTORY_SQL),
    "period_bars": (jobs.period_bars, history.PERIOD_BARS_SQL),
    "co_movers": (jobs.co_movers, co_movement.CO_MOVERS_SQL),
    "raw_append": (jobs.raw_append, raw.RAW_APPEND_SQL),
    "stream_raw_append": (jobs.stream_raw_append, raw.RAW_APPEND_SQL),
    "load_corrections": (lambda spark, root: audits.load_corrections(read_table(spark, root, "stock_prices")), audits.LOAD_CORRECTIONS_SQL),
}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_reference_sql(spark, name, dataset):
    job, sql = ORACLES[name]
    root = data_dir(dataset)
    assert_matches_sql(job(spark, root), root, sql)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_bounded_ranking_plan_matches_reference_sql(spark, dataset):
    root = data_dir(dataset)
    df = mart.daily_rankings(read_table(spark, root, "stock_prices"), plan="bounded")
    assert_matches_sql(df, root, mart.DAILY_RANKINGS_SQL)
