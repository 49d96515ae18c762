"""Runnable jobs: each takes ``(spark, root)``, where ``root`` is a warehouse
folder holding the source tables as ``<root>/<table>.parquet``, and returns
the job's result as a DataFrame.

Jobs that publish tables write them to a fresh folder under the cluster's
shared checkpoint folder (see ``quoteyard.session.shared_dir``) and return a
DataFrame read back from what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteyard.operators import audits, co_movement, history, item_checks, items, mart, raw, raw_checks, reports, triage
from quoteyard.operators.item_checks import TransformStage
from quoteyard.operators.raw import distinct_pages
from quoteyard.plans import backfill as bf, daily, dates, ingest, publish
from quoteyard.plans.warehouse import Warehouse
from quoteyard.session import new_output_dir
from quoteyard.sources.tables import Tables, table_path
from quoteyard.sources.transport import RecordedTransport, as_fetch_log
from quoteyard.streaming import ingest_stream, publish_stream, raw_stream

# The date mart_scan reads by default: the largest date of the sample tables.
DEFAULT_SCAN_DATE = dt.date(2024, 9, 13)


# ---- Mart (flagship) -------------------------------------------------------


def daily_rankings(spark: SparkSession, root: str) -> DataFrame:
    """Flagship: the daily Mart (metrics and three dense ranks) for every date."""
    return mart.daily_rankings(Tables(spark, root).stock_prices())


def intraday_change(spark: SparkSession, root: str) -> DataFrame:
    return mart.intraday_change(Tables(spark, root).stock_prices())


def intraday_rate(spark: SparkSession, root: str) -> DataFrame:
    return mart.intraday_rate(Tables(spark, root).stock_prices())


def movement_direction(spark: SparkSession, root: str) -> DataFrame:
    return mart.movement_direction(Tables(spark, root).stock_prices())


def movement_rank(spark: SparkSession, root: str) -> DataFrame:
    return mart.movement_rank(Tables(spark, root).stock_prices())


def volume_rank(spark: SparkSession, root: str) -> DataFrame:
    return mart.volume_rank(Tables(spark, root).stock_prices())


def value_rank(spark: SparkSession, root: str) -> DataFrame:
    return mart.value_rank(Tables(spark, root).stock_prices())


def current_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return mart.current_snapshot(Tables(spark, root).stock_prices())


# ---- Reports ---------------------------------------------------------------


def top_movers(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_movers(Tables(spark, root).published_rankings())


def top_volume(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_volume(Tables(spark, root).published_rankings())


def top_value(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_value(Tables(spark, root).published_rankings())


def daily_top_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_top_report(Tables(spark, root).published_rankings())


def market_overview(spark: SparkSession, root: str) -> DataFrame:
    return reports.market_overview(Tables(spark, root).stock_prices())


def recent_trend(spark: SparkSession, root: str) -> DataFrame:
    return reports.recent_trend(Tables(spark, root).stock_prices())


def staging_stats(spark: SparkSession, root: str) -> DataFrame:
    return reports.staging_stats(Tables(spark, root).stock_prices())


def approx_staging_stats(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_staging_stats(Tables(spark, root).stock_prices())


def load_check(spark: SparkSession, root: str) -> DataFrame:
    return reports.load_check(Tables(spark, root).stock_prices())


def warehouse_status(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.warehouse_status(t.stock_prices(), t.published_rankings())


def mart_scan(spark: SparkSession, root: str, d: dt.date = DEFAULT_SCAN_DATE) -> DataFrame:
    return reports.mart_scan(Tables(spark, root).published_rankings(), d)


def lineage_trace(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.lineage_trace(t.stock_prices(), t.quote_pages(), t.published_rankings())


def instrument_history(spark: SparkSession, root: str) -> DataFrame:
    """When each instrument had which short code, name and market."""
    return history.instrument_history(Tables(spark, root).stock_prices())


def period_bars(spark: SparkSession, root: str) -> DataFrame:
    """Weekly and monthly price bars per instrument."""
    return history.period_bars(Tables(spark, root).stock_prices())


def adjusted_prices(spark: SparkSession, root: str) -> DataFrame:
    """Every quote's prices, made comparable across splits and rights issues."""
    return history.adjusted_prices(Tables(spark, root).stock_prices())


def price_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Trailing averages, volatility, and the 52-week high and low of every quote."""
    return history.price_indicators(Tables(spark, root).stock_prices())


def market_index(spark: SparkSession, root: str) -> DataFrame:
    """A chained price index of every market."""
    return history.market_index(Tables(spark, root).stock_prices())


def co_movers(spark: SparkSession, root: str) -> DataFrame:
    """The ten instruments whose returns move most closely with those of each instrument."""
    return co_movement.co_movers(Tables(spark, root).stock_prices())


def quote_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every version of a quote that the collections reported, and when it held."""
    return history.quote_versions(TransformStage(Tables(spark, root).quote_pages()).rows)


# ---- Audits of the stored tables ---------------------------------------------


def key_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return audits.key_reconciliation(t.stock_prices(), t.published_rankings())


def key_set_diff(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return audits.key_set_diff(t.stock_prices(), t.published_rankings())


def orphan_staging(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return audits.orphan_staging(t.stock_prices(), t.quote_pages())


def orphan_mart(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return audits.orphan_mart(t.published_rankings(), t.stock_prices())


def raw_constraints(spark: SparkSession, root: str) -> DataFrame:
    return audits.raw_constraints(Tables(spark, root).quote_pages())


def staging_constraints(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return audits.staging_constraints(t.stock_prices(), t.quote_pages())


def mart_constraints(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return audits.mart_constraints(t.published_rankings(), t.stock_prices())


def warehouse_audit(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return audits.warehouse_audit(t.quote_pages(), t.stock_prices(), t.published_rankings())


def mart_metric_checks(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return audits.mart_metric_checks(t.published_rankings(), t.stock_prices())


def mart_rank_checks(spark: SparkSession, root: str) -> DataFrame:
    return audits.mart_rank_checks(Tables(spark, root).published_rankings())


def published_check(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return audits.published_check(t.quote_pages(), t.stock_prices(), t.published_rankings())


# ---- Raw layer -------------------------------------------------------------


def raw_scan(spark: SparkSession, root: str) -> DataFrame:
    return raw.raw_scan(Tables(spark, root).quote_pages())


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    return raw.run_summary(Tables(spark, root).quote_pages())


def page_plan(spark: SparkSession, root: str) -> DataFrame:
    return raw.page_plan(Tables(spark, root).quote_pages())


def page_gaps(spark: SparkSession, root: str) -> DataFrame:
    return raw.page_gaps(Tables(spark, root).quote_pages())


def raw_page_checks(spark: SparkSession, root: str) -> DataFrame:
    return raw_checks.raw_page_checks(Tables(spark, root).quote_pages())


def raw_batch_checks(spark: SparkSession, root: str) -> DataFrame:
    return raw_checks.raw_batch_checks(Tables(spark, root).quote_pages())


def raw_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return raw_checks.raw_quality_report(Tables(spark, root).quote_pages())


def response_triage(spark: SparkSession, root: str) -> DataFrame:
    return triage.response_triage(Tables(spark, root).fetch_log())


def raw_envelope(spark: SparkSession, root: str) -> DataFrame:
    return triage.raw_envelope(Tables(spark, root).fetch_log())


# ---- Items and transform gates ---------------------------------------------------


def _items(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    qp = Tables(spark, root).quote_pages()
    return qp, items.explode_items(qp)


def explode_items(spark: SparkSession, root: str) -> DataFrame:
    return _items(spark, root)[1]


def typed_prices(spark: SparkSession, root: str) -> DataFrame:
    return items.typed_prices(_items(spark, root)[1]).select(*items.TYPED_PRICES_COLUMNS)


def cast_failures(spark: SparkSession, root: str) -> DataFrame:
    return items.cast_failures(_items(spark, root)[1])


def item_count_check(spark: SparkSession, root: str) -> DataFrame:
    qp, it = _items(spark, root)
    return raw_checks.item_count_check(qp, it)


def required_fields(spark: SparkSession, root: str) -> DataFrame:
    return item_checks.required_fields(items.typed_prices(_items(spark, root)[1]))


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return item_checks.duplicate_keys(items.typed_prices(_items(spark, root)[1]))


def value_ranges(spark: SparkSession, root: str) -> DataFrame:
    return item_checks.value_ranges(items.typed_prices(_items(spark, root)[1]))


def code_formats(spark: SparkSession, root: str) -> DataFrame:
    return item_checks.code_formats(items.typed_prices(_items(spark, root)[1]))


def batch_date_check(spark: SparkSession, root: str) -> DataFrame:
    qp, it = _items(spark, root)
    return item_checks.batch_date_check(qp, items.typed_prices(it))


def transform_runs(spark: SparkSession, root: str) -> DataFrame:
    return item_checks.transform_runs(Tables(spark, root).quote_pages())


# ---- Publishing -------------------------------------------------------------------


def _fresh_warehouse(spark: SparkSession, root: str, label: str):

    return Warehouse(spark, new_output_dir(spark, label), base_root=root)


def publish_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Transform, gate and publish every collected run into a fresh warehouse
    whose initial version is the given Staging and Mart; returns each run's
    outcome."""
    wh = _fresh_warehouse(spark, root, "publish")
    publish.publish(wh, Tables(spark, root).quote_pages())
    return publish.latest_receipts(wh).select(*publish.OUTCOME_COLUMNS)


def verify_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Publish every run, then verify the published dates from a fresh read."""
    wh = _fresh_warehouse(spark, root, "verify")
    publish.publish(wh, Tables(spark, root).quote_pages())
    return publish.verify(wh)


def skip_empty_source(spark: SparkSession, root: str) -> DataFrame:

    return publish.skip_empty_source(Tables(spark, root).quote_pages())


def staging_load(spark: SparkSession, root: str) -> DataFrame:
    """Append valid runs' typed rows to Staging; returns rows loaded per run."""
    t = Tables(spark, root)
    stage = TransformStage(t.quote_pages())
    loaded, _ = publish.staging_load(new_output_dir(spark, "staging-load"), t.stock_prices(), stage)
    return loaded


def staging_load_check(spark: SparkSession, root: str) -> DataFrame:

    t = Tables(spark, root)
    return publish.staging_load_check(t.stock_prices(), TransformStage(t.quote_pages()))


def snapshot_delete(spark: SparkSession, root: str) -> DataFrame:
    """Remove every collected date from Staging and Mart; rows lost per date."""
    t = Tables(spark, root)
    wh = _fresh_warehouse(spark, root, "delete")
    collected = t.quote_pages().select(F.col("requested_base_date").alias("base_date"))
    return publish.snapshot_delete(wh, collected)


def snapshot_replace(spark: SparkSession, root: str) -> DataFrame:
    """Staging with every collected date replaced by its latest valid run."""
    t = Tables(spark, root)
    stage = TransformStage(t.quote_pages())
    replaced = publish.snapshot_replace(new_output_dir(spark, "replace"), t.stock_prices(), stage)
    stage.release()
    return replaced


def mart_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The Mart after merging rankings recomputed from current Staging."""
    t = Tables(spark, root)
    return publish.mart_upsert(new_output_dir(spark, "upsert"), t.stock_prices(), t.published_rankings())


# ---- Dates, backfill, re-collection --------------------------------------------


def latest_available_date(spark: SparkSession, root: str) -> DataFrame:

    t = Tables(spark, root)
    return dates.latest_available_date(t.run_requests(), t.quote_pages())


def resolve_run_dates(spark: SparkSession, root: str) -> DataFrame:

    t = Tables(spark, root)
    return dates.resolve_run_dates(t.run_requests(), t.quote_pages())


def recollect_dates(spark: SparkSession, root: str) -> DataFrame:

    stage = TransformStage(Tables(spark, root).quote_pages())
    return dates.recollect_dates(publish.run_outcomes(stage), stage.pages)


def backfill_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Date ranges to collect again, publish or inspect."""
    t = Tables(spark, root)
    stage = TransformStage(t.quote_pages())
    outcomes = publish.run_outcomes(stage)
    return dates.backfill_ranges(stage.pages, outcomes, t.stock_prices(), t.published_rankings())


def backfill(spark: SparkSession, root: str) -> DataFrame:
    """Publish every date of each requested range up to its first failing
    date into a fresh warehouse, then verify; returns each date's status."""
    wh = _fresh_warehouse(spark, root, "backfill")
    t = Tables(spark, root)
    return bf.run_backfill(wh, t.run_requests(), t.quote_pages())


# ---- Collection ---------------------------------------------------------------


def raw_append(spark: SparkSession, root: str) -> DataFrame:
    """Append the recorded pages to a fresh Raw table (first arrival per page
    key wins); returns the stored table."""
    path = new_output_dir(spark, "raw-append") + "/raw"
    _, table = ingest.raw_append(spark, Tables(spark, root).quote_pages(), path)
    return table


def ingest_runs(spark: SparkSession, root: str) -> DataFrame:
    """Replay the recorded responses per run, keep valid runs in Raw, and
    return each run's receipt."""
    t = Tables(spark, root)
    receipts, _ = ingest.ingest(spark, t.fetch_log(), distinct_pages(t.quote_pages()), new_output_dir(spark, "ingest"))
    return receipts


def paged_fetch(spark: SparkSession, root: str) -> DataFrame:
    """Resolve the run requests to dates and fetch every page of each date
    once, at the largest page size asked for, from the recorded service."""
    t = Tables(spark, root)
    resolved = dates.resolve_run_dates(t.run_requests(), t.quote_pages()).where(F.col("base_date").isNotNull())
    wanted = resolved.where(F.col("page_size") > 0).groupBy("base_date").agg(F.max("page_size").alias("page_size"))
    return ingest.paged_fetch(wanted, RecordedTransport(as_fetch_log(t.recorded_answers())))


# ---- Streaming ----------------------------------------------------------------------


def stream_raw_append(spark: SparkSession, root: str) -> DataFrame:
    """Stream the recorded pages into a fresh Raw table; returns the table."""
    out = new_output_dir(spark, "stream-raw")
    return raw_stream.stream_raw_append(spark, table_path(root, "quote_pages"), f"{out}/raw", f"{out}/checkpoint")


def stream_ingest_runs(spark: SparkSession, root: str) -> DataFrame:
    """Stream the recorded responses through run validation into Raw; returns
    each run's receipt."""
    out = new_output_dir(spark, "stream-ingest")
    stored = distinct_pages(Tables(spark, root).quote_pages())
    return ingest_stream.stream_ingest_runs(spark, table_path(root, "fetch_log"), stored, out, f"{out}/checkpoint")


def incremental_publish(spark: SparkSession, root: str) -> DataFrame:
    """Stream the stored pages through publishing into a fresh warehouse whose
    initial version is the given Staging and Mart; returns run outcomes."""
    wh = _fresh_warehouse(spark, root, "stream-publish")
    return publish_stream.incremental_publish(spark, table_path(root, "quote_pages"), wh, wh.path("checkpoint"))


def daily_run(spark: SparkSession, root: str) -> DataFrame:
    """Scheduled job for every run request: resolve, collect from the recorded
    service (attempt k replays the k-th recording of the date), keep valid
    runs, publish and verify."""
    t = Tables(spark, root)
    wh = _fresh_warehouse(spark, root, "daily")
    answers = as_fetch_log(t.recorded_answers())
    return daily.daily_run(
        spark, wh, t.run_requests(), t.quote_pages(), lambda attempt: RecordedTransport(answers, attempt)
    )


def load_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Per date collected more than once: instruments added, removed or
    corrected by its latest valid run against the valid run before it."""
    stage = TransformStage(Tables(spark, root).quote_pages())
    loads = publish.collected_loads(stage)
    stage.release()
    return audits.load_corrections(loads)
