"""Publishing collected runs into Staging and the Mart.

``run_outcomes`` decides every run's status from the Raw gates and the
transform gates; ``publish`` writes the chosen run of each date as one
audited version (Staging and Mart together); ``verify`` re-reads what was
published. The other jobs here (staging load, delete, replace, upsert) are
the single-table operations of the same warehouse.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteyard import schemas
from quoteyard.operators import audits
from quoteyard.operators.item_checks import TransformStage
from quoteyard.operators.mart import SOURCE_COLUMNS, build_rankings, current_snapshot
from quoteyard.operators.ranking import DEFAULT_MAX_WINDOW_ROWS
from quoteyard.operators.raw import RUN, run_first_pages, success_pages
from quoteyard.operators.raw_checks import raw_quality_report, run_verdicts
from quoteyard.plans.warehouse import BASE_VERSION, STAGING_COLUMNS, Warehouse, new_publish_id, next_seq
from quoteyard.session import job_timestamp, shared_dir

OUTCOME_COLUMNS = ["run_id", "base_date", "status", "error_class", "staging_row_count", "mart_row_count"]


def run_order(pages: DataFrame) -> DataFrame:
    """Per run: first and last collection time (collected_at of its rows)."""
    return pages.groupBy(*RUN).agg(
        F.min("collected_at").alias("first_collected_at"), F.max("collected_at").alias("last_collected_at")
    )


def run_outcomes(stage: TransformStage) -> DataFrame:
    """Status of every run: 'failed' (a Raw or transform gate broke; the
    class of the first broken check), 'skipped_empty_source' (valid, declared
    total 0) or 'published'. Counts are the item count when published."""
    pages = stage.pages
    report = run_verdicts(pages.select(*RUN), pages.where(F.col("result_code") == "00")).select(
        "run_id",
        F.col("base_date").alias("requested_base_date"),
        F.col("status").alias("raw_status"),
        F.col("error_class").alias("raw_class"),
        F.col("failed_check").alias("raw_check"),
    )
    tr = stage.runs().select(
        "run_id",
        F.col("base_date").alias("requested_base_date"),
        F.col("status").alias("tr_status"),
        F.col("error_class").alias("tr_class"),
        F.col("first_check").alias("tr_check"),
        "raw_item_count",
        "item_count",
    )
    j = report.join(tr, RUN, "full_outer").join(run_order(pages), RUN, "left")
    raw_bad = F.col("raw_status") == "invalid"
    tr_bad = F.col("tr_status") == "invalid"
    status = (
        F.when(raw_bad | tr_bad, F.lit("failed"))
        .when(F.col("raw_item_count") == 0, F.lit("skipped_empty_source"))
        .otherwise(F.lit("published"))
    )
    error_class = F.when(raw_bad, F.col("raw_class")).when(tr_bad, F.col("tr_class"))
    failed_check = F.when(raw_bad, F.col("raw_check")).when(tr_bad, F.col("tr_check"))
    count = F.when(status == "published", F.col("item_count")).otherwise(F.lit(0)).cast("bigint")
    return j.select(
        "run_id",
        F.col("requested_base_date").alias("base_date"),
        status.alias("status"),
        error_class.alias("error_class"),
        count.alias("staging_row_count"),
        count.alias("mart_row_count"),
        "first_collected_at",
        "last_collected_at",
        failed_check.alias("failed_check"),
    )


def last_published(outcomes: DataFrame) -> DataFrame:
    """Per date, the published run collected last (earliest collected_at, then run_id)."""
    return (
        outcomes.where(F.col("status") == "published")
        .groupBy("base_date")
        .agg(F.max_by(F.struct("run_id", "staging_row_count"), F.struct("first_collected_at", "run_id")).alias("w"))
        .select("base_date", F.col("w.run_id").alias("run_id"), F.col("w.staging_row_count").alias("expected_rows"))
    )


def audit_version(staging_rows: DataFrame, mart_rows: DataFrame, winners: DataFrame) -> DataFrame:
    """Dates of one written version that break an audit rule: Staging rows or
    distinct ISINs differ from the run's item count, Mart rows or keys differ
    from Staging, a Mart metric or rank does not recompute, or a rate is
    missing because it does not fit its column."""
    s = staging_rows.groupBy("base_date").agg(
        F.count(F.lit(1)).alias("s_rows"), F.countDistinct("isin_code").alias("s_isins")
    )
    recon = audits.key_reconciliation(staging_rows, mart_rows)
    counts = (
        winners.join(s, "base_date", "left")
        .join(recon.select("base_date", "mart_count", "key_mismatch_count"), "base_date", "left")
        .where(
            (F.coalesce(F.col("s_rows"), F.lit(0)) != F.col("expected_rows"))
            | (F.coalesce(F.col("s_isins"), F.lit(0)) != F.col("expected_rows"))
            | (F.coalesce(F.col("mart_count"), F.lit(0)) != F.col("expected_rows"))
            | (F.coalesce(F.col("key_mismatch_count"), F.lit(0)) > 0)
        )
        .select("base_date")
    )
    metric = audits.mart_metric_checks(mart_rows, staging_rows).select("base_date")
    ranks = audits.mart_rank_checks(mart_rows).select("base_date")
    no_rate = mart_rows.where((F.col("open_price") != 0) & F.col("intraday_change_rate").isNull()).select("base_date")
    return counts.unionByName(metric).unionByName(ranks).unionByName(no_rate).distinct()


def publish(
    wh: Warehouse,
    quote_pages: DataFrame,
    winners: DataFrame | None = None,
    job_ts: dt.datetime | None = None,
    stage: TransformStage | None = None,
    outcomes: DataFrame | None = None,
    settle: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Publish each date's chosen run as one audited version.

    ``winners`` (base_date, run_id, expected_rows) defaults to the last
    published run of each date. Dates whose visible version already comes
    from the chosen run are not published again. Returns the run outcomes,
    which are also appended to the warehouse's receipts. A date whose written
    rows fail the audit keeps its visible version, and its run counts as
    failed; the other dates are published. ``settle`` may hold back more: it
    gets the outcomes after the audit and returns those that stand.
    """
    ts = job_ts or job_timestamp()
    shared_dir(wh.spark)
    own_stage = stage is None
    stage = stage or TransformStage(quote_pages, processed_at=ts)
    # One row per run: stored, so that later steps plan and read this small table only.
    outcomes = run_outcomes(stage).checkpoint() if outcomes is None else outcomes
    decided = outcomes
    winners = winners if winners is not None else last_published(outcomes)
    current = wh.pointers().select("base_date", F.col("run_id").alias("visible_run"), "publish_id")
    todo = (
        winners.join(F.broadcast(current), "base_date", "left")
        .where(F.col("publish_id").isNull() | ~F.col("visible_run").eqNullSafe(F.col("run_id")))
        .select("base_date", "run_id", "expected_rows")
        .checkpoint()
    )
    size = todo.agg(F.count(F.lit(1)).alias("dates"), F.max("expected_rows").alias("largest")).first()
    pointers = None
    if size["dates"] > 0:
        publish_id = new_publish_id()
        picked = todo.select("run_id", F.col("base_date").alias("requested_base_date"))
        rows = stage.typed.join(F.broadcast(picked), RUN, "left_semi").select(*STAGING_COLUMNS)
        rows = rows.withColumn("processed_at", F.lit(ts).cast("timestamp"))
        wh.write_staging_version(rows, publish_id)
        written_s, _ = wh.version(publish_id)
        plan = "window" if (size["largest"] or 0) <= DEFAULT_MAX_WINDOW_ROWS else "bounded"
        wh.write_mart_version(build_rankings(written_s, ts, plan=plan), publish_id)
        written_s, written_m = wh.version(publish_id)
        held_back = audit_version(written_s, written_m, todo).checkpoint()
        outcomes = _hold_back(outcomes, todo, held_back)
        seq = next_seq()
        pointers = todo.join(F.broadcast(held_back), "base_date", "left_anti").select(
            "base_date",
            F.lit(seq).alias("seq"),
            F.lit(publish_id).alias("publish_id"),
            "run_id",
            F.col("base_date").alias("requested_base_date"),
            F.col("expected_rows").alias("staging_rows"),
            F.col("expected_rows").alias("mart_rows"),
            F.lit(ts).cast("timestamp").alias("logged_at"),
        )
    if settle:
        outcomes = settle(outcomes)
    if pointers is not None:
        standing = outcomes.where(F.col("status") == "published").select("base_date", "run_id")
        wh.commit(pointers.join(standing, ["base_date", "run_id"], "left_semi"))
    _revert_unpublished(wh, decided, winners, current, ts)
    receipt_seq = next_seq()
    wh.append_receipts(outcomes.select(*OUTCOME_COLUMNS).withColumn("seq", F.lit(receipt_seq)))
    if own_stage:
        stage.release()
    return wh.receipts().where(F.col("seq") == receipt_seq).select(*OUTCOME_COLUMNS)


def _hold_back(outcomes: DataFrame, written: DataFrame, held_back: DataFrame) -> DataFrame:
    """The outcomes, with the written runs of dates that failed the audit as failed."""
    failed = written.join(held_back, "base_date", "left_semi").select("run_id", "base_date", F.lit(True).alias("_failed"))
    j = outcomes.join(F.broadcast(failed), ["run_id", "base_date"], "left")
    return j.withColumns(
        {
            "status": F.when(F.col("_failed"), F.lit("failed")).otherwise(F.col("status")),
            "error_class": F.when(F.col("_failed"), F.lit("DQ")).otherwise(F.col("error_class")),
            **{n: F.when(F.col("_failed"), F.lit(0)).otherwise(F.col(n)) for n in ("staging_row_count", "mart_row_count")},
        }
    ).drop("_failed")


def _revert_unpublished(wh: Warehouse, outcomes: DataFrame, winners: DataFrame, current: DataFrame, ts) -> None:
    """Dates of the input that point at a run which is no longer published,
    and have no published run left, go back to their base rows."""
    input_dates = outcomes.select("base_date").distinct()
    stale = (
        current.where(F.col("visible_run").isNotNull())
        .join(input_dates, "base_date", "left_semi")
        .join(winners.select("base_date"), "base_date", "left_anti")
        .join(
            outcomes.where(F.col("status") != "published").select(F.col("run_id").alias("visible_run"), "base_date"),
            ["base_date", "visible_run"],
            "left_semi",
        )
    )
    if stale.limit(1).count() == 0:
        return
    seq = next_seq()
    wh.commit(
        stale.select(
            "base_date",
            F.lit(seq).alias("seq"),
            F.lit(BASE_VERSION).alias("publish_id"),
            F.lit(None).cast("string").alias("run_id"),
            F.lit(None).cast("date").alias("requested_base_date"),
            F.lit(0).cast("bigint").alias("staging_rows"),
            F.lit(0).cast("bigint").alias("mart_rows"),
            F.lit(ts).cast("timestamp").alias("logged_at"),
        )
    )


def latest_receipts(wh: Warehouse) -> DataFrame:
    """Each run's latest receipt, read from the warehouse."""
    r = wh.receipts()
    return r.groupBy("run_id", "base_date").agg(F.max_by(F.struct(*OUTCOME_COLUMNS[2:]), "seq").alias("x")).select(
        "run_id", "base_date", "x.*"
    )


def verify(wh: Warehouse, only: DataFrame | None = None) -> DataFrame:
    """Re-read the published tables and confirm each run's date, or the dates
    in the column base_date of ``only``.

    'verified' when the visible Staging rows, Mart rows and the run's count
    agree and no key is on one side only; 'failed' otherwise;
    'skipped_empty_source' for skipped runs; null for failed runs and for
    published runs that a later run replaced.
    """
    receipts, pointers = latest_receipts(wh), wh.pointers()
    if only is not None:
        receipts, pointers = (df.join(F.broadcast(only), "base_date", "left_semi") for df in (receipts, pointers))
    ptr = (
        pointers.where(F.col("publish_id").isNotNull() & (F.col("publish_id") != BASE_VERSION))
        .select("base_date", F.col("run_id").alias("visible_run"))
    )
    dates = F.broadcast(ptr.select("base_date"))
    s = wh.staging().join(dates, "base_date", "left_semi")
    m = wh.mart().join(dates, "base_date", "left_semi")
    recon = audits.key_reconciliation(s, m)
    j = receipts.join(F.broadcast(ptr), "base_date", "left").join(recon, "base_date", "left")
    is_visible = (F.col("status") == "published") & F.col("visible_run").eqNullSafe(F.col("run_id"))
    ok = (
        (F.coalesce(F.col("staging_count"), F.lit(0)) == F.col("staging_row_count"))
        & (F.coalesce(F.col("mart_count"), F.lit(0)) == F.col("staging_row_count"))
        & (F.coalesce(F.col("key_mismatch_count"), F.lit(0)) == 0)
    )
    vstatus = (
        F.when(F.col("status") == "skipped_empty_source", F.lit("skipped_empty_source"))
        .when(is_visible & ok, F.lit("verified"))
        .when(is_visible, F.lit("failed"))
    )
    mismatch = F.when(is_visible, F.coalesce(F.col("key_mismatch_count"), F.lit(0)).cast("bigint"))
    return j.select("run_id", "base_date", "status", vstatus.alias("verification_status"), mismatch.alias("key_mismatch_count"))


def skip_empty_source(quote_pages: DataFrame) -> DataFrame:
    """Valid runs whose first successful page declares no items: the date
    keeps its snapshot; counts are 0."""
    report = raw_quality_report(quote_pages).where(F.col("status") == "valid")
    first = run_first_pages(success_pages(quote_pages)).where(F.col("declared_total") == 0)
    return report.join(
        first.select("run_id", F.col("requested_base_date").alias("base_date")), ["run_id", "base_date"], "left_semi"
    ).select(
        "run_id",
        "base_date",
        F.lit("skipped_empty_source").alias("status"),
        F.lit(0).cast("bigint").alias("staging_row_count"),
        F.lit(0).cast("bigint").alias("mart_row_count"),
    )


def staging_load(out_root: str, base_staging: DataFrame, stage: TransformStage) -> tuple[DataFrame, DataFrame]:
    """Append the typed rows of valid runs to Staging (no upsert, no dedup).

    Returns (per-run loaded rows, resulting Staging table). Empty runs load
    nothing; when no run is valid nothing is written.
    """
    spark = base_staging.sparkSession
    runs = stage.runs().where(F.col("status").isin("valid", "empty"))
    valid = runs.where(F.col("status") == "valid").select("run_id", F.col("base_date").alias("requested_base_date"))
    rows = stage.typed.join(valid, RUN, "left_semi").select(*STAGING_COLUMNS)
    path = f"{out_root.rstrip('/')}/stock_prices_appended"
    if rows.limit(1).count() > 0:
        rows.hint("rebalance", F.col("base_date")).write.mode("append").partitionBy("base_date").parquet(path)
        appended = spark.read.schema(schemas.STAGING).parquet(path).select(*STAGING_COLUMNS)
    else:
        appended = spark.createDataFrame([], schemas.STAGING)
    counts = stage.typed.join(valid, RUN, "left_semi").groupBy(*RUN).agg(F.count(F.lit(1)).alias("n"))
    loaded = runs.join(
        counts.select("run_id", F.col("requested_base_date").alias("base_date"), "n"), ["run_id", "base_date"], "left"
    ).select("run_id", "base_date", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("loaded_rows"))
    return loaded, base_staging.select(*STAGING_COLUMNS).unionByName(appended)


def staging_load_check(stock_prices: DataFrame, stage: TransformStage) -> DataFrame:
    """Each valid run's batch against the stored Staging rows of its date."""
    valid = stage.runs().where(F.col("status") == "valid").select("run_id", F.col("base_date").alias("requested_base_date"))
    batch = (
        stage.typed.join(valid, RUN, "left_semi")
        .groupBy(*RUN)
        .agg(F.count(F.lit(1)).alias("b_rows"), F.countDistinct("source_response_id").alias("b_sources"))
    )
    batch = valid.join(batch, RUN, "left").select(
        "run_id",
        F.col("requested_base_date").alias("base_date"),
        F.coalesce(F.col("b_rows"), F.lit(0)).alias("b_rows"),
        F.coalesce(F.col("b_sources"), F.lit(0)).alias("b_sources"),
    )
    stored = stock_prices.groupBy("base_date").agg(
        F.count(F.lit(1)).alias("s_rows"),
        F.countDistinct("isin_code").alias("s_isins"),
        F.countDistinct("source_response_id").alias("s_sources"),
    )
    j = batch.join(stored, "base_date", "inner")
    checks = F.array(
        F.struct(F.lit("row_count").alias("rule"), F.col("b_rows").alias("expected"), F.col("s_rows").alias("actual")),
        F.struct(F.lit("unique_isin").alias("rule"), F.col("s_rows").alias("expected"), F.col("s_isins").alias("actual")),
        F.struct(F.lit("source_count").alias("rule"), F.col("b_sources").alias("expected"), F.col("s_sources").alias("actual")),
    )
    return j.select("run_id", "base_date", F.explode(F.filter(checks, lambda x: x["expected"] != x["actual"])).alias("x")).select(
        "run_id",
        "base_date",
        "x.rule",
        F.col("x.expected").cast("bigint").alias("expected"),
        F.col("x.actual").cast("bigint").alias("actual"),
        F.lit("DQ").alias("error_class"),
    )


def snapshot_delete(wh: Warehouse, dates: DataFrame, job_ts: dt.datetime | None = None) -> DataFrame:
    """Remove the Staging and Mart rows of ``dates`` (column base_date) and
    report what each date lost. The removal is one pointer per date with no
    version, so no data file is rewritten."""
    ts = job_ts or job_timestamp()
    d = dates.select("base_date").distinct().persist()
    s = wh.staging().join(F.broadcast(d), "base_date", "left_semi").groupBy("base_date").agg(F.count(F.lit(1)).alias("s"))
    m = wh.mart().join(F.broadcast(d), "base_date", "left_semi").groupBy("base_date").agg(F.count(F.lit(1)).alias("m"))
    lost = (
        d.join(s, "base_date", "left")
        .join(m, "base_date", "left")
        .select(
            "base_date",
            F.coalesce(F.col("s"), F.lit(0)).cast("bigint").alias("staging_deleted"),
            F.coalesce(F.col("m"), F.lit(0)).cast("bigint").alias("mart_deleted"),
        )
        .persist()
    )
    lost.count()
    seq = next_seq()
    wh.commit(
        d.select(
            "base_date",
            F.lit(seq).alias("seq"),
            F.lit(None).cast("string").alias("publish_id"),
            F.lit(None).cast("string").alias("run_id"),
            F.lit(None).cast("date").alias("requested_base_date"),
            F.lit(0).cast("bigint").alias("staging_rows"),
            F.lit(0).cast("bigint").alias("mart_rows"),
            F.lit(ts).cast("timestamp").alias("logged_at"),
        )
    )
    d.unpersist()
    return lost


def latest_valid_runs(stage: TransformStage) -> DataFrame:
    """Per date, the transform-valid run collected last (greatest collected_at,
    then greatest run_id)."""
    valid = stage.runs().where(F.col("status") == "valid").select("run_id", F.col("base_date").alias("requested_base_date"))
    ordered = valid.join(run_order(stage.pages), RUN, "left")
    return ordered.groupBy("requested_base_date").agg(
        F.max_by("run_id", F.struct("last_collected_at", "run_id")).alias("run_id")
    )


def collected_loads(stage: TransformStage) -> DataFrame:
    """Typed rows of every valid run as a load made at the run's collection time."""
    shared_dir(stage.rows.sparkSession)
    valid = stage.runs().where(F.col("status") == "valid").select("run_id", F.col("base_date").alias("requested_base_date"))
    times = valid.join(run_order(stage.pages), RUN).select(*RUN, "last_collected_at")
    rows = stage.typed.join(times, RUN).withColumn("processed_at", F.col("last_collected_at"))
    return rows.select(*STAGING_COLUMNS).checkpoint()


def snapshot_replace(out_root: str, base_staging: DataFrame, stage: TransformStage) -> DataFrame:
    """Replace whole dates of Staging with the latest valid run's rows.

    New rows are written once per date under ``<out_root>/stock_prices``
    (date-partitioned); old rows of replaced dates are dropped with an anti
    join against the (calendar-bounded) set of replaced dates. Applying the
    same replacement again gives the same table.
    """
    spark = base_staging.sparkSession
    picked = latest_valid_runs(stage)
    new_rows = stage.typed.join(F.broadcast(picked), RUN, "left_semi").select(*STAGING_COLUMNS)
    path = f"{out_root.rstrip('/')}/stock_prices_replaced"
    new_rows.hint("rebalance", F.col("base_date")).write.mode("overwrite").partitionBy("base_date").parquet(path)
    written = spark.read.schema(schemas.STAGING).parquet(path).select(*STAGING_COLUMNS)
    replaced = F.broadcast(written.select("base_date").distinct())
    return base_staging.select(*STAGING_COLUMNS).join(replaced, "base_date", "left_anti").unionByName(written)


class MissingStagingError(ValueError):
    """A date requested for the Mart has no Staging rows."""


def mart_upsert(
    out_root: str,
    stock_prices: DataFrame,
    mart: DataFrame,
    job_ts: dt.datetime | None = None,
    dates: list[dt.date] | None = None,
) -> DataFrame:
    """Merge rankings computed from current Staging into the Mart by
    (base_date, isin_code): new rows win, other old rows stay.

    ``dates`` limits the recomputation; a requested date without Staging rows
    fails the job before anything is written.
    """
    spark = stock_prices.sparkSession
    ts = job_ts or job_timestamp()
    if dates is not None:
        stock_prices = stock_prices.where(F.col("base_date").isin(list(dates)))
        present = {r["base_date"] for r in stock_prices.select("base_date").distinct().collect()}
        missing = sorted(set(dates) - present)
        if missing:
            raise MissingStagingError(f"no Staging rows for {missing[:10]}")
    new = build_rankings(current_snapshot(stock_prices, columns=SOURCE_COLUMNS), ts, size_probe=stock_prices.select("base_date"))
    merged = mart.select(*new.columns).join(new.select(*schemas.STAGING_KEY), schemas.STAGING_KEY, "left_anti").unionByName(new)
    path = f"{out_root.rstrip('/')}/published_rankings"
    merged.hint("rebalance", F.col("base_date")).write.mode("overwrite").partitionBy("base_date").parquet(path)
    return spark.read.schema(schemas.MART).parquet(path).select(*new.columns)


# DuckDB SQL stating the results of the table-only publishing jobs, used as test oracles.
SNAPSHOT_DELETE_SQL = """
WITH d AS (SELECT DISTINCT requested_base_date AS base_date FROM quote_pages)
SELECT d.base_date,
       CAST((SELECT count(*) FROM stock_prices s WHERE s.base_date = d.base_date) AS BIGINT) AS staging_deleted,
       CAST((SELECT count(*) FROM published_rankings m WHERE m.base_date = d.base_date) AS BIGINT) AS mart_deleted
FROM d"""


def mart_upsert_sql(daily_rankings_sql: str) -> str:
    """Merged Mart: recomputed rows plus old rows whose key was not recomputed
    (the job's calculated_at is left out of the comparison)."""
    return (
        "WITH new AS ("
        + daily_rankings_sql
        + """)
SELECT * FROM new
UNION ALL
SELECT base_date, isin_code, short_code, item_name, market_category, open_price, close_price,
       intraday_price_change, intraday_change_rate, movement_direction, movement_rank, trading_volume,
       trading_value, trading_volume_rank, trading_value_rank
FROM published_rankings o
WHERE NOT EXISTS (SELECT 1 FROM new n WHERE n.base_date = o.base_date AND n.isin_code = o.isin_code)"""
    )
