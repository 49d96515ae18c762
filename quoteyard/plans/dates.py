"""Which dates to collect and publish: explicit dates, inclusive ranges,
the latest available trading date for scheduled triggers, backfills, and
dates whose latest collection must be repeated.

Holidays are not looked up in a calendar: a date is available when some
collection of it has a first successful page declaring items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteyard.operators.raw import run_first_pages, success_pages

DEFAULT_LOOKBACK_DAYS = 14
DEFAULT_PAGE_SIZE = 100
MARKET_TIME_ZONE = "Asia/Seoul"


def available_dates(quote_pages: DataFrame) -> DataFrame:
    """Distinct dates with a run whose first successful page declares items."""
    first = run_first_pages(success_pages(quote_pages))
    return first.where(F.col("declared_total") > 0).select(F.col("requested_base_date").alias("available_date")).distinct()


def latest_available_date(requests: DataFrame, quote_pages: DataFrame) -> DataFrame:
    """For scheduled requests (no explicit date, a logical time), the latest
    available date in [ref - L, ref - 1], ref being the logical time's date in
    Asia/Seoul and L the look-back (14 when null).

    Candidates are one row per request and day back, with the look-back
    clamped to the span of dates that exist, so a huge look-back does not
    explode; the match is an equi-join on the date.
    """
    avail = available_dates(quote_pages).persist()
    # The earliest available date bounds how far back a request can look.
    earliest = avail.agg(F.min("available_date")).first()[0]
    sched = requests.where(F.col("base_date").isNull() & F.col("logical_ts").isNotNull()).select(
        "request_id",
        F.to_date(F.from_utc_timestamp(F.col("logical_ts"), MARKET_TIME_ZONE)).alias("reference_date"),
        F.coalesce(F.col("lookback_days"), F.lit(DEFAULT_LOOKBACK_DAYS)).alias("lookback_days"),
    )
    if earliest is None:
        span = F.lit(0)
    else:
        span = F.least(F.col("lookback_days"), F.greatest(F.datediff("reference_date", F.lit(earliest)), F.lit(0)))
    cands = (
        sched.where((F.col("lookback_days") > 0) & (span > 0))
        .select("request_id", F.explode(F.sequence(F.lit(1), span)).alias("k"), "reference_date")
        .select("request_id", F.date_sub("reference_date", F.col("k")).alias("available_date"))
    )
    found = cands.join(avail, "available_date").groupBy("request_id").agg(F.max("available_date").alias("result_date"))
    j = sched.join(found, "request_id", "left")
    status = (
        F.when(F.col("lookback_days") <= 0, F.lit("invalid_lookback"))
        .when(F.col("result_date").isNotNull(), F.lit("found"))
        .otherwise(F.lit("not_found"))
    )
    return j.select(
        "request_id",
        "reference_date",
        F.col("lookback_days").cast("int").alias("lookback_days"),
        status.alias("status"),
        F.when(status == "found", F.col("result_date")).alias("result_date"),
    )


def resolve_run_dates(requests: DataFrame, quote_pages: DataFrame) -> DataFrame:
    """One row per request and resolved date (base_date null when none)."""
    page_size = F.coalesce(F.col("num_of_rows"), F.lit(DEFAULT_PAGE_SIZE)).cast("int").alias("page_size")
    explicit = requests.where(F.col("base_date").isNotNull() & F.col("end_date").isNull()).select(
        "request_id", "base_date", F.lit("explicit").alias("status"), page_size
    )
    ranged = requests.where(F.col("base_date").isNotNull() & F.col("end_date").isNotNull())
    forward = ranged.where(F.col("end_date") >= F.col("base_date")).select(
        "request_id",
        F.explode(F.sequence("base_date", "end_date")).alias("base_date"),
        F.lit("range").alias("status"),
        page_size,
    )
    reversed_ = ranged.where(F.col("end_date") < F.col("base_date")).select(
        "request_id", F.lit(None).cast("date").alias("base_date"), F.lit("rejected_range").alias("status"), page_size
    )
    missing = requests.where(F.col("base_date").isNull() & F.col("logical_ts").isNull()).select(
        "request_id", F.lit(None).cast("date").alias("base_date"), F.lit("missing_date").alias("status"), page_size
    )
    sched = latest_available_date(requests, quote_pages).join(
        requests.select("request_id", "num_of_rows"), "request_id"
    ).select(
        "request_id",
        F.col("result_date").alias("base_date"),
        F.when(F.col("status") == "found", F.lit("resolved")).otherwise(F.col("status")).alias("status"),
        page_size,
    )
    return explicit.unionByName(forward).unionByName(reversed_).unionByName(missing).unionByName(sched)


def latest_runs(quote_pages: DataFrame) -> DataFrame:
    """Per collected date, its latest run (greatest collected_at, then run_id)."""
    return quote_pages.groupBy("requested_base_date").agg(
        F.max_by("run_id", F.struct("collected_at", "run_id")).alias("run_id")
    )


def backfill_plan(requests: DataFrame, latest: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per range request and calendar date: the status of the date's run in
    ``latest`` ('published', 'skipped_empty_source', 'failed'; 'failed' when never
    collected), 'not_run' after the first failed date, 'rejected' for a
    reversed range. Includes the run to publish for 'published' dates."""
    ranged = requests.where(F.col("base_date").isNotNull() & F.col("end_date").isNotNull())
    rejected = ranged.where(F.col("end_date") < F.col("base_date")).select(
        "request_id",
        F.lit(None).cast("date").alias("base_date"),
        F.lit("rejected").alias("status"),
        F.lit(None).cast("string").alias("run_id"),
        F.lit(None).cast("bigint").alias("expected_rows"),
    )
    days = ranged.where(F.col("end_date") >= F.col("base_date")).select(
        "request_id", F.explode(F.sequence("base_date", "end_date")).alias("base_date")
    )
    latest = latest.select(F.col("requested_base_date").alias("base_date"), "run_id")
    run_status = outcomes.select("run_id", "base_date", "status", F.col("staging_row_count").alias("expected_rows"))
    per_day = days.join(latest, "base_date", "left").join(run_status, ["run_id", "base_date"], "left")
    per_day = per_day.withColumn("status", F.coalesce(F.col("status"), F.lit("failed")))
    first_fail = per_day.where(F.col("status") == "failed").groupBy("request_id").agg(
        F.min("base_date").alias("first_failed")
    )
    j = per_day.join(first_fail, "request_id", "left")
    after = F.col("first_failed").isNotNull() & (F.col("base_date") > F.col("first_failed"))
    planned = j.select(
        "request_id",
        "base_date",
        F.when(after, F.lit("not_run")).otherwise(F.col("status")).alias("status"),
        "run_id",
        "expected_rows",
    )
    return planned.unionByName(rejected)


def recollect_dates(outcomes: DataFrame, quote_pages: DataFrame) -> DataFrame:
    """Dates whose latest run failed with a pagination-class ('PG') error."""
    latest = latest_runs(quote_pages).select(F.col("requested_base_date").alias("base_date"), "run_id")
    return (
        latest.join(outcomes, ["run_id", "base_date"])
        .where(F.col("error_class") == "PG")
        .select("base_date", "run_id", "failed_check")
    )


def backfill_ranges(
    pages: DataFrame, outcomes: DataFrame, staging: DataFrame, mart: DataFrame
) -> DataFrame:
    """Calendar dates that need work, as unbroken ranges of the same action.

    ``pages`` are the collected pages and ``outcomes`` what the gates say of
    their runs; a date is judged by its latest run. 'collect': the run's pages
    do not add up, or the date was never collected and a table lacks it.
    'inspect': its data is faulty, so another collection would not help.
    'publish': the run is good, but Staging holds none of its rows or the Mart
    lacks the date. Every date from the first to the last of all tables
    counts, weekends too.
    """
    collected = pages.select(F.col("requested_base_date").alias("base_date"), "run_id", "collected_at", "response_id")
    staged = staging.groupBy("base_date", "source_response_id").agg(F.lit(True).alias("in_staging"))
    # One row per date from here on: the size of the calendar.
    marts = mart.groupBy("base_date").agg(F.lit(True).alias("in_mart"))
    staged_dates = staged.groupBy("base_date").agg(F.lit(True).alias("in_staging"))
    latest = collected.groupBy("base_date").agg(F.max_by("run_id", F.struct("collected_at", "run_id")).alias("run_id"))
    loaded = (
        collected.select("base_date", "run_id", F.col("response_id").alias("source_response_id"))
        .join(staged, ["base_date", "source_response_id"], "left_semi")
        .groupBy("base_date", "run_id")
        .agg(F.lit(True).alias("is_loaded"))
    )
    known = marts.select("base_date").unionByName(staged_dates.select("base_date")).unionByName(latest.select("base_date"))
    bounds = known.agg(F.min("base_date").alias("first"), F.max("base_date").alias("last"))
    days = bounds.select(F.explode(F.sequence("first", "last")).alias("base_date"))
    judged = (
        days.join(latest, "base_date", "left")
        .join(outcomes.select("base_date", "run_id", "status", "error_class"), ["base_date", "run_id"], "left")
        .join(loaded, ["base_date", "run_id"], "left")
        .join(staged_dates, "base_date", "left")
        .join(marts, "base_date", "left")
    )
    never, failed = F.col("run_id").isNull(), F.col("status") == "failed"
    action = (
        F.when(never & (F.col("in_staging").isNull() | F.col("in_mart").isNull()), F.lit("collect"))
        .when(failed & (F.col("error_class") == "PG"), F.lit("collect"))
        .when(failed, F.lit("inspect"))
        .when((F.col("status") == "published") & (F.col("is_loaded").isNull() | F.col("in_mart").isNull()), F.lit("publish"))
    )
    todo = judged.select("base_date", action.alias("action")).where("action is not null")
    # In an unbroken series the date and its number among equal actions grow together.
    number = F.row_number().over(Window.partitionBy("action").orderBy("base_date"))
    series = todo.withColumn("_series", F.date_sub("base_date", number))
    return series.groupBy("action", "_series").agg(
        F.min("base_date").alias("start_date"), F.max("base_date").alias("end_date"), F.count(F.lit(1)).alias("date_count")
    ).select("start_date", "end_date", "action", "date_count")


# DuckDB SQL stating the results of the date jobs, used as test oracles. A date is
# available when a run's first successful page declares items.
_AVAILABLE_SQL = """
avail AS (
  SELECT DISTINCT requested_base_date AS d FROM (
    SELECT run_id, requested_base_date, arg_min(response_total_count, (page_no, response_id)) AS total
    FROM (SELECT DISTINCT * FROM quote_pages WHERE result_code = '00') GROUP BY ALL) WHERE total > 0),
sched AS (
  SELECT request_id, CAST(timezone('Asia/Seoul', logical_ts) AS DATE) AS reference_date,
         CAST(coalesce(lookback_days, 14) AS INTEGER) AS lookback_days
  FROM run_requests WHERE base_date IS NULL AND logical_ts IS NOT NULL),
found AS (
  SELECT s.request_id, max(a.d) AS result_date FROM sched s JOIN avail a
    ON a.d < s.reference_date AND a.d >= s.reference_date - s.lookback_days
  GROUP BY 1),
latest AS (
  SELECT s.request_id, s.reference_date, s.lookback_days,
         CASE WHEN s.lookback_days <= 0 THEN 'invalid_lookback'
              WHEN f.result_date IS NOT NULL THEN 'found' ELSE 'not_found' END AS status,
         CASE WHEN s.lookback_days > 0 THEN f.result_date END AS result_date
  FROM sched s LEFT JOIN found f USING (request_id))"""

LATEST_AVAILABLE_DATE_SQL = "WITH " + _AVAILABLE_SQL + "\nSELECT * FROM latest"

RESOLVE_RUN_DATES_SQL = (
    "WITH "
    + _AVAILABLE_SQL
    + """
SELECT request_id, base_date, 'explicit' AS status, CAST(coalesce(num_of_rows, 100) AS INTEGER) AS page_size
FROM run_requests WHERE base_date IS NOT NULL AND end_date IS NULL
UNION ALL
SELECT request_id, CAST(g.generate_series AS DATE), 'range', CAST(coalesce(num_of_rows, 100) AS INTEGER)
FROM run_requests, generate_series(base_date, end_date, INTERVAL 1 DAY) g
WHERE base_date IS NOT NULL AND end_date IS NOT NULL AND end_date >= base_date
UNION ALL
SELECT request_id, NULL, 'rejected_range', CAST(coalesce(num_of_rows, 100) AS INTEGER)
FROM run_requests WHERE base_date IS NOT NULL AND end_date IS NOT NULL AND end_date < base_date
UNION ALL
SELECT request_id, NULL, 'missing_date', CAST(coalesce(num_of_rows, 100) AS INTEGER)
FROM run_requests WHERE base_date IS NULL AND logical_ts IS NULL
UNION ALL
SELECT l.request_id, l.result_date, CASE WHEN l.status = 'found' THEN 'resolved' ELSE l.status END,
       CAST(coalesce(r.num_of_rows, 100) AS INTEGER)
FROM latest l JOIN run_requests r USING (request_id)"""
)
