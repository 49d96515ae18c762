"""Reader-side reports over Staging and the published Mart.

Top-N boards read the stored ranks (``rank <= n``, so ties at the cut are
kept); dashboards aggregate current Staging per date with map-side partial
aggregation, so a hot date never lands in one task as raw rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteyard.operators.mart import MART_COLUMNS, current_snapshot

DEFAULT_TOP_N = 10
DEFAULT_TREND_DATES = 20


def top_movers(mart: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Top n gainers and losers of each date by stored movement rank."""
    return mart.where(F.col("movement_rank").isNotNull() & (F.col("movement_rank") <= n)).select(
        "base_date", "movement_direction", "movement_rank", "isin_code", "short_code", "item_name", "intraday_change_rate"
    )


def top_volume(mart: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    return mart.where(F.col("trading_volume_rank") <= n).select(
        "base_date", "trading_volume_rank", "isin_code", "short_code", "item_name", "trading_volume"
    )


def top_value(mart: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    return mart.where(F.col("trading_value_rank") <= n).select(
        "base_date", "trading_value_rank", "isin_code", "short_code", "item_name", "trading_value"
    )


def daily_top_report(mart: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Gainers, losers, volume and value boards of every date in one scan.

    Each Mart row is expanded into the boards it belongs to (an array of at
    most four entries filtered per row), so the table is read once.
    """
    metric_type = "decimal(38,6)"
    boards = F.array(
        F.struct(
            F.lit("gainers").alias("board"),
            F.when(F.col("movement_direction") == "UP", F.col("movement_rank")).alias("rank"),
            F.col("intraday_change_rate").cast(metric_type).alias("metric"),
        ),
        F.struct(
            F.lit("losers").alias("board"),
            F.when(F.col("movement_direction") == "DOWN", F.col("movement_rank")).alias("rank"),
            F.col("intraday_change_rate").cast(metric_type).alias("metric"),
        ),
        F.struct(
            F.lit("volume").alias("board"),
            F.col("trading_volume_rank").alias("rank"),
            F.col("trading_volume").cast(metric_type).alias("metric"),
        ),
        F.struct(
            F.lit("value").alias("board"),
            F.col("trading_value_rank").alias("rank"),
            F.col("trading_value").cast(metric_type).alias("metric"),
        ),
    )
    on_board = F.filter(boards, lambda b: b["rank"].isNotNull() & (b["rank"] <= n))
    prefiltered = mart.where(
        (F.col("movement_rank") <= n) | (F.col("trading_volume_rank") <= n) | (F.col("trading_value_rank") <= n)
    )
    return prefiltered.select("base_date", "isin_code", "item_name", "market_category", F.explode(on_board).alias("b")).select(
        "base_date",
        F.col("b.board").alias("board"),
        F.col("b.rank").alias("rank"),
        "isin_code",
        "item_name",
        "market_category",
        F.col("b.metric").alias("metric"),
    )


_COUNTED = ["open_price", "close_price", "trading_volume", "trading_value"]


def _movement_counts():
    c, o = F.col("close_price"), F.col("open_price")
    return [
        F.count(F.lit(1)).alias("instrument_count"),
        F.count_if(c > o).alias("up_count"),
        F.count_if(c < o).alias("down_count"),
        F.count_if(c == o).alias("flat_count"),
        F.sum("trading_volume").cast("bigint").alias("total_volume"),
        F.sum("trading_value").cast("bigint").alias("total_value"),
    ]


def market_overview(stock_prices: DataFrame) -> DataFrame:
    """Per date and market: up, down and flat counts and traded totals."""
    return current_snapshot(stock_prices, columns=["market_category", *_COUNTED]).groupBy("base_date", "market_category").agg(*_movement_counts())


def recent_trend(stock_prices: DataFrame, n: int = DEFAULT_TREND_DATES) -> DataFrame:
    """Whole-market daily totals over the last n trading dates.

    The dates are found first, from one column of the table; the earliest of
    them is then a filter on the scan, so older dates are neither read nor summed.
    """
    dates = [r.base_date for r in stock_prices.select("base_date").distinct().orderBy(F.desc("base_date")).limit(n).collect()]
    recent = stock_prices.where(F.col("base_date") >= F.lit(min(dates))) if dates else stock_prices.limit(0)
    return current_snapshot(recent, columns=_COUNTED).groupBy("base_date").agg(*_movement_counts())


def staging_stats(stock_prices: DataFrame) -> DataFrame:
    """Per date: exact rows, distinct ISINs and distinct source pages."""
    return stock_prices.groupBy("base_date").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct("isin_code").alias("unique_isin_count"),
        F.countDistinct("source_response_id").alias("source_response_count"),
    )


def approx_staging_stats(stock_prices: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per date: exact rows with HyperLogLog++ distinct ISINs and source pages.

    Fixed-size sketches merge map-side, so the cost is one pass with no
    shuffle of the values themselves; at rsd 0.01 small counts are exact.
    """
    return stock_prices.groupBy("base_date").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.approx_count_distinct("isin_code", rsd).alias("approx_unique_isins"),
        F.approx_count_distinct("source_response_id", rsd).alias("approx_source_pages"),
    )


def load_check(stock_prices: DataFrame) -> DataFrame:
    """Whole-table rows, distinct (date, ISIN) keys and distinct source pages."""
    return stock_prices.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct(F.struct("base_date", "isin_code")).alias("key_count"),
        F.countDistinct("source_response_id").alias("source_page_count"),
    )


def warehouse_status(stock_prices: DataFrame, mart: DataFrame) -> DataFrame:
    """Total Staging rows, total Mart rows and the latest Mart date."""
    both = stock_prices.select(F.lit(True).alias("is_staging"), "base_date").unionByName(
        mart.select(F.lit(False).alias("is_staging"), "base_date")
    )
    return both.agg(
        F.count_if(F.col("is_staging")).alias("staging_rows"),
        F.count_if(~F.col("is_staging")).alias("mart_rows"),
        F.max(F.when(~F.col("is_staging"), F.col("base_date"))).alias("latest_mart_date"),
    )


def mart_scan(mart: DataFrame, d: dt.date) -> DataFrame:
    """One date's Mart rows, all 16 columns, by ISIN (binary string order).

    The date filter is pushed into the Parquet scan (and prunes date
    partitions of a partitioned Mart).
    """
    return mart.where(F.col("base_date") == F.lit(d)).select(*MART_COLUMNS).orderBy("isin_code")


def lineage_trace(stock_prices: DataFrame, quote_pages: DataFrame, mart: DataFrame) -> DataFrame:
    """Each distinct Staging row with its Raw page, run, collection time and
    the calculation time of its Mart row. The payload is never read."""
    # Rows equal on these keys are copies, as the tables guarantee, so a hash
    # distinct over the few selected columns removes the repeats.
    staging = stock_prices.select("base_date", "isin_code", "processed_at", "source_response_id").distinct()
    pages = quote_pages.select(
        F.col("response_id").alias("source_response_id"), "run_id", "page_no", "collected_at"
    ).distinct()
    mart_times = mart.select("base_date", "isin_code", "calculated_at").distinct()
    return (
        staging.join(pages, "source_response_id", "left")
        .join(mart_times, ["base_date", "isin_code"], "left")
        .select(
            "base_date",
            "isin_code",
            "processed_at",
            "source_response_id",
            "run_id",
            "page_no",
            "collected_at",
            "calculated_at",
        )
    )


_CURRENT = """WITH current_staging AS (
    SELECT DISTINCT s.* FROM stock_prices s
    JOIN (SELECT base_date, max(processed_at) AS processed_at FROM stock_prices GROUP BY base_date) l
      USING (base_date, processed_at))
"""

# DuckDB SQL stating the results of the reports, used as test oracles.
TOP_MOVERS_SQL = """SELECT base_date, movement_direction, movement_rank, isin_code, short_code, item_name,
       intraday_change_rate FROM published_rankings WHERE movement_rank IS NOT NULL AND movement_rank <= 10"""

TOP_VOLUME_SQL = """SELECT base_date, trading_volume_rank, isin_code, short_code, item_name, trading_volume
FROM published_rankings WHERE trading_volume_rank <= 10"""

TOP_VALUE_SQL = """SELECT base_date, trading_value_rank, isin_code, short_code, item_name, trading_value
FROM published_rankings WHERE trading_value_rank <= 10"""

DAILY_TOP_REPORT_SQL = """
SELECT base_date, 'gainers' AS board, movement_rank AS rank, isin_code, item_name, market_category,
       CAST(intraday_change_rate AS DECIMAL(38,6)) AS metric
FROM published_rankings WHERE movement_direction = 'UP' AND movement_rank <= 10
UNION ALL
SELECT base_date, 'losers', movement_rank, isin_code, item_name, market_category, CAST(intraday_change_rate AS DECIMAL(38,6))
FROM published_rankings WHERE movement_direction = 'DOWN' AND movement_rank <= 10
UNION ALL
SELECT base_date, 'volume', trading_volume_rank, isin_code, item_name, market_category, CAST(trading_volume AS DECIMAL(38,6))
FROM published_rankings WHERE trading_volume_rank <= 10
UNION ALL
SELECT base_date, 'value', trading_value_rank, isin_code, item_name, market_category, CAST(trading_value AS DECIMAL(38,6))
FROM published_rankings WHERE trading_value_rank <= 10"""

MARKET_OVERVIEW_SQL = (
    _CURRENT
    + """SELECT base_date, market_category, count(*) AS instrument_count,
       count(*) FILTER (WHERE close_price > open_price) AS up_count,
       count(*) FILTER (WHERE close_price < open_price) AS down_count,
       count(*) FILTER (WHERE close_price = open_price) AS flat_count,
       CAST(sum(trading_volume) AS BIGINT) AS total_volume, CAST(sum(trading_value) AS BIGINT) AS total_value
FROM current_staging GROUP BY base_date, market_category"""
)

RECENT_TREND_SQL = (
    _CURRENT
    + """SELECT base_date, count(*) AS instrument_count,
       count(*) FILTER (WHERE close_price > open_price) AS up_count,
       count(*) FILTER (WHERE close_price < open_price) AS down_count,
       count(*) FILTER (WHERE close_price = open_price) AS flat_count,
       CAST(sum(trading_volume) AS BIGINT) AS total_volume, CAST(sum(trading_value) AS BIGINT) AS total_value
FROM current_staging
WHERE base_date IN (SELECT DISTINCT base_date FROM current_staging ORDER BY base_date DESC LIMIT 20)
GROUP BY base_date"""
)

STAGING_STATS_SQL = """SELECT base_date, count(*) AS row_count, count(DISTINCT isin_code) AS unique_isin_count,
       count(DISTINCT source_response_id) AS source_response_count FROM stock_prices GROUP BY base_date"""

LOAD_CHECK_SQL = """SELECT count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT base_date, isin_code FROM stock_prices)) AS key_count,
       count(DISTINCT source_response_id) AS source_page_count FROM stock_prices"""

WAREHOUSE_STATUS_SQL = """SELECT (SELECT count(*) FROM stock_prices) AS staging_rows,
       (SELECT count(*) FROM published_rankings) AS mart_rows,
       (SELECT max(base_date) FROM published_rankings) AS latest_mart_date"""

MART_SCAN_SQL = """SELECT base_date, isin_code, short_code, item_name, market_category, open_price, close_price,
       intraday_price_change, intraday_change_rate, movement_direction, movement_rank, trading_volume,
       trading_value, trading_volume_rank, trading_value_rank, calculated_at
FROM published_rankings WHERE base_date = DATE '2024-09-13' ORDER BY isin_code"""

LINEAGE_TRACE_SQL = """
WITH s AS (SELECT DISTINCT base_date, isin_code, processed_at, source_response_id FROM stock_prices),
     p AS (SELECT DISTINCT response_id, run_id, page_no, collected_at FROM quote_pages),
     m AS (SELECT DISTINCT base_date, isin_code, calculated_at FROM published_rankings)
SELECT s.base_date, s.isin_code, s.processed_at, s.source_response_id, p.run_id, p.page_no, p.collected_at,
       m.calculated_at
FROM s LEFT JOIN p ON p.response_id = s.source_response_id
       LEFT JOIN m ON m.base_date = s.base_date AND m.isin_code = s.isin_code"""
