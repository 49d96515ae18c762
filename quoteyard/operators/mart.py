"""The daily Mart: intraday change, rate, direction and three dense rankings.

Every operator handles all dates in one plan, with the date as grouping key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteyard import schemas
from quoteyard.functions import metrics
from quoteyard.operators.ranking import DEFAULT_MAX_WINDOW_ROWS, bounded_dense_ranks, choose_plan, dense_rank_desc
from quoteyard.session import job_timestamp

STAGING_COLUMNS = [f.name for f in schemas.STAGING.fields]
MART_COLUMNS = [f.name for f in schemas.MART.fields]


def latest_loads(stock_prices: DataFrame) -> DataFrame:
    """Per date: its latest load time and its row count (one row per date,
    built with map-side partial aggregation, so it grows with the calendar,
    not with the data)."""
    return stock_prices.groupBy("base_date").agg(
        F.max("processed_at").alias("processed_at"), F.count(F.lit(1)).alias("date_rows")
    )


def current_snapshot(
    stock_prices: DataFrame,
    latest: DataFrame | None = None,
    cluster_by_date: bool = False,
    columns: list[str] | None = None,
) -> DataFrame:
    """Rows of each date's latest load (greatest processed_at), exact repeats once.

    With ``columns`` only these and the key are read. The per-date latest load
    time is broadcast into a semi-join, so the big table is filtered without a
    shuffle. Rows of one key and load are copies of each other, so repeats are
    removed with a hash aggregate over the columns that are left; with
    ``cluster_by_date`` the rows are first clustered by date, so a following
    per-date window needs no further shuffle.
    """
    latest = latest if latest is not None else latest_loads(stock_prices)
    wanted = STAGING_COLUMNS if columns is None else [*schemas.STAGING_KEY, *columns]
    cur = stock_prices.join(F.broadcast(latest.select("base_date", "processed_at")), ["base_date", "processed_at"], "left_semi")
    if cluster_by_date:
        cur = cur.repartition("base_date")
    return cur.select(*wanted).distinct()


def with_metrics(quotes: DataFrame) -> DataFrame:
    """Add intraday_price_change, intraday_change_rate and movement_direction."""
    o, c = F.col("open_price"), F.col("close_price")
    return (
        quotes.withColumn("intraday_price_change", metrics.intraday_change(o, c))
        .withColumn("intraday_change_rate", metrics.intraday_rate(o, c))
        .withColumn("movement_direction", metrics.movement_direction(o, c))
    )


def movement_key(df: DataFrame):
    """Ranking key of movement: |rate| in millionths for UP/DOWN rows with a rate."""
    eligible = F.col("movement_direction").isin("UP", "DOWN") & F.col("intraday_change_rate").isNotNull()
    return F.when(eligible, metrics.rate_micros(F.abs(F.col("intraday_change_rate"))))


def with_ranks(
    df: DataFrame,
    plan: str = "auto",
    max_window_rows: int = DEFAULT_MAX_WINDOW_ROWS,
    size_probe: DataFrame | None = None,
) -> DataFrame:
    """Add movement_rank, trading_volume_rank and trading_value_rank.

    ``size_probe`` is a cheap DataFrame with the same dates (for instance the
    source table) used to measure the largest date when ``plan="auto"``.
    """
    if plan == "auto":
        plan = choose_plan(size_probe if size_probe is not None else df, ["base_date"], plan, max_window_rows)
    if plan == "bounded":
        return bounded_dense_ranks(
            df,
            [
                (["base_date"], F.col("trading_volume"), "trading_volume_rank"),
                (["base_date"], F.col("trading_value"), "trading_value_rank"),
                (["base_date", "movement_direction"], movement_key(df), "movement_rank"),
            ],
        )
    out = dense_rank_desc(df, ["base_date"], F.col("trading_volume"), "trading_volume_rank", plan)
    out = dense_rank_desc(out, ["base_date"], F.col("trading_value"), "trading_value_rank", plan)
    out = dense_rank_desc(out, ["base_date", "movement_direction"], movement_key(out), "movement_rank", plan)
    return out


# Staging columns that the Mart is built from, next to the key.
SOURCE_COLUMNS = ["short_code", "item_name", "market_category", "open_price", "close_price", "trading_volume", "trading_value"]


def build_rankings(
    quotes: DataFrame,
    calculated_at: dt.datetime | None = None,
    plan: str = "auto",
    size_probe: DataFrame | None = None,
) -> DataFrame:
    """Mart rows for the given (already current) Staging quotes."""
    ts = calculated_at or job_timestamp()
    base = quotes.select(*schemas.STAGING_KEY, *SOURCE_COLUMNS)
    ranked = with_ranks(with_metrics(base), plan=plan, size_probe=size_probe)
    return ranked.withColumn("calculated_at", F.lit(ts).cast("timestamp")).select(*MART_COLUMNS)


def plan_for(latest: DataFrame, max_window_rows: int = DEFAULT_MAX_WINDOW_ROWS) -> str:
    """'window' when every date fits one task, else 'bounded' (one tiny action)."""
    row = latest.agg(F.max("date_rows").alias("m")).first()
    largest = int(row["m"] or 0) if row else 0
    return "window" if largest <= max_window_rows else "bounded"


def daily_rankings(stock_prices: DataFrame, calculated_at: dt.datetime | None = None, plan: str = "auto") -> DataFrame:
    """The whole Mart from current Staging, every date at once.

    With every date small enough for one task, the plan is one scan, a
    broadcast semi-join, one shuffle by date and three windows over it;
    otherwise the bounded ranking keeps every task small.
    """
    latest = latest_loads(stock_prices).persist()
    if plan == "auto":
        plan = plan_for(latest)
    cur = current_snapshot(stock_prices, latest, cluster_by_date=(plan == "window"), columns=SOURCE_COLUMNS)
    return build_rankings(cur, calculated_at, plan=plan)


def intraday_change(stock_prices: DataFrame) -> DataFrame:
    cur = current_snapshot(stock_prices, columns=["open_price", "close_price"])
    return cur.select(
        "base_date",
        "isin_code",
        "open_price",
        "close_price",
        metrics.intraday_change(F.col("open_price"), F.col("close_price")).alias("intraday_price_change"),
    )


def intraday_rate(stock_prices: DataFrame) -> DataFrame:
    cur = current_snapshot(stock_prices, columns=["open_price", "close_price"])
    return cur.select(
        "base_date",
        "isin_code",
        "open_price",
        "close_price",
        metrics.intraday_rate(F.col("open_price"), F.col("close_price")).alias("intraday_change_rate"),
    )


def movement_direction(stock_prices: DataFrame) -> DataFrame:
    cur = current_snapshot(stock_prices, columns=["open_price", "close_price"])
    return cur.select(
        "base_date",
        "isin_code",
        metrics.movement_direction(F.col("open_price"), F.col("close_price")).alias("movement_direction"),
    )


def _ranked_input(stock_prices: DataFrame, plan: str, columns: list[str]) -> tuple[DataFrame, str]:
    latest = latest_loads(stock_prices).persist()
    if plan == "auto":
        plan = plan_for(latest)
    return current_snapshot(stock_prices, latest, cluster_by_date=(plan == "window"), columns=columns), plan


def movement_rank(stock_prices: DataFrame, plan: str = "auto") -> DataFrame:
    cur, plan = _ranked_input(stock_prices, plan, ["open_price", "close_price"])
    cur = with_metrics(cur)
    ranked = dense_rank_desc(cur, ["base_date", "movement_direction"], movement_key(cur), "movement_rank", plan)
    return ranked.select("base_date", "isin_code", "movement_direction", "intraday_change_rate", "movement_rank")


def volume_rank(stock_prices: DataFrame, plan: str = "auto") -> DataFrame:
    cur, plan = _ranked_input(stock_prices, plan, ["trading_volume"])
    ranked = dense_rank_desc(cur, ["base_date"], F.col("trading_volume"), "trading_volume_rank", plan)
    return ranked.select("base_date", "isin_code", "trading_volume", "trading_volume_rank")


def value_rank(stock_prices: DataFrame, plan: str = "auto") -> DataFrame:
    cur, plan = _ranked_input(stock_prices, plan, ["trading_value"])
    ranked = dense_rank_desc(cur, ["base_date"], F.col("trading_value"), "trading_value_rank", plan)
    return ranked.select("base_date", "isin_code", "trading_value", "trading_value_rank")


# DuckDB SQL stating the Mart over current Staging, used as a test oracle.
# The rate uses integer arithmetic so that halves round away from zero exactly.
CURRENT_STAGING_SQL = """
current_staging AS (
    SELECT DISTINCT s.* FROM stock_prices s
    JOIN (SELECT base_date, max(processed_at) AS processed_at FROM stock_prices GROUP BY base_date) l
      USING (base_date, processed_at)
)"""

EXACT_RATE_SQL = """CASE WHEN open_price = 0 THEN NULL ELSE
    CAST(CAST(sign(close_price - open_price) * sign(open_price)
      * ((abs(close_price - open_price)::HUGEINT * 200000000 + abs(open_price))
         // (2 * abs(open_price)::HUGEINT)) AS DECIMAL(18,0)) * 0.000001 AS DECIMAL(18,6)) END"""

DAILY_RANKINGS_SQL = (
    "WITH "
    + CURRENT_STAGING_SQL
    + """,
metrics AS (
    SELECT base_date, isin_code, short_code, item_name, market_category, open_price, close_price,
           close_price - open_price AS intraday_price_change,
           """
    + EXACT_RATE_SQL
    + """ AS intraday_change_rate,
           CASE WHEN close_price > open_price THEN 'UP' WHEN close_price < open_price THEN 'DOWN' ELSE 'FLAT' END
             AS movement_direction,
           trading_volume, trading_value
    FROM current_staging
)
SELECT base_date, isin_code, short_code, item_name, market_category, open_price, close_price,
       intraday_price_change, intraday_change_rate, movement_direction,
       CASE WHEN movement_direction IN ('UP', 'DOWN') AND intraday_change_rate IS NOT NULL THEN
         CAST(dense_rank() OVER (PARTITION BY base_date, movement_direction,
              (movement_direction IN ('UP', 'DOWN') AND intraday_change_rate IS NOT NULL)
              ORDER BY abs(intraday_change_rate) DESC) AS BIGINT) END AS movement_rank,
       trading_volume, trading_value,
       CAST(dense_rank() OVER (PARTITION BY base_date ORDER BY trading_volume DESC) AS BIGINT) AS trading_volume_rank,
       CAST(dense_rank() OVER (PARTITION BY base_date ORDER BY trading_value DESC) AS BIGINT) AS trading_value_rank
FROM metrics
"""
)

CURRENT_SNAPSHOT_SQL = "WITH " + CURRENT_STAGING_SQL + "\nSELECT * FROM current_staging"

INTRADAY_CHANGE_SQL = (
    "WITH " + CURRENT_STAGING_SQL + """
SELECT base_date, isin_code, open_price, close_price, close_price - open_price AS intraday_price_change
FROM current_staging"""
)

INTRADAY_RATE_SQL = (
    "WITH " + CURRENT_STAGING_SQL + """
SELECT base_date, isin_code, open_price, close_price, """ + EXACT_RATE_SQL + """ AS intraday_change_rate
FROM current_staging"""
)

MOVEMENT_DIRECTION_SQL = (
    "WITH " + CURRENT_STAGING_SQL + """
SELECT base_date, isin_code,
       CASE WHEN close_price > open_price THEN 'UP' WHEN close_price < open_price THEN 'DOWN' ELSE 'FLAT' END
         AS movement_direction
FROM current_staging"""
)

MOVEMENT_RANK_SQL = "SELECT base_date, isin_code, movement_direction, intraday_change_rate, movement_rank FROM (" + DAILY_RANKINGS_SQL + ")"
VOLUME_RANK_SQL = "SELECT base_date, isin_code, trading_volume, trading_volume_rank FROM (" + DAILY_RANKINGS_SQL + ")"
VALUE_RANK_SQL = "SELECT base_date, isin_code, trading_value, trading_value_rank FROM (" + DAILY_RANKINGS_SQL + ")"
