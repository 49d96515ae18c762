"""What happened over time: to an instrument's identity, prices and reported
values, and to whole markets.

Windows run per instrument, quote or market, which have at most one row for each
trading date or collection, so the calendar bounds what one task holds of a key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteyard import schemas
from quoteyard.functions import metrics
from quoteyard.functions.text import is_blank, strip_ws
from quoteyard.operators.mart import CURRENT_STAGING_SQL, current_snapshot

IDENTITY = ["short_code", "item_name", "market_category"]
_LOWER, _UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _market() -> Column:
    """The market without outer white space and in ASCII upper case."""
    return strip_ws(F.translate(F.col("market_category"), _LOWER, _UPPER))


def _identity() -> dict[str, Column]:
    """The identity columns without outer white space, blank as null, the market in upper case."""
    named = {"short_code": F.col("short_code"), "item_name": F.col("item_name"), "market_category": _market()}
    return {name: F.when(~is_blank(value), strip_ws(value)) for name, value in named.items()}


def instrument_history(stock_prices: DataFrame) -> DataFrame:
    """Periods in which an instrument kept its short code, name and market.

    A blank value stands for the last known one. A period starts at the first
    quote and at each quote whose identity differs from that of the quote
    before; dates without a quote end none. ``is_listed`` marks the periods
    that reach the latest date of all instruments.
    """
    quotes = current_snapshot(stock_prices, columns=IDENTITY).withColumns(_identity())
    last_date = stock_prices.agg(F.max("base_date")).scalar()
    past = Window.partitionBy("isin_code").orderBy("base_date")
    known = quotes.withColumns({c: F.last(c, ignorenulls=True).over(past) for c in IDENTITY})
    identity = F.struct(*IDENTITY)
    # The struct is never null, so only a first quote lacks one before it.
    changed = known.withColumn("_starts", (~identity.eqNullSafe(F.lag(identity).over(past))).cast("int"))
    numbered = changed.withColumn("_period", F.sum("_starts").over(past))
    periods = numbered.groupBy("isin_code", "_period").agg(
        F.min("base_date").alias("valid_from"),
        F.max("base_date").alias("valid_to"),
        F.count(F.lit(1)).alias("quote_count"),
        # All quotes of a period agree on these.
        *[F.max(c).alias(c) for c in IDENTITY],
    )
    return periods.select(
        "isin_code", "valid_from", "valid_to", "quote_count", *IDENTITY, (F.col("valid_to") == last_date).alias("is_listed")
    )


def period_bars(stock_prices: DataFrame) -> DataFrame:
    """Weekly (from Monday) and monthly price bars of every instrument.

    Quotes with an open price of 0 are halted days: they count for the close
    and the totals, not for open, high and low. ``change_rate`` compares the
    close with that of the instrument's previous bar of the same kind, however
    long ago; it is null without one or when that close is 0.
    """
    columns = ["open_price", "high_price", "low_price", "close_price", "trading_volume", "trading_value"]
    quotes = current_snapshot(stock_prices, columns=columns)
    kinds = F.array(*[F.struct(F.lit(kind).alias("period"), F.trunc("base_date", kind).alias("period_start")) for kind in ("week", "month")])
    traded = F.col("open_price") != 0
    bars = (
        quotes.select("*", F.inline(kinds))
        .groupBy("isin_code", "period", "period_start")
        .agg(
            F.count(F.lit(1)).alias("quote_count"),
            F.min_by("open_price", F.when(traded, F.col("base_date"))).alias("open_price"),
            F.max(F.when(traded, F.col("high_price"))).alias("high_price"),
            F.min(F.when(traded, F.col("low_price"))).alias("low_price"),
            F.max_by("close_price", "base_date").alias("close_price"),
            *[F.sum(F.col(f"trading_{c}").cast("decimal(20,0)")).cast("decimal(38,0)").alias(f"total_{c}") for c in ("volume", "value")],
        )
    )
    previous = F.lag("close_price").over(Window.partitionBy("isin_code", "period").orderBy("period_start"))
    return bars.withColumn("_previous", previous).withColumn("change_rate", metrics.change_rate(F.col("_previous"), F.col("close_price"))).drop("_previous")


def _base_price() -> Column:
    """The previous close as the feed restates it; null without a stated change or when not above 0."""
    base = F.col("close_price") - F.col("price_change")
    return F.when(base > 0, base)


def adjusted_prices(stock_prices: DataFrame, columns: list[str] = []) -> DataFrame:
    """Prices on the scale of each instrument's last quote, across splits and rights issues.

    After such an event the feed restates the previous close. The restated over
    the stored close is the factor of the event, and ``adjustment`` multiplies
    the factors of all later quotes. Where the quote before is not of the
    market's previous date, a missing day's move would pass for an event, so the
    factor is 1. ``columns`` of the quote are carried along.
    """
    prices = ["open_price", "high_price", "low_price", "close_price"]
    quotes = current_snapshot(stock_prices, columns=list(dict.fromkeys([*prices, "price_change", *columns])))
    # One row per trading date.
    dates = stock_prices.select("base_date").distinct()
    calendar = dates.select("base_date", F.lag("base_date").over(Window.orderBy("base_date")).alias("_previous_date"))
    past = Window.partitionBy("isin_code").orderBy("base_date")
    close = F.lag("close_price").over(past)
    known = quotes.join(F.broadcast(calendar), "base_date").withColumns({"_close": close, "_date": F.lag("base_date").over(past)})
    usable = (F.col("_date") == F.col("_previous_date")) & (F.col("_close") > 0) & _base_price().isNotNull()
    factored = known.withColumn("_factor", F.when(usable, _base_price() / F.col("_close")).otherwise(1.0))
    later = F.product("_factor").over(past.rowsBetween(1, Window.unboundedFollowing))
    adjusted = factored.withColumn("adjustment", F.coalesce(later, F.lit(1.0)))
    scaled = [(F.col(c) * F.col("adjustment")).alias(f"adjusted_{c.removesuffix('_price')}") for c in prices]
    return adjusted.select("base_date", "isin_code", "adjustment", *scaled, *columns)


def price_indicators(stock_prices: DataFrame, quotes: int = 20, days: int = 364) -> DataFrame:
    """Trailing figures of every quote, from adjusted prices.

    Means of close and traded value and the sample deviation of daily returns
    cover the instrument's latest ``quotes`` quotes and are null before it has
    that many; the high and low cover ``days`` calendar days.
    """
    base = _base_price()
    rows = adjusted_prices(stock_prices, ["trading_value", "price_change", "close_price"]).withColumn("_return", F.col("price_change") / base)
    past = Window.partitionBy("isin_code").orderBy("base_date")
    latest = past.rowsBetween(1 - quotes, Window.currentRow)
    year = Window.partitionBy("isin_code").orderBy(F.unix_date("base_date")).rangeBetween(1 - days, Window.currentRow)
    full = F.count(F.lit(1)).over(latest) == quotes
    return rows.select(
        "base_date",
        "isin_code",
        "adjusted_close",
        F.when(full, F.avg("adjusted_close").over(latest)).alias(f"average_close_{quotes}"),
        F.when(full, F.avg("trading_value").over(latest)).alias(f"average_value_{quotes}"),
        F.when(full, F.stddev_samp("_return").over(latest)).alias(f"volatility_{quotes}"),
        F.max("adjusted_close").over(year).alias("high_52w"),
        F.min("adjusted_close").over(year).alias("low_52w"),
    )


def market_index(stock_prices: DataFrame) -> DataFrame:
    """A capitalisation-weighted price index per market, 100 on its first date.

    Each date moves the index by the value of its instruments over what they
    were worth at the previous close, as the feed states it. Instruments without
    such a close count for the market's value only, so listings and delistings
    do not move the index.
    """
    columns = ["market_category", "close_price", "price_change", "listed_share_count"]
    quotes = current_snapshot(stock_prices, columns=columns).where("close_price > 0 and listed_share_count > 0")
    exact = lambda price: price.cast("decimal(19,0)") * F.col("listed_share_count").cast("decimal(19,0)")
    value, before = exact(F.col("close_price")), exact(_base_price())
    days = (
        quotes.where(~is_blank(F.col("market_category")))
        .groupBy("base_date", _market().alias("market"))
        .agg(
            F.count(F.lit(1)).alias("instrument_count"),
            F.count(before).alias("linked_count"),
            F.sum(value).cast("double").alias("market_value"),
            (F.sum(F.when(before.isNotNull(), value)).cast("double") / F.sum(before).cast("double")).alias("_move"),
        )
    )
    past = Window.partitionBy("market").orderBy("base_date")
    move = F.when(F.row_number().over(past) == 1, 1.0).otherwise(F.coalesce("_move", F.lit(1.0)))
    chained = days.withColumn("_move", move).withColumn("index_value", F.lit(100.0) * F.product("_move").over(past))
    return chained.select("base_date", "market", "instrument_count", "linked_count", "market_value", "index_value")


def quote_versions(items: DataFrame) -> DataFrame:
    """Every version of a quote that collections reported, and when it held.

    ``items`` are the flagged items of all runs (``TransformStage.rows``). Faulty
    items and those of another date than requested are left out, as is a quote
    that one run reports with different values. Successive reports of equal
    values are one version, from its first report until the next version's.
    """
    values = [f for _, f in schemas.ITEM_FIELDS if f not in schemas.STAGING_KEY]
    times = items.groupBy(*schemas.RUN_KEY).agg(F.min("collected_at").alias("_time"))
    sound = items.where("item_pos is not null and base_date = requested_base_date and not (f_cast or f_required or f_range or f_code)")
    reports = sound.groupBy(*schemas.RUN_KEY, *schemas.STAGING_KEY).agg(
        F.min(F.struct(*values)).alias("_values"), F.max(F.struct(*values)).alias("_other")
    )
    dated = reports.where(F.col("_values").eqNullSafe(F.col("_other"))).join(times, schemas.RUN_KEY)
    order = Window.partitionBy(*schemas.STAGING_KEY).orderBy("_time", "run_id")
    changed = dated.withColumn("_starts", (~F.col("_values").eqNullSafe(F.lag("_values").over(order))).cast("int"))
    numbered = changed.withColumn("version", F.sum("_starts").over(order).cast("int"))
    versions = numbered.groupBy(*schemas.STAGING_KEY, "version").agg(
        F.min("_time").alias("valid_from"), F.count(F.lit(1)).alias("report_count"), F.min("_values").alias("_values")
    )
    until = F.lead("valid_from").over(Window.partitionBy(*schemas.STAGING_KEY).orderBy("version"))
    return versions.select(*schemas.STAGING_KEY, "version", "valid_from", until.alias("valid_to"), "report_count", "_values.*")


# DuckDB SQL stating the results, used as test oracles; those of the last three hold but for rounding. The white space is that of functions.text.
_SPACES_SQL = "chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||' '||chr(133)||chr(160)||chr(5760)||" + "||".join(
    f"chr({code})" for code in [*range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)

INSTRUMENT_HISTORY_SQL = (
    "WITH "
    + CURRENT_STAGING_SQL
    + f""",
q AS (SELECT isin_code, base_date, nullif(trim(short_code, {_SPACES_SQL}), '') AS s, nullif(trim(item_name, {_SPACES_SQL}), '') AS i,
             nullif(trim(translate(market_category, '{_LOWER}', '{_UPPER}'), {_SPACES_SQL}), '') AS m FROM current_staging),
k AS (SELECT isin_code, base_date, last_value(s IGNORE NULLS) OVER w AS s, last_value(i IGNORE NULLS) OVER w AS i,
             last_value(m IGNORE NULLS) OVER w AS m
      FROM q WINDOW w AS (PARTITION BY isin_code ORDER BY base_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
c AS (SELECT *, row_number() OVER w = 1 OR s IS DISTINCT FROM lag(s) OVER w OR i IS DISTINCT FROM lag(i) OVER w
             OR m IS DISTINCT FROM lag(m) OVER w AS starts
      FROM k WINDOW w AS (PARTITION BY isin_code ORDER BY base_date)),
p AS (SELECT *, sum(starts::INT) OVER (PARTITION BY isin_code ORDER BY base_date) AS n FROM c)
SELECT isin_code, min(base_date) AS valid_from, max(base_date) AS valid_to, count(*) AS quote_count, any_value(s) AS short_code,
       any_value(i) AS item_name, any_value(m) AS market_category,
       max(base_date) = (SELECT max(base_date) FROM stock_prices) AS is_listed
FROM p GROUP BY isin_code, n"""
)

PERIOD_BARS_SQL = (
    "WITH "
    + CURRENT_STAGING_SQL
    + """,
q AS (SELECT 'week' AS period, CAST(date_trunc('week', base_date) AS DATE) AS period_start, * FROM current_staging
      UNION ALL SELECT 'month', CAST(date_trunc('month', base_date) AS DATE), * FROM current_staging),
b AS (SELECT isin_code, period, period_start, count(*) AS quote_count,
             arg_min(open_price, base_date) FILTER (WHERE open_price <> 0) AS open_price,
             max(high_price) FILTER (WHERE open_price <> 0) AS high_price,
             min(low_price) FILTER (WHERE open_price <> 0) AS low_price,
             arg_max(close_price, base_date) AS close_price, sum(trading_volume::HUGEINT)::DECIMAL(38,0) AS total_volume,
             sum(trading_value::HUGEINT)::DECIMAL(38,0) AS total_value
      FROM q GROUP BY ALL),
l AS (SELECT *, lag(close_price) OVER (PARTITION BY isin_code, period ORDER BY period_start) AS p FROM b)
SELECT * EXCLUDE (p), CASE WHEN p <> 0 THEN
    CAST(CAST(sign(close_price - p) * sign(p) * ((abs(close_price - p)::HUGEINT * 200000000 + abs(p)) // (2 * abs(p)::HUGEINT))
         AS DECIMAL(31,0)) * 0.000001 AS DECIMAL(38,6)) END AS change_rate
FROM l"""
)

ADJUSTED_PRICES_SQL = (
    "WITH "
    + CURRENT_STAGING_SQL
    + """,
c AS (SELECT base_date, lag(base_date) OVER (ORDER BY base_date) AS before FROM (SELECT DISTINCT base_date FROM stock_prices)),
q AS (SELECT s.*, close_price - price_change AS base, lag(close_price) OVER w AS p, lag(s.base_date) OVER w = c.before AS next_day
      FROM current_staging s JOIN c USING (base_date) WINDOW w AS (PARTITION BY isin_code ORDER BY s.base_date)),
f AS (SELECT *, CASE WHEN next_day AND base > 0 AND p > 0 THEN base / p ELSE 1 END AS factor FROM q),
a AS (SELECT *, coalesce(product(factor) OVER (PARTITION BY isin_code ORDER BY base_date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1)
             AS adjustment FROM f)
SELECT base_date, isin_code, adjustment, open_price * adjustment AS adjusted_open, high_price * adjustment AS adjusted_high,
       low_price * adjustment AS adjusted_low, close_price * adjustment AS adjusted_close FROM a"""
)

PRICE_INDICATORS_SQL = (
    "WITH p AS ("
    + ADJUSTED_PRICES_SQL
    + "), "
    + CURRENT_STAGING_SQL
    + """,
r AS (SELECT p.*, s.trading_value, CASE WHEN close_price - price_change > 0 THEN price_change / (close_price - price_change) END AS ret
      FROM p JOIN current_staging s USING (base_date, isin_code))
SELECT base_date, isin_code, adjusted_close, CASE WHEN count(*) OVER w = 20 THEN avg(adjusted_close) OVER w END AS average_close_20,
       CASE WHEN count(*) OVER w = 20 THEN avg(trading_value) OVER w END AS average_value_20,
       CASE WHEN count(*) OVER w = 20 THEN stddev_samp(ret) OVER w END AS volatility_20,
       max(adjusted_close) OVER y AS high_52w, min(adjusted_close) OVER y AS low_52w
FROM r WINDOW w AS (PARTITION BY isin_code ORDER BY base_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
     y AS (PARTITION BY isin_code ORDER BY base_date RANGE BETWEEN INTERVAL 363 DAYS PRECEDING AND CURRENT ROW)"""
)

MARKET_INDEX_SQL = (
    "WITH "
    + CURRENT_STAGING_SQL
    + f""",
q AS (SELECT base_date, trim(translate(market_category, '{_LOWER}', '{_UPPER}'), {_SPACES_SQL}) AS market,
             close_price::HUGEINT * listed_share_count AS v,
             CASE WHEN close_price - price_change > 0 THEN (close_price - price_change)::HUGEINT * listed_share_count END AS b
      FROM current_staging WHERE close_price > 0 AND listed_share_count > 0),
d AS (SELECT base_date, market, count(*) AS instrument_count, count(b) AS linked_count, sum(v)::DOUBLE AS market_value,
             coalesce((sum(v) FILTER (WHERE b IS NOT NULL))::DOUBLE / sum(b)::DOUBLE, 1) AS move FROM q WHERE market <> '' GROUP BY ALL),
m AS (SELECT *, CASE WHEN row_number() OVER (PARTITION BY market ORDER BY base_date) = 1 THEN 1 ELSE move END AS own FROM d)
SELECT base_date, market, instrument_count, linked_count, market_value,
       100 * product(own) OVER (PARTITION BY market ORDER BY base_date) AS index_value FROM m"""
)
