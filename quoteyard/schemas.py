"""Explicit schemas of every table the engine reads or writes.

Nothing is inferred: each reader applies one of these StructTypes, so a
missing or renamed column fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw layer: one row per stored API page (append-only log).
RAW = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("requested_base_date", T.DateType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("requested_num_of_rows", T.IntegerType()),
        T.StructField("response_total_count", T.IntegerType()),
        T.StructField("returned_item_count", T.IntegerType()),
        T.StructField("http_status", T.ShortType()),
        T.StructField("result_code", T.StringType()),
        T.StructField("result_message", T.StringType()),
        T.StructField("collected_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

# HTTP transport log: one row per request of a collection run.
FETCH_LOG = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("base_date", T.DateType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("num_of_rows", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("elapsed_ms", T.IntegerType()),
        T.StructField("timed_out", T.BooleanType()),
        T.StructField("http_status", T.ShortType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

RATE = T.DecimalType(18, 6)

# Staging layer: typed daily quotes, one row per (base_date, isin_code) by intent.
STAGING = T.StructType(
    [
        T.StructField("source_response_id", T.LongType()),
        T.StructField("base_date", T.DateType()),
        T.StructField("short_code", T.StringType()),
        T.StructField("isin_code", T.StringType()),
        T.StructField("item_name", T.StringType()),
        T.StructField("market_category", T.StringType()),
        T.StructField("close_price", T.LongType()),
        T.StructField("price_change", T.LongType()),
        T.StructField("change_rate", RATE),
        T.StructField("open_price", T.LongType()),
        T.StructField("high_price", T.LongType()),
        T.StructField("low_price", T.LongType()),
        T.StructField("trading_volume", T.LongType()),
        T.StructField("trading_value", T.LongType()),
        T.StructField("listed_share_count", T.LongType()),
        T.StructField("market_cap", T.LongType()),
        T.StructField("processed_at", T.TimestampType()),
    ]
)

# Mart layer: daily metrics and dense rankings.
MART = T.StructType(
    [
        T.StructField("base_date", T.DateType()),
        T.StructField("isin_code", T.StringType()),
        T.StructField("short_code", T.StringType()),
        T.StructField("item_name", T.StringType()),
        T.StructField("market_category", T.StringType()),
        T.StructField("open_price", T.LongType()),
        T.StructField("close_price", T.LongType()),
        T.StructField("intraday_price_change", T.LongType()),
        T.StructField("intraday_change_rate", RATE),
        T.StructField("movement_direction", T.StringType()),
        T.StructField("movement_rank", T.LongType()),
        T.StructField("trading_volume", T.LongType()),
        T.StructField("trading_value", T.LongType()),
        T.StructField("trading_volume_rank", T.LongType()),
        T.StructField("trading_value_rank", T.LongType()),
        T.StructField("calculated_at", T.TimestampType()),
    ]
)

# Requests to collect and publish dates.
RUN_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("logical_ts", T.TimestampType()),
        T.StructField("base_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("num_of_rows", T.IntegerType()),
        T.StructField("lookback_days", T.IntegerType()),
    ]
)

# Item fields of the quote API, in feed order, with the Staging column each fills.
ITEM_FIELDS = [
    ("basDt", "base_date"),
    ("srtnCd", "short_code"),
    ("isinCd", "isin_code"),
    ("itmsNm", "item_name"),
    ("mrktCtg", "market_category"),
    ("clpr", "close_price"),
    ("vs", "price_change"),
    ("fltRt", "change_rate"),
    ("mkp", "open_price"),
    ("hipr", "high_price"),
    ("lopr", "low_price"),
    ("trqu", "trading_volume"),
    ("trPrc", "trading_value"),
    ("lstgStCnt", "listed_share_count"),
    ("mrktTotAmt", "market_cap"),
]

RECORDED_ANSWERS = T.StructType(
    [
        T.StructField("recording_id", T.LongType()),
        T.StructField("base_date", T.DateType()),
        T.StructField("num_of_rows", T.IntegerType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("timed_out", T.BooleanType()),
        T.StructField("http_status", T.ShortType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

ITEM_STRUCT = T.StructType([T.StructField(f, T.StringType()) for f, _ in ITEM_FIELDS])

TEXT_COLUMNS = ["short_code", "isin_code", "item_name", "market_category"]
BIGINT_COLUMNS = [
    "close_price",
    "price_change",
    "open_price",
    "high_price",
    "low_price",
    "trading_volume",
    "trading_value",
    "listed_share_count",
    "market_cap",
]

# Staging columns that must be present (everything but the two feed-derived changes).
REQUIRED_COLUMNS = [
    "source_response_id",
    "base_date",
    "short_code",
    "isin_code",
    "item_name",
    "market_category",
    "close_price",
    "open_price",
    "high_price",
    "low_price",
    "trading_volume",
    "trading_value",
    "listed_share_count",
    "market_cap",
]

# Measures that may never be negative.
MEASURE_COLUMNS = [
    "close_price",
    "open_price",
    "high_price",
    "low_price",
    "trading_volume",
    "trading_value",
    "listed_share_count",
    "market_cap",
]

STAGING_KEY = ["base_date", "isin_code"]
RAW_KEY = ["run_id", "requested_base_date", "page_no"]
RUN_KEY = ["run_id", "requested_base_date"]

TABLE_SCHEMAS = {
    "quote_pages": RAW,
    "fetch_log": FETCH_LOG,
    "stock_prices": STAGING,
    "published_rankings": MART,
    "run_requests": RUN_REQUESTS,
    "recorded_answers": RECORDED_ANSWERS,
}
