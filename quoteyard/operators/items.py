"""Raw pages to typed Staging rows: flatten, type, and audit the casts.

Flattening is one projection plus ``posexplode`` per page, so the work is
spread by page and never gathers a run or a date into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteyard import schemas
from quoteyard.functions import json as pj
from quoteyard.functions.parse import parse_bigint, parse_date, parse_rate
from quoteyard.functions.text import is_blank
from quoteyard.operators.raw import success_pages
from quoteyard.session import job_timestamp

ITEM_FIELD_NAMES = [f for f, _ in schemas.ITEM_FIELDS]
PAGE_COLUMNS = ["source_response_id", "run_id", "requested_base_date", "page_no"]


def explode_items(quote_pages: DataFrame) -> DataFrame:
    """One row per item of every successful page, fields as sent (text).

    A list gives its elements in order, an object one item (position 0);
    absent, null, '', {} or [] give none, as does any other shape.
    """
    pages = success_pages(quote_pages).select(
        F.col("response_id").alias("source_response_id"), "run_id", "requested_base_date", "page_no", "payload"
    )
    parsed = pages.withColumn("_v", pj.variant(F.col("payload")))
    with_items = parsed.select(*PAGE_COLUMNS, pj.page_items(F.col("payload"), F.col("_v")).alias("items"))
    exploded = with_items.select(*PAGE_COLUMNS, F.posexplode("items").alias("item_pos", "item"))
    return exploded.select(*PAGE_COLUMNS, "item_pos", *[F.col(f"item.{f}").alias(f) for f in ITEM_FIELD_NAMES])


def typed_columns() -> list:
    """The 15 Staging columns parsed from the flattened item fields."""
    cols = []
    for field, column in schemas.ITEM_FIELDS:
        raw = F.col(field)
        if column == "base_date":
            cols.append(parse_date(raw).alias(column))
        elif column == "change_rate":
            cols.append(parse_rate(raw).alias(column))
        elif column in schemas.TEXT_COLUMNS:
            cols.append(raw.alias(column))
        else:
            cols.append(parse_bigint(raw).alias(column))
    return cols


def cast_checks():
    """Per item, an array of (column, value, bad) for the 11 typed columns;
    ``bad`` marks a non-blank value that does not parse."""
    checks = []
    for field, column in schemas.ITEM_FIELDS:
        if column in schemas.TEXT_COLUMNS:
            continue
        raw = F.col(field)
        if column == "base_date":
            parsed = parse_date(raw)
        elif column == "change_rate":
            parsed = parse_rate(raw)
        else:
            parsed = parse_bigint(raw)
        checks.append(
            F.struct(F.lit(column).alias("column"), raw.alias("value"), (~is_blank(raw) & parsed.isNull()).alias("bad"))
        )
    return F.array(*checks)


def typed_prices(items: DataFrame, processed_at: dt.datetime | None = None) -> DataFrame:
    """Rename and type flattened items into Staging columns.

    Text columns are copied unchanged; typed columns are trimmed and parsed
    strictly, blank or malformed giving null. Page columns (run_id,
    requested_base_date, page_no) are carried along for the gates.
    """
    ts = processed_at or job_timestamp()
    return items.select(
        "source_response_id",
        "item_pos",
        *typed_columns(),
        F.lit(ts).cast("timestamp").alias("processed_at"),
        "run_id",
        "requested_base_date",
        "page_no",
    )


TYPED_PRICES_COLUMNS = ["source_response_id", "item_pos", "base_date", "short_code", "isin_code", "item_name",
                        "market_category", "close_price", "price_change", "change_rate", "open_price", "high_price",
                        "low_price", "trading_volume", "trading_value", "listed_share_count", "market_cap",
                        "processed_at"]


def cast_failures(items: DataFrame) -> DataFrame:
    """Non-blank raw values of typed columns that do not parse."""
    failing = F.filter(cast_checks(), lambda x: x["bad"])
    return items.select(
        "source_response_id", "item_pos", "run_id", "requested_base_date", F.inline(failing)
    ).select(
        "source_response_id",
        "item_pos",
        "run_id",
        F.col("requested_base_date").alias("base_date"),
        "column",
        "value",
        F.lit("DQ").alias("error_class"),
    )
