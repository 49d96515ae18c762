"""Quality gates on typed items, and the transform-stage verdict per run.

All gates take ``typed_prices`` rows carrying their page's run_id and
requested_base_date, and report one row per violation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteyard import schemas
from quoteyard.functions.rows import expand
from quoteyard.functions.text import ISIN_PATTERN, SHORT_CODE_PATTERN, is_blank
from quoteyard.operators.items import cast_checks, typed_columns
from quoteyard.operators.raw import RUN, distinct_pages, run_first_pages, success_pages
from quoteyard.operators.raw_checks import with_page_rules
from quoteyard.session import job_timestamp

ITEM_ID = ["source_response_id", "item_pos"]

def required_fields(typed: DataFrame) -> DataFrame:
    """Required Staging columns that are null, or blank text."""
    checks = []
    for column in schemas.REQUIRED_COLUMNS:
        c = F.col(column)
        missing = is_blank(c) if column in schemas.TEXT_COLUMNS else c.isNull()
        checks.append(F.when(missing, F.lit(column)))
    missing_cols = F.array_compact(F.array(*checks))
    return typed.select(
        "run_id",
        F.col("requested_base_date").alias("base_date"),
        *ITEM_ID,
        expand(missing_cols, "column"),
    ).withColumn("error_class", F.lit("DQ"))


def duplicate_keys(typed: DataFrame) -> DataFrame:
    """(base_date, isin_code) held by two or more items of one run."""
    keyed = typed.where(F.col("base_date").isNotNull() & ~is_blank(F.col("isin_code")))
    return (
        keyed.groupBy("run_id", "requested_base_date", "base_date", "isin_code")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .withColumn("error_class", F.lit("PG"))
    )


def value_ranges(typed: DataFrame) -> DataFrame:
    """Negative measures and a high price below the low price."""
    checks = [F.when(F.col(c) < 0, F.lit(f"negative_{c}")) for c in schemas.MEASURE_COLUMNS]
    checks.append(F.when(F.col("high_price") < F.col("low_price"), F.lit("high_below_low")))
    return typed.select(
        "run_id",
        F.col("requested_base_date").alias("base_date"),
        *ITEM_ID,
        expand(F.array_compact(F.array(*checks)), "rule"),
    ).withColumn("error_class", F.lit("DQ"))


def code_formats(typed: DataFrame) -> DataFrame:
    """Short codes and ISINs that do not fully match their formats."""
    checks = F.array(
        F.struct(
            F.lit("short_code_format").alias("rule"),
            F.col("short_code").alias("value"),
            (~is_blank(F.col("short_code")) & ~F.col("short_code").rlike(SHORT_CODE_PATTERN)).alias("bad"),
        ),
        F.struct(
            F.lit("isin_format").alias("rule"),
            F.col("isin_code").alias("value"),
            (~is_blank(F.col("isin_code")) & ~F.col("isin_code").rlike(ISIN_PATTERN)).alias("bad"),
        ),
    )
    return typed.select(
        "run_id",
        F.col("requested_base_date").alias("base_date"),
        *ITEM_ID,
        F.inline(F.filter(checks, lambda x: x["bad"])),
    ).select("run_id", "base_date", *ITEM_ID, "rule", "value", F.lit("DQ").alias("error_class"))


def batch_date_check(quote_pages: DataFrame, typed: DataFrame) -> DataFrame:
    """Runs declaring items whose typed batch is empty, mixes dates, or holds
    another date than the requested one."""
    declared = run_first_pages(success_pages(quote_pages)).where(F.col("declared_total") > 0).select(*RUN)
    per_date = typed.groupBy(*RUN, "base_date").agg(F.count(F.lit(1)).alias("n"))
    per_run = per_date.groupBy(*RUN).agg(
        F.sum("n").alias("n"),
        F.array_sort(F.collect_list("base_date")).alias("dates"),
    )
    j = declared.join(per_run, RUN, "left")
    dates = F.coalesce(F.col("dates"), F.array().cast("array<date>"))
    n = F.coalesce(F.col("n"), F.lit(0))
    rule = (
        F.when(n == 0, F.lit("empty_batch"))
        .when(F.size(dates) > 1, F.lit("mixed_dates"))
        .when((F.size(dates) == 1) & (dates[0] != F.col("requested_base_date")), F.lit("wrong_date"))
    )
    return j.select(
        "run_id",
        F.col("requested_base_date").alias("base_date"),
        rule.alias("rule"),
        F.lit("DQ").alias("error_class"),
        F.when(n == 0, F.array().cast("array<date>")).otherwise(dates).alias("dates"),
    ).where(F.col("rule").isNotNull())


ROW_FLAGS = ["f_cast", "f_required", "f_range", "f_code"]
PAGE_FACTS = ["page_no", "result_code", "response_total_count", "returned_item_count", "collected_at", "broken_rules"]


def flagged_items(pages: DataFrame) -> DataFrame:
    """Typed items of the given pages with one flag per row-level gate, next to
    the facts of their page; a page without items keeps one row without them.

    ``pages`` have their ``items`` parsed. One projection; nothing is shuffled.
    """
    listed = F.when(F.col("result_code") == "00", F.col("items"))
    own = ["source_response_id", *RUN, *PAGE_FACTS]
    spread = pages.withColumnRenamed("response_id", "source_response_id").select(*own, F.posexplode_outer(listed).alias("item_pos", "item"))
    fields = spread.select(*own, "item_pos", *[F.col(f"item.{field}").alias(field) for field, _ in schemas.ITEM_FIELDS])
    typed = fields.select(*own, "item_pos", *typed_columns(), cast_checks().alias("_casts"))
    missing = F.lit(False)
    for column in schemas.REQUIRED_COLUMNS:
        c = F.col(column)
        missing = missing | (is_blank(c) if column in schemas.TEXT_COLUMNS else c.isNull())
    ranges = F.coalesce(F.col("high_price") < F.col("low_price"), F.lit(False))
    for c in schemas.MEASURE_COLUMNS:
        ranges = ranges | F.coalesce(F.col(c) < 0, F.lit(False))
    codes = F.lit(False)
    for column, pattern in (("short_code", SHORT_CODE_PATTERN), ("isin_code", ISIN_PATTERN)):
        codes = codes | (~is_blank(F.col(column)) & ~F.col(column).rlike(pattern))
    flags = {
        "f_cast": F.exists("_casts", lambda x: x["bad"]),
        "f_required": F.col("item_pos").isNotNull() & missing,
        "f_range": ranges,
        "f_code": codes,
    }
    return typed.withColumns(flags).drop("_casts")


class TransformStage:
    """Flatten, type and gate every run of Raw, reading and parsing Raw once.

    ``rows`` are the flagged items of all pages. With ``keep`` they are stored
    on the executors, so that the gates, the runs' verdicts and the publish of
    valid runs all use the same typed rows; ``release`` frees them.
    """

    def __init__(self, quote_pages: DataFrame, processed_at=None, keep: bool = True):
        rows = flagged_items(with_page_rules(distinct_pages(quote_pages), "broken_rules", items=True))
        self.rows = rows.persist(StorageLevel.MEMORY_AND_DISK) if keep else rows
        self.processed_at = processed_at or job_timestamp()

    @property
    def pages(self) -> DataFrame:
        """Every distinct page with the Raw rules that it breaks, without its items."""
        first = self.rows.where(F.coalesce(F.col("item_pos"), F.lit(0)) == 0)
        return first.select(F.col("source_response_id").alias("response_id"), *RUN, *PAGE_FACTS)

    @property
    def typed(self) -> DataFrame:
        """The typed items as Staging rows, with their run."""
        items = self.rows.where(F.col("item_pos").isNotNull())
        loaded = items.withColumn("processed_at", F.lit(self.processed_at).cast("timestamp"))
        return loaded.select(*[f.name for f in schemas.STAGING.fields], *RUN)

    def runs(self) -> DataFrame:
        """Per run: status ('invalid', 'empty', 'valid'), first failing check,
        its class, the declared total and the number of items.

        Items are grouped per (run, date, ISIN) and then per run, so duplicate
        keys, date mixes, counts and all row gates come out of two hash
        aggregations. The page that declares the total is the one of lowest
        number, then id, both packed into one number.
        """
        place = F.col("page_no").cast("decimal(10,0)") * F.lit(Decimal(10**20)) + F.col("source_response_id").cast("decimal(19,0)")
        rows = self.rows.withColumn("_place", F.when(F.col("result_code") == "00", place))
        per_key = rows.groupBy(*RUN, "base_date", "isin_code").agg(
            F.count("item_pos").alias("n"),
            F.min_by("response_total_count", "_place").alias("declared_total"),
            F.min("_place").alias("_place"),
            *[F.max(c).alias(c) for c in ROW_FLAGS],
        )
        keyed = F.col("base_date").isNotNull() & ~is_blank(F.col("isin_code"))
        per_run = per_key.groupBy(*RUN).agg(
            F.sum("n").alias("item_count"),
            F.min_by("declared_total", "_place").alias("declared_total"),
            F.min("_place").alias("_place"),
            F.max(keyed & (F.col("n") > 1)).alias("f_duplicate"),
            F.min("base_date").alias("d_min"),
            F.max("base_date").alias("d_max"),
            *[F.max(c).alias(c) for c in ROW_FLAGS],
        )
        n = F.col("item_count")
        raw_items = F.coalesce(F.col("declared_total"), F.lit(0)).cast("bigint")
        no_pages = F.col("_place").isNull()
        count_bad = ~no_pages & F.coalesce(F.col("declared_total").cast("bigint") != n, F.lit(True))
        date_bad = (raw_items > 0) & (
            (n == 0) | (F.col("d_min") != F.col("d_max")) | (F.col("d_min") != F.col("requested_base_date"))
        )
        checks = [
            ("cast_failures", F.col("f_cast"), F.lit("DQ")),
            ("item_count_check", no_pages | count_bad, F.when(no_pages, F.lit("DQ")).otherwise(F.lit("PG"))),
            ("required_fields", F.col("f_required"), F.lit("DQ")),
            ("duplicate_keys", F.col("f_duplicate"), F.lit("PG")),
            ("value_ranges", F.col("f_range"), F.lit("DQ")),
            ("batch_date_check", date_bad, F.lit("DQ")),
            ("code_formats", F.col("f_code"), F.lit("DQ")),
        ]
        first_check = F.coalesce(*[F.when(hit, F.lit(name)) for name, hit, _ in checks])
        first_class = F.coalesce(*[F.when(hit, cls) for _, hit, cls in checks])
        status = (
            F.when(first_check.isNotNull(), F.lit("invalid"))
            .when(raw_items == 0, F.lit("empty"))
            .otherwise(F.lit("valid"))
        )
        return per_run.select(
            "run_id",
            F.col("requested_base_date").alias("base_date"),
            status.alias("status"),
            first_check.alias("first_check"),
            first_class.alias("error_class"),
            raw_items.alias("raw_item_count"),
            n.alias("item_count"),
        )

    def release(self) -> None:
        if self.rows.is_cached:
            self.rows.unpersist()


def transform_runs(quote_pages: DataFrame) -> DataFrame:
    """The transform stage's verdict for every run of Raw."""
    return TransformStage(quote_pages, keep=False).runs()
