"""Raw layer: stored API pages, one row per page of a collection run.

A run is a (run_id, requested_base_date) pair. Exact repeats of a stored
page are removed with a hash aggregate over the whole row (rows with equal
response_id are copies, as the table guarantees).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteyard import schemas
from quoteyard.functions.rows import expand_range

RUN = schemas.RUN_KEY
RAW_COLUMNS = [f.name for f in schemas.RAW.fields]


def distinct_pages(quote_pages: DataFrame) -> DataFrame:
    """Distinct stored pages (exact repeats once).

    Copies share their response_id. Only the columns that a query uses are
    read and shuffled, so counting pages leaves their payloads alone.
    """
    return quote_pages.dropDuplicates(["response_id"])


def success_pages(quote_pages: DataFrame) -> DataFrame:
    """Distinct pages whose result code is exactly '00'."""
    return distinct_pages(quote_pages.where(F.col("result_code") == "00"))


def raw_scan(
    quote_pages: DataFrame,
    dates: list | None = None,
    run_ids: list[str] | None = None,
) -> DataFrame:
    """Successful pages with counts and payload, in page order within each run.

    Optional ``dates`` / ``run_ids`` filters are applied before anything else,
    so they reach the Parquet scan as pushed filters. Each run lies in one
    partition and is sorted there; one shuffle serves both the order and the
    removal of repeated pages.
    """
    pages = quote_pages
    if dates is not None:
        pages = pages.where(F.col("requested_base_date").isin(list(dates)))
    if run_ids is not None:
        pages = pages.where(F.col("run_id").isin(list(run_ids)))
    cols = [
        "response_id",
        "run_id",
        "requested_base_date",
        "page_no",
        "response_total_count",
        "returned_item_count",
        "payload",
    ]
    own = pages.where(F.col("result_code") == "00").select(*cols).repartition(*RUN)
    order = [*RUN, "page_no", "response_id"]
    return own.dropDuplicates(order).select(*cols).sortWithinPartitions(*order)


def run_first_pages(pages: DataFrame) -> DataFrame:
    """Per run, its lowest page_no page (ties: smallest response_id) among
    the given pages: columns run_id, requested_base_date, first_page_no,
    declared_total, first_page_size."""
    order = F.struct("page_no", "response_id")
    return pages.groupBy(*RUN).agg(
        F.min_by(F.struct("page_no", "response_total_count", "requested_num_of_rows"), order).alias("f")
    ).select(
        *RUN,
        F.col("f.page_no").alias("first_page_no"),
        F.col("f.response_total_count").alias("declared_total"),
        F.col("f.requested_num_of_rows").alias("first_page_size"),
    )


def run_summary(quote_pages: DataFrame) -> DataFrame:
    """Per run with successful pages: page count and the declared item total."""
    order = F.struct("page_no", "response_id")
    return (
        success_pages(quote_pages)
        .groupBy(*RUN)
        .agg(
            F.count(F.lit(1)).alias("raw_page_count"),
            F.min_by("response_total_count", order).cast("bigint").alias("raw_item_count"),
        )
        .select("run_id", F.col("requested_base_date").alias("base_date"), "raw_page_count", "raw_item_count")
    )


def page_plan(quote_pages: DataFrame) -> DataFrame:
    """Pages 1..max(1, ceil(total / size)) of each run, sized from its page 1."""
    sizing = (
        success_pages(quote_pages.where(F.col("page_no") == 1))
        .groupBy(*RUN)
        .agg(F.min_by(F.struct("response_total_count", "requested_num_of_rows"), F.col("response_id")).alias("s"))
        .select(*RUN, F.col("s.response_total_count").alias("total"), F.col("s.requested_num_of_rows").alias("size"))
        .where((F.col("size") > 0) & (F.col("total") >= 0))
    )
    n = F.greatest(F.lit(1), F.ceil(F.col("total") / F.col("size")).cast("int"))
    plans = sizing.select("run_id", F.col("requested_base_date").alias("base_date"), n.cast("bigint").alias("planned_pages"))
    planned = expand_range(plans, F.lit(1), F.col("planned_pages"), "page_no")
    return planned.select("run_id", "base_date", "page_no", "planned_pages")


def page_gaps(quote_pages: DataFrame) -> DataFrame:
    """Missing (count 0) and repeated (count >= 2) page numbers of each run,
    plus any page number of 0 or less that occurs.

    Missing numbers lie between neighbouring numbers of the run, so only the
    gaps are expanded, not the whole run."""
    counts = success_pages(quote_pages).groupBy(*RUN, "page_no").agg(F.count(F.lit(1)).alias("page_count"))
    before = F.lag("page_no").over(Window.partitionBy(*RUN).orderBy("page_no"))
    spaced = counts.withColumn("_before", F.greatest(F.coalesce(before, F.lit(0)), F.lit(0)))
    own = ["run_id", F.col("requested_base_date").alias("base_date"), "page_no"]
    present = spaced.where((F.col("page_count") != 1) | (F.col("page_no") <= 0)).select(*own, "page_count")
    holes = spaced.where(F.col("page_no") > F.col("_before") + 1).select(*RUN, "_before", F.col("page_no").alias("_next"))
    missing = expand_range(holes, F.col("_before") + 1, F.col("_next") - 1, "page_no")
    return present.unionByName(missing.select(*own, F.lit(0).cast("bigint").alias("page_count")))


def first_arrivals(pages: DataFrame) -> DataFrame:
    """One row per page key (run_id, requested_base_date, page_no): the first
    to arrive by (collected_at, response_id), all columns unchanged.

    ``min_by`` over a struct aggregates map-side, so a key repeated many
    times is collapsed before the shuffle.
    """
    cols = [c for c in pages.columns]
    order = F.struct("collected_at", "response_id")
    return (
        pages.groupBy(*schemas.RAW_KEY)
        .agg(F.min_by(F.struct(*cols), order).alias("r"))
        .select(*[F.col(f"r.{c}").alias(c) for c in cols])
    )


def of_same_dates(stored: DataFrame, arriving: DataFrame) -> DataFrame:
    """Stored pages of the dates that the arriving pages have.

    The dates, as many as the calendar has at most, become a plain filter, so
    other partitions of the stored table are not read.
    """
    dates = [row[0] for row in arriving.select("requested_base_date").distinct().collect()]
    return stored.where(F.col("requested_base_date").isin(dates))


def new_pages(arriving: DataFrame, stored: DataFrame) -> DataFrame:
    """First arrivals whose page key is not stored yet (the stored copy wins)."""
    return first_arrivals(arriving).join(stored.select(*schemas.RAW_KEY), schemas.RAW_KEY, "left_anti")


RUN_SUMMARY_SQL = """SELECT run_id, requested_base_date AS base_date, count(*) AS raw_page_count,
       CAST(arg_min(response_total_count, (page_no, response_id)) AS BIGINT) AS raw_item_count
FROM (SELECT DISTINCT * FROM quote_pages WHERE result_code = '00') GROUP BY run_id, requested_base_date"""

RAW_SCAN_SQL = """SELECT DISTINCT response_id, run_id, requested_base_date, page_no, response_total_count,
       returned_item_count, payload FROM quote_pages WHERE result_code = '00'"""

PAGE_PLAN_SQL = """
WITH s AS (
  SELECT run_id, requested_base_date, arg_min(response_total_count, response_id) AS total,
         arg_min(requested_num_of_rows, response_id) AS size
  FROM (SELECT DISTINCT * FROM quote_pages WHERE result_code = '00' AND page_no = 1)
  GROUP BY run_id, requested_base_date),
n AS (SELECT run_id, requested_base_date, greatest(1, CAST(ceil(total / size) AS INTEGER)) AS n
      FROM s WHERE size > 0 AND total >= 0)
SELECT run_id, requested_base_date AS base_date, CAST(g.generate_series AS INTEGER) AS page_no,
       CAST(n AS BIGINT) AS planned_pages
FROM n, generate_series(1, n) g"""

PAGE_GAPS_SQL = """
WITH p AS (SELECT DISTINCT * FROM quote_pages WHERE result_code = '00'),
c AS (SELECT run_id, requested_base_date, page_no, count(*) AS cnt FROM p GROUP BY ALL),
m AS (SELECT run_id, requested_base_date, max(page_no) AS mx FROM c GROUP BY ALL),
e AS (SELECT run_id, requested_base_date, CAST(g.generate_series AS INTEGER) AS page_no
      FROM m, generate_series(1, m.mx) g WHERE m.mx >= 1)
SELECT coalesce(e.run_id, c.run_id) AS run_id, coalesce(e.requested_base_date, c.requested_base_date) AS base_date,
       coalesce(e.page_no, c.page_no) AS page_no, CAST(coalesce(c.cnt, 0) AS BIGINT) AS page_count
FROM e FULL OUTER JOIN c ON e.run_id = c.run_id AND e.requested_base_date = c.requested_base_date
  AND e.page_no = c.page_no
WHERE coalesce(c.cnt, 0) <> 1 OR c.page_no <= 0"""

RAW_APPEND_SQL = """SELECT response_id, run_id, requested_base_date, page_no, requested_num_of_rows,
       response_total_count, returned_item_count, http_status, result_code, result_message, collected_at, payload
FROM (SELECT *, row_number() OVER (PARTITION BY run_id, requested_base_date, page_no
                                   ORDER BY collected_at, response_id) AS rn FROM quote_pages) WHERE rn = 1"""
