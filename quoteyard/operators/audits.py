"""Audits of the stored tables against their declared constraints, and the
cross-table gates between Staging and the Mart.

Each audit returns a violations DataFrame. A rule follows SQL CHECK
semantics where stated: it is violated only when its condition is false, so
a condition on a null value passes (``~coalesce(cond, true)``).

Row rules are evaluated in one projection: each row yields the array of the
rules it breaks, which is exploded, so the table is scanned once per audit.
Duplicate-key rules aggregate per key (partial aggregation map-side) and
collect only the distinct load times of a repeated key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteyard import schemas
from quoteyard.functions.rows import expand
from quoteyard.functions.text import ISIN_PATTERN, SHORT_CODE_PATTERN
from quoteyard.operators.raw import RUN, run_first_pages, success_pages
from quoteyard.operators.ranking import DEFAULT_MAX_WINDOW_ROWS, largest_group_rows
from quoteyard.functions import metrics

KEY = schemas.STAGING_KEY

RAW_RULES = [
    "not_null",
    "duplicate_response_id",
    "duplicate_key",
    "page_no_positive",
    "page_size_positive",
    "total_non_negative",
    "returned_non_negative",
    "http_status_range",
]
STAGING_RULES = [
    "not_null",
    "negative_measure",
    "short_code_format",
    "isin_format",
    "high_below_low",
    "duplicate_key",
    "orphan_page",
]
MART_RULES = [
    "not_null",
    "negative_measure",
    "rank_positive",
    "short_code_format",
    "isin_format",
    "change",
    "direction",
    "change_rate",
    "movement_rank",
    "duplicate_key",
    "no_staging_row",
]


def violated(cond: Column) -> Column:
    """SQL CHECK semantics: only a false condition is a violation."""
    return ~F.coalesce(cond, F.lit(True))


def _rule_array(rules: list[tuple[str, Column]]) -> Column:
    return F.array_compact(F.array(*[F.when(bad, F.lit(name)) for name, bad in rules]))


def _any_null(cols: list[str]) -> Column:
    out = F.lit(False)
    for c in cols:
        out = out | F.col(c).isNull()
    return out


def _any_negative(cols: list[str]) -> Column:
    return F.coalesce(F.greatest(*[F.col(c) < 0 for c in cols]), F.lit(False))


def key_reconciliation(staging: DataFrame, mart: DataFrame) -> DataFrame:
    """Per date: Staging rows, Mart rows, and rows whose key is on one side only."""
    s = staging.groupBy(*KEY).agg(F.count(F.lit(1)).alias("s_rows"))
    m = mart.groupBy(*KEY).agg(F.count(F.lit(1)).alias("m_rows"))
    j = s.join(m, KEY, "full_outer")
    one_side = F.when(F.col("m_rows").isNull(), F.col("s_rows")).when(F.col("s_rows").isNull(), F.col("m_rows"))
    return j.groupBy("base_date").agg(
        F.coalesce(F.sum("s_rows"), F.lit(0)).cast("bigint").alias("staging_count"),
        F.coalesce(F.sum("m_rows"), F.lit(0)).cast("bigint").alias("mart_count"),
        F.coalesce(F.sum(one_side), F.lit(0)).cast("bigint").alias("key_mismatch_count"),
    )


def key_set_diff(staging: DataFrame, mart: DataFrame) -> DataFrame:
    """Distinct (date, ISIN) keys found in only one of Staging and Mart."""
    s = staging.select(*KEY).distinct().withColumn("in_s", F.lit(True))
    m = mart.select(*KEY).distinct().withColumn("in_m", F.lit(True))
    j = s.join(m, KEY, "full_outer")
    return j.where(F.col("in_s").isNull() | F.col("in_m").isNull()).select(
        *KEY, F.when(F.col("in_m").isNull(), F.lit("staging_only")).otherwise(F.lit("mart_only")).alias("side")
    )


def orphan_staging(staging: DataFrame, quote_pages: DataFrame) -> DataFrame:
    """Distinct Staging rows whose source page is not in Raw."""
    ids = quote_pages.select(F.col("response_id").alias("source_response_id"))
    rows = staging.select("base_date", "isin_code", "processed_at", "source_response_id").distinct()
    return rows.join(ids, "source_response_id", "left_anti").select(
        "base_date", "isin_code", "processed_at", "source_response_id"
    )


def orphan_mart(mart: DataFrame, staging: DataFrame) -> DataFrame:
    """Mart rows with no Staging row of the same date and instrument."""
    return mart.join(staging.select(*KEY), KEY, "left_anti").select(
        "base_date", "isin_code", "short_code", "calculated_at"
    )


def _duplicate_rows(df: DataFrame, key: list[str], ident: list[str]) -> DataFrame:
    """Distinct ``ident`` tuples of rows whose ``key`` occurs on several rows."""
    extra = [c for c in ident if c not in key]
    agg = df.groupBy(*key).agg(
        F.count(F.lit(1)).alias("__n"), F.collect_set(F.struct(*extra)).alias("__ids")
    )
    return agg.where(F.col("__n") > 1).select(*key, F.explode("__ids").alias("__i")).select(
        *key, *[F.col(f"__i.{c}").alias(c) for c in extra]
    )


def raw_constraints(quote_pages: DataFrame) -> DataFrame:
    """Raw table constraints, one row per distinct violating page and rule."""
    ident = ["response_id", "run_id", "requested_base_date", "page_no"]
    cols = [f.name for f in schemas.RAW.fields]
    row_rules = _rule_array(
        [
            ("not_null", _any_null(cols)),
            ("page_no_positive", violated(F.col("page_no") > 0)),
            ("page_size_positive", violated(F.col("requested_num_of_rows") > 0)),
            ("total_non_negative", violated(F.col("response_total_count") >= 0)),
            ("returned_non_negative", violated(F.col("returned_item_count") >= 0)),
            ("http_status_range", violated(F.col("http_status").between(100, 599))),
        ]
    )
    rows = quote_pages.select(*ident, expand(row_rules, "rule"))
    dup_id = _duplicate_rows(quote_pages, ["response_id"], ident).withColumn("rule", F.lit("duplicate_response_id"))
    dup_key = _duplicate_rows(quote_pages, schemas.RAW_KEY, ident).withColumn("rule", F.lit("duplicate_key"))
    return (
        rows.unionByName(dup_id.select(*ident, "rule"))
        .unionByName(dup_key.select(*ident, "rule"))
        .dropDuplicates(["response_id", "rule"])
    )


def staging_constraints(staging: DataFrame, quote_pages: DataFrame) -> DataFrame:
    """Staging constraints, one row per distinct violating row and rule."""
    ident = ["base_date", "isin_code", "processed_at"]
    not_null_cols = [c for c in (f.name for f in schemas.STAGING.fields) if c not in ("price_change", "change_rate")]
    row_rules = _rule_array(
        [
            ("not_null", _any_null(not_null_cols)),
            ("negative_measure", _any_negative(schemas.MEASURE_COLUMNS)),
            ("short_code_format", violated(F.col("short_code").rlike(SHORT_CODE_PATTERN))),
            ("isin_format", violated(F.col("isin_code").rlike(ISIN_PATTERN))),
            ("high_below_low", violated(F.col("high_price") >= F.col("low_price"))),
        ]
    )
    rows = staging.select(*ident, expand(row_rules, "rule"))
    dup = _duplicate_rows(staging, KEY, ident).withColumn("rule", F.lit("duplicate_key"))
    ids = quote_pages.select(F.col("response_id").alias("source_response_id"))
    orphan = (
        staging.select(*ident, "source_response_id")
        .join(ids, "source_response_id", "left_anti")
        .select(*ident, F.lit("orphan_page").alias("rule"))
    )
    return rows.unionByName(dup.select(*ident, "rule")).unionByName(orphan).distinct()


def mart_constraints(mart: DataFrame, staging: DataFrame) -> DataFrame:
    """Mart constraints, one row per violating (date, ISIN) and rule."""
    not_null_cols = [
        c for c in (f.name for f in schemas.MART.fields) if c not in ("intraday_change_rate", "movement_rank")
    ]
    d, ch, rate, rank = (
        F.col("movement_direction"),
        F.col("intraday_price_change"),
        F.col("intraday_change_rate"),
        F.col("movement_rank"),
    )
    o = F.col("open_price")
    row_rules = _rule_array(
        [
            ("not_null", _any_null(not_null_cols)),
            ("negative_measure", _any_negative(["open_price", "close_price", "trading_volume", "trading_value"])),
            ("rank_positive", violated(F.col("trading_volume_rank") > 0) | violated(F.col("trading_value_rank") > 0)),
            ("short_code_format", violated(F.col("short_code").rlike(SHORT_CODE_PATTERN))),
            ("isin_format", violated(F.col("isin_code").rlike(ISIN_PATTERN))),
            ("change", violated(ch == F.col("close_price") - o)),
            ("direction", violated(((d == "UP") & (ch > 0)) | ((d == "DOWN") & (ch < 0)) | ((d == "FLAT") & (ch == 0)))),
            ("change_rate", violated(((o == 0) & rate.isNull()) | ((o > 0) & rate.isNotNull()))),
            (
                "movement_rank",
                violated(
                    (d.isin("UP", "DOWN") & rate.isNotNull() & (rank > 0))
                    | (rate.isNull() & rank.isNull())
                    | ((d == "FLAT") & rank.isNull())
                ),
            ),
        ]
    )
    rows = mart.select(*KEY, expand(row_rules, "rule"))
    dup = (
        mart.groupBy(*KEY)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(*KEY, F.lit("duplicate_key").alias("rule"))
    )
    orphan = mart.select(*KEY).join(staging.select(*KEY), KEY, "left_anti").select(*KEY, F.lit("no_staging_row").alias("rule"))
    return rows.unionByName(dup).unionByName(orphan).distinct()


def warehouse_audit(quote_pages: DataFrame, staging: DataFrame, mart: DataFrame) -> DataFrame:
    """Violation counts per table and rule across the three audits; every
    rule is listed, with 0 when it has no violation."""
    spark = quote_pages.sparkSession
    counts = (
        raw_constraints(quote_pages)
        .select(F.lit("quote_pages").alias("table_name"), "rule")
        .unionByName(staging_constraints(staging, quote_pages).select(F.lit("stock_prices").alias("table_name"), "rule"))
        .unionByName(mart_constraints(mart, staging).select(F.lit("published_rankings").alias("table_name"), "rule"))
        .groupBy("table_name", "rule")
        .agg(F.count(F.lit(1)).alias("violations"))
    )
    all_rules = spark.createDataFrame(
        [("quote_pages", r) for r in RAW_RULES]
        + [("stock_prices", r) for r in STAGING_RULES]
        + [("published_rankings", r) for r in MART_RULES],
        "table_name string, rule string",
    )
    return all_rules.join(F.broadcast(counts), ["table_name", "rule"], "left").select(
        "table_name", "rule", F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations")
    )


def mart_metric_checks(mart: DataFrame, staging: DataFrame) -> DataFrame:
    """Per Mart date: row-count and key-set agreement with Staging, unique
    keys, and change, direction and rate recomputed from the Mart's prices.

    The rate check is exact: |rate * open - (close - open) * 100| is compared
    with 0.000001 * |open| in decimal arithmetic, never through doubles.
    """
    o, c = F.col("open_price"), F.col("close_price")
    rate = F.col("intraday_change_rate")
    dir_expected = metrics.movement_direction(o, c)
    scaled_diff = F.abs(rate * o.cast("decimal(19,0)") - (c - o).cast("decimal(19,0)") * F.lit(100))
    rate_bad = F.when(o == 0, rate.isNotNull()).otherwise(
        rate.isNull() | (scaled_diff > F.abs(o.cast("decimal(19,0)")) * F.lit(0.000001).cast("decimal(7,6)"))
    )
    row_rules = _rule_array(
        [
            ("change", F.coalesce(F.col("intraday_price_change") != c - o, F.lit(True))),
            ("direction", F.coalesce(F.col("movement_direction") != dir_expected, F.lit(True))),
            ("rate", F.coalesce(rate_bad, F.lit(True))),
        ]
    )
    rows = mart.select(*KEY, expand(row_rules, "rule"))
    dup = (
        mart.groupBy(*KEY)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(*KEY, F.lit("duplicate_key").alias("rule"))
    )
    mart_dates = mart.select("base_date").distinct()
    s_keys = staging.groupBy(*KEY).agg(F.count(F.lit(1)).alias("s_rows"))
    m_keys = mart.groupBy(*KEY).agg(F.count(F.lit(1)).alias("m_rows"))
    per_date = (
        m_keys.join(s_keys.join(mart_dates, "base_date", "left_semi"), KEY, "full_outer")
        .groupBy("base_date")
        .agg(
            F.coalesce(F.sum("s_rows"), F.lit(0)).alias("s_rows"),
            F.coalesce(F.sum("m_rows"), F.lit(0)).alias("m_rows"),
            F.count_if(F.col("s_rows").isNull() | F.col("m_rows").isNull()).alias("one_side"),
        )
    )
    date_rules = per_date.select(
        "base_date",
        F.explode(
            _rule_array([("row_count", F.col("s_rows") != F.col("m_rows")), ("key_set", F.col("one_side") > 0)])
        ).alias("rule"),
    ).select("base_date", F.lit(None).cast("string").alias("isin_code"), "rule")
    return (
        rows.unionByName(dup)
        .distinct()
        .unionByName(date_rules)
        .withColumn("error_class", F.lit("DQ"))
    )


def _rank_by_steps(df: DataFrame, groups: list[str], key: Column, name: str) -> DataFrame:
    """Add the rank of ``key`` as the number of times the value changes down the
    sorted group; a check of ranks must not rest on the function that built them.

    Tied rows have no order among them, so the steps are summed over a range of
    values: the one row that marks a new value counts for all rows tied with it.
    """
    down = Window.partitionBy(*groups).orderBy(key.desc_nulls_last())
    stepped = df.withColumn("_step", (~key.eqNullSafe(F.lag(key).over(down))).cast("bigint"))
    rank = F.sum("_step").over(down.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return stepped.withColumn(name, F.when(key.isNotNull(), rank)).drop("_step")


def _rank_by_blocks(df: DataFrame, groups: list[str], key: Column, name: str, blocks: int) -> DataFrame:
    """The same ranks for groups too large for one task: the distinct values of a
    group are cut at approximate quantiles into ``blocks``, counted, and numbered
    inside each block. The cuts decide only how the work is spread."""
    keyed = df.withColumn("_key", key)
    values = keyed.where(F.col("_key").isNotNull()).select(*groups, "_key").distinct()
    cuts = values.groupBy(*groups).agg(F.percentile_approx("_key", [i / blocks for i in range(1, blocks)] or [0.5]).alias("_cuts"))
    placed = values.join(cuts, groups).withColumn("_block", F.size(F.filter("_cuts", lambda cut: cut >= F.col("_key")))).drop("_cuts")
    sizes = placed.groupBy(*groups, "_block").agg(F.count(F.lit(1)).alias("_size"))
    before = F.sum("_size").over(Window.partitionBy(*groups).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select(*groups, "_block", F.coalesce(before, F.lit(0)).alias("_start"))
    number = F.row_number().over(Window.partitionBy(*groups, "_block").orderBy(F.col("_key").desc()))
    ranks = placed.join(starts, [*groups, "_block"]).select(*groups, "_key", (F.col("_start") + number).alias(name))
    return keyed.join(ranks, [*groups, "_key"], "left").drop("_key")


def mart_rank_checks(mart: DataFrame, max_window_rows: int = DEFAULT_MAX_WINDOW_ROWS) -> DataFrame:
    """Stored ranks that differ (null-safely) from ranks recomputed from the
    Mart's own stored direction, rate, volume and value.

    Dates of more than ``max_window_rows`` rows are ranked in blocks.
    """
    base = mart.select(
        *KEY,
        "movement_direction",
        "intraday_change_rate",
        "trading_volume",
        "trading_value",
        "movement_rank",
        "trading_volume_rank",
        "trading_value_rank",
    )
    eligible = F.col("movement_direction").isin("UP", "DOWN") & F.col("intraday_change_rate").isNotNull()
    # The ranks within a whole date come first: windows of finer groups then reuse their shuffle.
    ranks = [
        (["base_date"], F.col("trading_volume"), "exp_volume"),
        (["base_date"], F.col("trading_value"), "exp_value"),
        (
            ["base_date", "movement_direction"],
            F.when(eligible, metrics.rate_micros(F.abs(F.col("intraday_change_rate")))),
            "exp_movement",
        ),
    ]
    blocks = -(-largest_group_rows(base, ["base_date"]) // max_window_rows)
    out = base
    for groups, key, name in ranks:
        out = _rank_by_steps(out, groups, key, name) if blocks <= 1 else _rank_by_blocks(out, groups, key, name, 2 * blocks)
    checks = F.array(
        F.struct(F.lit("movement_rank").alias("rank_column"), F.col("movement_rank").alias("stored"), F.col("exp_movement").alias("expected")),
        F.struct(F.lit("trading_volume_rank").alias("rank_column"), F.col("trading_volume_rank").alias("stored"), F.col("exp_volume").alias("expected")),
        F.struct(F.lit("trading_value_rank").alias("rank_column"), F.col("trading_value_rank").alias("stored"), F.col("exp_value").alias("expected")),
    )
    differs = F.filter(checks, lambda x: ~x["stored"].eqNullSafe(x["expected"]))
    return out.select(*KEY, F.explode(differs).alias("x")).select(
        *KEY, "x.rank_column", "x.stored", "x.expected", F.lit("DQ").alias("error_class")
    )


def published_check(quote_pages: DataFrame, staging: DataFrame, mart: DataFrame) -> DataFrame:
    """Per Staging date: counts against the total declared by the collecting
    run, and identical key sets ('unknown_run' when the date's rows cite no
    stored page, or pages of several runs)."""
    page_runs = quote_pages.select(F.col("response_id").alias("source_response_id"), *RUN).dropDuplicates(
        ["source_response_id"]
    )
    cited = staging.select("base_date", "source_response_id").distinct().join(page_runs, "source_response_id", "left")
    runs_per_date = cited.groupBy("base_date").agg(
        F.count_distinct(F.when(F.col("run_id").isNotNull(), F.struct(*RUN))).alias("n_runs"),
        F.count_if(F.col("run_id").isNull()).alias("n_uncited"),
        F.min_by(F.struct(*RUN), F.col("run_id").isNull()).alias("r"),
    )
    first = run_first_pages(success_pages(quote_pages))
    expected = runs_per_date.select(
        "base_date",
        (F.col("n_runs") == 1).alias("one_run"),
        F.col("r.run_id").alias("run_id"),
        F.col("r.requested_base_date").alias("requested_base_date"),
    ).join(first, RUN, "left")
    recon = key_reconciliation(staging, mart)
    joined = recon.join(expected, "base_date", "inner")
    exp = F.col("declared_total").cast("bigint")
    unknown = ~F.col("one_run") | F.col("run_id").isNull()
    rules = F.when(unknown, F.array(F.lit("unknown_run"))).otherwise(
        _rule_array(
            [
                ("staging_count", F.coalesce(F.col("staging_count") != exp, F.lit(True))),
                ("mart_count", F.coalesce(F.col("mart_count") != exp, F.lit(True))),
                ("key_mismatch", F.col("key_mismatch_count") > 0),
            ]
        )
    )
    return joined.select(
        "base_date",
        F.explode(rules).alias("rule"),
        F.when(~unknown, exp).alias("expected"),
        "staging_count",
        "mart_count",
        "key_mismatch_count",
        F.lit("DQ").alias("error_class"),
    )


# DuckDB SQL stating the results of the audits, used as test oracles.
KEY_RECONCILIATION_SQL = """
WITH s AS (SELECT base_date, isin_code, count(*) AS n FROM stock_prices GROUP BY ALL),
     m AS (SELECT base_date, isin_code, count(*) AS n FROM published_rankings GROUP BY ALL)
SELECT coalesce(s.base_date, m.base_date) AS base_date,
       CAST(coalesce(sum(s.n), 0) AS BIGINT) AS staging_count,
       CAST(coalesce(sum(m.n), 0) AS BIGINT) AS mart_count,
       CAST(coalesce(sum(CASE WHEN m.n IS NULL THEN s.n WHEN s.n IS NULL THEN m.n END), 0) AS BIGINT)
         AS key_mismatch_count
FROM s FULL OUTER JOIN m ON s.base_date = m.base_date AND s.isin_code = m.isin_code
GROUP BY 1"""

KEY_SET_DIFF_SQL = """
WITH s AS (SELECT DISTINCT base_date, isin_code FROM stock_prices),
     m AS (SELECT DISTINCT base_date, isin_code FROM published_rankings)
SELECT base_date, isin_code, 'staging_only' AS side FROM (SELECT * FROM s EXCEPT SELECT * FROM m)
UNION ALL
SELECT base_date, isin_code, 'mart_only' FROM (SELECT * FROM m EXCEPT SELECT * FROM s)"""

ORPHAN_STAGING_SQL = """SELECT DISTINCT base_date, isin_code, processed_at, source_response_id FROM stock_prices s
WHERE NOT EXISTS (SELECT 1 FROM quote_pages q WHERE q.response_id = s.source_response_id)"""

ORPHAN_MART_SQL = """SELECT base_date, isin_code, short_code, calculated_at FROM published_rankings m
WHERE NOT EXISTS (SELECT 1 FROM stock_prices s WHERE s.base_date = m.base_date AND s.isin_code = m.isin_code)"""

RAW_CONSTRAINTS_SQL = """
WITH q AS (SELECT *, count(*) OVER (PARTITION BY response_id) AS n_id,
                  count(*) OVER (PARTITION BY run_id, requested_base_date, page_no) AS n_key FROM quote_pages),
r AS (
  SELECT response_id, run_id, requested_base_date, page_no, unnest([
    CASE WHEN response_id IS NULL OR run_id IS NULL OR requested_base_date IS NULL OR page_no IS NULL
      OR requested_num_of_rows IS NULL OR response_total_count IS NULL OR returned_item_count IS NULL
      OR http_status IS NULL OR result_code IS NULL OR result_message IS NULL OR collected_at IS NULL
      OR payload IS NULL THEN 'not_null' END,
    CASE WHEN n_id > 1 THEN 'duplicate_response_id' END,
    CASE WHEN n_key > 1 THEN 'duplicate_key' END,
    CASE WHEN page_no <= 0 THEN 'page_no_positive' END,
    CASE WHEN requested_num_of_rows <= 0 THEN 'page_size_positive' END,
    CASE WHEN response_total_count < 0 THEN 'total_non_negative' END,
    CASE WHEN returned_item_count < 0 THEN 'returned_non_negative' END,
    CASE WHEN NOT (http_status BETWEEN 100 AND 599) THEN 'http_status_range' END]) AS rule
  FROM q)
SELECT DISTINCT response_id, run_id, requested_base_date, page_no, rule FROM r WHERE rule IS NOT NULL"""

_STAGING_CHECKS_SQL = """
WITH q AS (SELECT *, count(*) OVER (PARTITION BY base_date, isin_code) AS n_key FROM stock_prices),
r AS (
  SELECT base_date, isin_code, processed_at, unnest([
    CASE WHEN source_response_id IS NULL OR base_date IS NULL OR short_code IS NULL OR isin_code IS NULL
      OR item_name IS NULL OR market_category IS NULL OR close_price IS NULL OR open_price IS NULL
      OR high_price IS NULL OR low_price IS NULL OR trading_volume IS NULL OR trading_value IS NULL
      OR listed_share_count IS NULL OR market_cap IS NULL OR processed_at IS NULL THEN 'not_null' END,
    CASE WHEN close_price < 0 OR open_price < 0 OR high_price < 0 OR low_price < 0 OR trading_volume < 0
      OR trading_value < 0 OR listed_share_count < 0 OR market_cap < 0 THEN 'negative_measure' END,
    CASE WHEN NOT regexp_full_match(short_code, '[A-Z0-9]{6}') THEN 'short_code_format' END,
    CASE WHEN NOT regexp_full_match(isin_code, '[A-Z]{2}[A-Z0-9]{9}[0-9]') THEN 'isin_format' END,
    CASE WHEN high_price < low_price THEN 'high_below_low' END,
    CASE WHEN n_key > 1 THEN 'duplicate_key' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM quote_pages p WHERE p.response_id = q.source_response_id)
      THEN 'orphan_page' END]) AS rule
  FROM q)
SELECT DISTINCT base_date, isin_code, processed_at, rule FROM r WHERE rule IS NOT NULL"""

STAGING_CONSTRAINTS_SQL = _STAGING_CHECKS_SQL

MART_CONSTRAINTS_SQL = """
WITH q AS (SELECT *, count(*) OVER (PARTITION BY base_date, isin_code) AS n_key FROM published_rankings),
r AS (
  SELECT base_date, isin_code, unnest([
    CASE WHEN base_date IS NULL OR isin_code IS NULL OR short_code IS NULL OR item_name IS NULL
      OR market_category IS NULL OR open_price IS NULL OR close_price IS NULL OR intraday_price_change IS NULL
      OR movement_direction IS NULL OR trading_volume IS NULL OR trading_value IS NULL
      OR trading_volume_rank IS NULL OR trading_value_rank IS NULL OR calculated_at IS NULL THEN 'not_null' END,
    CASE WHEN open_price < 0 OR close_price < 0 OR trading_volume < 0 OR trading_value < 0
      THEN 'negative_measure' END,
    CASE WHEN trading_volume_rank <= 0 OR trading_value_rank <= 0 THEN 'rank_positive' END,
    CASE WHEN NOT regexp_full_match(short_code, '[A-Z0-9]{6}') THEN 'short_code_format' END,
    CASE WHEN NOT regexp_full_match(isin_code, '[A-Z]{2}[A-Z0-9]{9}[0-9]') THEN 'isin_format' END,
    CASE WHEN NOT (intraday_price_change = close_price - open_price) THEN 'change' END,
    CASE WHEN NOT ((movement_direction = 'UP' AND intraday_price_change > 0)
      OR (movement_direction = 'DOWN' AND intraday_price_change < 0)
      OR (movement_direction = 'FLAT' AND intraday_price_change = 0)) THEN 'direction' END,
    CASE WHEN NOT ((open_price = 0 AND intraday_change_rate IS NULL)
      OR (open_price > 0 AND intraday_change_rate IS NOT NULL)) THEN 'change_rate' END,
    CASE WHEN NOT ((movement_direction IN ('UP', 'DOWN') AND intraday_change_rate IS NOT NULL AND movement_rank > 0)
      OR (intraday_change_rate IS NULL AND movement_rank IS NULL)
      OR (movement_direction = 'FLAT' AND movement_rank IS NULL)) THEN 'movement_rank' END,
    CASE WHEN n_key > 1 THEN 'duplicate_key' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM stock_prices s WHERE s.base_date = q.base_date AND s.isin_code = q.isin_code)
      THEN 'no_staging_row' END]) AS rule
  FROM q)
SELECT DISTINCT base_date, isin_code, rule FROM r WHERE rule IS NOT NULL"""

WAREHOUSE_AUDIT_SQL = (
    "WITH raw_v AS ("
    + RAW_CONSTRAINTS_SQL
    + "), stg_v AS ("
    + _STAGING_CHECKS_SQL
    + "), mart_v AS ("
    + MART_CONSTRAINTS_SQL
    + """),
rules(table_name, rule) AS (VALUES """
    + ", ".join(
        [f"('quote_pages', '{r}')" for r in RAW_RULES]
        + [f"('stock_prices', '{r}')" for r in STAGING_RULES]
        + [f"('published_rankings', '{r}')" for r in MART_RULES]
    )
    + """),
v AS (SELECT 'quote_pages' AS table_name, rule FROM raw_v
      UNION ALL SELECT 'stock_prices', rule FROM stg_v
      UNION ALL SELECT 'published_rankings', rule FROM mart_v)
SELECT r.table_name, r.rule, CAST(count(v.rule) AS BIGINT) AS violations
FROM rules r LEFT JOIN v ON v.table_name = r.table_name AND v.rule = r.rule GROUP BY 1, 2"""
)

MART_METRIC_CHECKS_SQL = """
WITH m AS (SELECT * FROM published_rankings),
dates AS (SELECT DISTINCT base_date FROM m),
sk AS (SELECT base_date, isin_code, count(*) AS n FROM stock_prices WHERE base_date IN (SELECT base_date FROM dates) GROUP BY ALL),
mk AS (SELECT base_date, isin_code, count(*) AS n FROM m GROUP BY ALL),
j AS (SELECT coalesce(sk.base_date, mk.base_date) AS base_date, sk.n AS sn, mk.n AS mn
      FROM sk FULL OUTER JOIN mk ON sk.base_date = mk.base_date AND sk.isin_code = mk.isin_code),
per_date AS (SELECT base_date, coalesce(sum(sn), 0) AS sn, coalesce(sum(mn), 0) AS mn,
                    count(*) FILTER (WHERE sn IS NULL OR mn IS NULL) AS one_side FROM j GROUP BY 1),
row_rules AS (
  SELECT DISTINCT base_date, isin_code, rule FROM (
    SELECT base_date, isin_code, unnest([
      CASE WHEN coalesce(intraday_price_change <> close_price - open_price, true) THEN 'change' END,
      CASE WHEN coalesce(movement_direction <> CASE WHEN close_price > open_price THEN 'UP'
             WHEN close_price < open_price THEN 'DOWN' ELSE 'FLAT' END, true) THEN 'direction' END,
      CASE WHEN coalesce(CASE WHEN open_price = 0 THEN intraday_change_rate IS NOT NULL
             ELSE intraday_change_rate IS NULL OR
               abs(intraday_change_rate * CAST(open_price AS DECIMAL(19,0))
                   - CAST(close_price - open_price AS DECIMAL(19,0)) * 100)
               > abs(CAST(open_price AS DECIMAL(19,0))) * 0.000001 END, true) THEN 'rate' END]) AS rule
    FROM m) WHERE rule IS NOT NULL
  UNION
  SELECT base_date, isin_code, 'duplicate_key' FROM mk WHERE n > 1)
SELECT base_date, isin_code, rule, 'DQ' AS error_class FROM row_rules
UNION ALL
SELECT base_date, NULL, 'row_count', 'DQ' FROM per_date WHERE sn <> mn
UNION ALL
SELECT base_date, NULL, 'key_set', 'DQ' FROM per_date WHERE one_side > 0"""

MART_RANK_CHECKS_SQL = """
WITH m AS (SELECT *, movement_direction IN ('UP', 'DOWN') AND intraday_change_rate IS NOT NULL AS elig
           FROM published_rankings),
e AS (SELECT *,
  CASE WHEN elig THEN CAST(dense_rank() OVER (PARTITION BY base_date, movement_direction, elig
                                              ORDER BY abs(intraday_change_rate) DESC) AS BIGINT) END AS exp_m,
  CAST(dense_rank() OVER (PARTITION BY base_date ORDER BY trading_volume DESC) AS BIGINT) AS exp_vol,
  CAST(dense_rank() OVER (PARTITION BY base_date ORDER BY trading_value DESC) AS BIGINT) AS exp_val
  FROM m)
SELECT base_date, isin_code, 'movement_rank' AS rank_column, movement_rank AS stored, exp_m AS expected, 'DQ' AS error_class
FROM e WHERE movement_rank IS DISTINCT FROM exp_m
UNION ALL
SELECT base_date, isin_code, 'trading_volume_rank', trading_volume_rank, exp_vol, 'DQ'
FROM e WHERE trading_volume_rank IS DISTINCT FROM exp_vol
UNION ALL
SELECT base_date, isin_code, 'trading_value_rank', trading_value_rank, exp_val, 'DQ'
FROM e WHERE trading_value_rank IS DISTINCT FROM exp_val"""

PUBLISHED_CHECK_SQL = """
WITH pages AS (SELECT DISTINCT response_id, run_id, requested_base_date FROM quote_pages),
cited AS (SELECT DISTINCT s.base_date, p.run_id, p.requested_base_date
          FROM (SELECT DISTINCT base_date, source_response_id FROM stock_prices) s
          LEFT JOIN pages p ON p.response_id = s.source_response_id),
per_date AS (SELECT base_date, count(DISTINCT (run_id, requested_base_date)) FILTER (WHERE run_id IS NOT NULL) AS n_runs,
                    max(run_id) AS run_id, max(requested_base_date) AS requested_base_date
             FROM cited GROUP BY 1),
firsts AS (SELECT run_id, requested_base_date, arg_min(response_total_count, (page_no, response_id)) AS total
           FROM (SELECT DISTINCT * FROM quote_pages WHERE result_code = '00') GROUP BY ALL),
recon AS (""" + KEY_RECONCILIATION_SQL + """),
j AS (SELECT r.*, d.n_runs, CAST(f.total AS BIGINT) AS expected
      FROM recon r JOIN per_date d USING (base_date)
      LEFT JOIN firsts f ON f.run_id = d.run_id AND f.requested_base_date = d.requested_base_date
      WHERE r.staging_count > 0)
SELECT base_date, 'unknown_run' AS rule, NULL::BIGINT AS expected, staging_count, mart_count, key_mismatch_count,
       'DQ' AS error_class FROM j WHERE n_runs <> 1
UNION ALL
SELECT base_date, 'staging_count', expected, staging_count, mart_count, key_mismatch_count, 'DQ'
FROM j WHERE n_runs = 1 AND coalesce(staging_count <> expected, true)
UNION ALL
SELECT base_date, 'mart_count', expected, staging_count, mart_count, key_mismatch_count, 'DQ'
FROM j WHERE n_runs = 1 AND coalesce(mart_count <> expected, true)
UNION ALL
SELECT base_date, 'key_mismatch', expected, staging_count, mart_count, key_mismatch_count, 'DQ'
FROM j WHERE n_runs = 1 AND key_mismatch_count > 0"""


# Staging columns compared between two loads of a date (the source page id
# changes with every collection, so it is not compared).
CORRECTED_COLUMNS = [
    "short_code",
    "item_name",
    "market_category",
    "close_price",
    "price_change",
    "change_rate",
    "open_price",
    "high_price",
    "low_price",
    "trading_volume",
    "trading_value",
    "listed_share_count",
    "market_cap",
]


def load_corrections(staging: DataFrame) -> DataFrame:
    """For every date loaded more than once, what its latest load changed
    against the load before it: instruments 'added', 'removed', or
    'changed' with the list of corrected columns.

    The load times are a small table (dates x loads) ranked per date and
    broadcast; the two loads' rows are then matched on (date, ISIN).
    """
    loads = staging.select("base_date", "processed_at").distinct()
    ranked = loads.withColumn("n", F.row_number().over(Window.partitionBy("base_date").orderBy(F.desc("processed_at"))))
    pair = (
        ranked.where(F.col("n") <= 2)
        .groupBy("base_date")
        .agg(
            F.max("processed_at").alias("latest_processed_at"),
            F.min_by("processed_at", F.col("n") == 1).alias("previous_processed_at"),
            F.count(F.lit(1)).alias("loads"),
        )
        .where(F.col("loads") == 2)
        .drop("loads")
    )
    cols = ["base_date", "isin_code", *CORRECTED_COLUMNS]
    latest_keys = F.broadcast(pair.select("base_date", F.col("latest_processed_at").alias("processed_at")))
    previous_keys = F.broadcast(pair.select("base_date", F.col("previous_processed_at").alias("processed_at")))
    new = staging.join(latest_keys, ["base_date", "processed_at"], "left_semi").select(*cols).distinct()
    old = (
        staging.join(previous_keys, ["base_date", "processed_at"], "left_semi")
        .select("base_date", "isin_code", *[F.col(c).alias(f"old_{c}") for c in CORRECTED_COLUMNS])
        .distinct()
        .withColumn("in_old", F.lit(True))
    )
    j = new.withColumn("in_new", F.lit(True)).join(old, ["base_date", "isin_code"], "full_outer")
    j = j.join(F.broadcast(pair), "base_date")
    diffs = F.array_compact(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"old_{c}")), F.lit(c)) for c in CORRECTED_COLUMNS])
    )
    change = (
        F.when(F.col("in_old").isNull(), F.lit("added"))
        .when(F.col("in_new").isNull(), F.lit("removed"))
        .when(F.size(diffs) > 0, F.lit("changed"))
    )
    return j.select(
        "base_date",
        "isin_code",
        "previous_processed_at",
        "latest_processed_at",
        change.alias("change"),
        F.when(change == "changed", diffs).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
    ).where(F.col("change").isNotNull())


LOAD_CORRECTIONS_SQL = """
WITH loads AS (SELECT DISTINCT base_date, processed_at FROM stock_prices),
r AS (SELECT *, row_number() OVER (PARTITION BY base_date ORDER BY processed_at DESC) AS n FROM loads),
pair AS (SELECT base_date, max(processed_at) FILTER (WHERE n = 1) AS latest_processed_at,
                max(processed_at) FILTER (WHERE n = 2) AS previous_processed_at
         FROM r GROUP BY 1 HAVING count(*) FILTER (WHERE n <= 2) = 2),
new AS (SELECT DISTINCT s.* FROM stock_prices s JOIN pair p ON s.base_date = p.base_date
        AND s.processed_at = p.latest_processed_at),
old AS (SELECT DISTINCT s.* FROM stock_prices s JOIN pair p ON s.base_date = p.base_date
        AND s.processed_at = p.previous_processed_at),
j AS (SELECT coalesce(n.base_date, o.base_date) AS base_date, coalesce(n.isin_code, o.isin_code) AS isin_code,
             n.isin_code IS NOT NULL AS in_new, o.isin_code IS NOT NULL AS in_old,
             list_filter([
               CASE WHEN n.short_code IS DISTINCT FROM o.short_code THEN 'short_code' END,
               CASE WHEN n.item_name IS DISTINCT FROM o.item_name THEN 'item_name' END,
               CASE WHEN n.market_category IS DISTINCT FROM o.market_category THEN 'market_category' END,
               CASE WHEN n.close_price IS DISTINCT FROM o.close_price THEN 'close_price' END,
               CASE WHEN n.price_change IS DISTINCT FROM o.price_change THEN 'price_change' END,
               CASE WHEN n.change_rate IS DISTINCT FROM o.change_rate THEN 'change_rate' END,
               CASE WHEN n.open_price IS DISTINCT FROM o.open_price THEN 'open_price' END,
               CASE WHEN n.high_price IS DISTINCT FROM o.high_price THEN 'high_price' END,
               CASE WHEN n.low_price IS DISTINCT FROM o.low_price THEN 'low_price' END,
               CASE WHEN n.trading_volume IS DISTINCT FROM o.trading_volume THEN 'trading_volume' END,
               CASE WHEN n.trading_value IS DISTINCT FROM o.trading_value THEN 'trading_value' END,
               CASE WHEN n.listed_share_count IS DISTINCT FROM o.listed_share_count THEN 'listed_share_count' END,
               CASE WHEN n.market_cap IS DISTINCT FROM o.market_cap THEN 'market_cap' END], lambda x: x IS NOT NULL)
               AS diffs
      FROM (SELECT DISTINCT base_date, isin_code, short_code, item_name, market_category, close_price, price_change,
                   change_rate, open_price, high_price, low_price, trading_volume, trading_value, listed_share_count,
                   market_cap FROM new) n
      FULL OUTER JOIN (SELECT DISTINCT base_date, isin_code, short_code, item_name, market_category, close_price,
                   price_change, change_rate, open_price, high_price, low_price, trading_volume, trading_value,
                   listed_share_count, market_cap FROM old) o
        ON n.base_date = o.base_date AND n.isin_code = o.isin_code)
SELECT j.base_date, j.isin_code, p.previous_processed_at, p.latest_processed_at,
       CASE WHEN NOT in_old THEN 'added' WHEN NOT in_new THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN in_old AND in_new THEN diffs ELSE [] END AS changed_columns
FROM j JOIN pair p USING (base_date)
WHERE NOT in_old OR NOT in_new OR len(diffs) > 0"""
