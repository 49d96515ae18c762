"""Quality gates on Raw pages: per-page rules, per-run pagination rules,
the run verdict, and the flattened item count of each run.

Error classes: 'DQ' is a data-quality failure; 'PG' is a pagination
inconsistency, meaning the date must be collected again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteyard.functions import json as pj
from quoteyard.functions.parse import parse_bigint
from quoteyard.functions.rows import expand
from quoteyard.operators.raw import RUN, run_first_pages, success_pages

PAGE_RULES = [
    "missing_field",
    "page_no",
    "total_count",
    "returned_count",
    "structure",
    "result_code",
    "item_shape",
    "item_count",
    "page_no_mismatch",
    "total_mismatch",
]
BATCH_RULES = ["empty_batch", "total_differs", "page_sequence", "item_sum"]
BATCH_RULE_CLASS = {"empty_batch": "DQ", "total_differs": "PG", "page_sequence": "PG", "item_sum": "PG"}

_REQUIRED = [
    "response_id",
    "run_id",
    "requested_base_date",
    "page_no",
    "response_total_count",
    "returned_item_count",
    "payload",
]


def _rules(named):
    return F.array_compact(F.array(*[F.when(F.coalesce(bad, F.lit(False)), F.lit(name)) for name, bad in named]))


def _mismatch(node_v, stored):
    """A present body field (JSON null included) that, read as an integer,
    differs from the stored value or does not read as an integer."""
    as_int = parse_bigint(pj.text_of(node_v))
    return node_v.isNotNull() & F.coalesce(as_int != stored, F.lit(True))


def page_checks(pages: DataFrame) -> DataFrame:
    """Every broken per-page rule of the given pages (all class 'DQ')."""
    return with_page_rules(pages).select(
        "response_id",
        "run_id",
        F.col("requested_base_date").alias("base_date"),
        "page_no",
        expand(F.col("rules"), "rule"),
    ).withColumn("error_class", F.lit("DQ"))


def raw_page_checks(quote_pages: DataFrame) -> DataFrame:
    """Per-page gate over the distinct '00' pages of Raw."""
    return page_checks(success_pages(quote_pages))


def batch_checks(runs: DataFrame, pages: DataFrame) -> DataFrame:
    """Per-run pagination rules for the requested ``runs`` (run_id,
    requested_base_date) over their ``pages``; a run without pages is an
    'empty_batch'."""
    stats = pages.groupBy(*RUN).agg(
        F.count(F.lit(1)).alias("n"),
        F.count("page_no").alias("n_page_no"),
        F.countDistinct("page_no").alias("n_distinct_pages"),
        F.min("page_no").alias("min_page"),
        F.max("page_no").alias("max_page"),
        F.countDistinct("response_total_count").alias("n_totals"),
        F.min("response_total_count").alias("total"),
        F.sum("returned_item_count").alias("returned_sum"),
    )
    j = runs.select(*RUN).distinct().join(stats, RUN, "left")
    contiguous = (
        (F.col("n_page_no") == F.col("n"))
        & (F.col("n_distinct_pages") == F.col("n"))
        & (F.col("min_page") == 1)
        & (F.col("max_page") == F.col("n"))
    )
    empty = F.col("n").isNull()
    rules = _rules(
        [
            ("empty_batch", empty),
            ("total_differs", ~empty & (F.col("n_totals") > 1)),
            ("page_sequence", ~empty & ~F.coalesce(contiguous, F.lit(False))),
            ("item_sum", ~empty & (F.col("n_totals") == 1) & (F.col("returned_sum") != F.col("total"))),
        ]
    )
    cls = F.when(F.col("rule") == "empty_batch", F.lit("DQ")).otherwise(F.lit("PG"))
    return j.select("run_id", F.col("requested_base_date").alias("base_date"), F.explode(rules).alias("rule")).withColumn(
        "error_class", cls
    )


def raw_batch_checks(quote_pages: DataFrame) -> DataFrame:
    """Per-run pagination gate over all runs of Raw."""
    runs = quote_pages.select(*RUN).distinct()
    return batch_checks(runs, success_pages(quote_pages))


def with_page_rules(pages: DataFrame, out: str = "rules", items: bool = False) -> DataFrame:
    """Add ``out``: the array of per-page rules each page breaks; with ``items``
    also the page's items as an array.

    The payload is parsed once into a VARIANT column, the nodes the rules
    need are extracted once into columns, and the rules are evaluated on
    those columns (three projections, no shuffle).
    """
    base = pages.columns
    parsed = pages.withColumn("__v", pj.variant(F.col("payload")))
    v = F.col("__v")
    if items:
        base = [*base, "items"]
        parsed = parsed.withColumn("items", pj.page_items(F.col("payload"), v))
    nodes = parsed.select(
        *base,
        (pj.kind(v) == "OBJECT").alias("__is_object"),
        pj.is_present(pj.node(v, "$.response.header")).alias("__has_header"),
        pj.is_present(pj.node(v, "$.response.body")).alias("__has_body"),
        pj.header_text(v, "resultCode").alias("__code"),
        pj.item_shape(v).alias("__shape"),
        F.size(F.try_variant_get(pj.node(v, "$.response.body.items.item"), "$", "array<variant>")).alias("__n_list"),
        pj.body_node(v, "pageNo").alias("__page_no"),
        pj.body_node(v, "totalCount").alias("__total"),
    )
    structure_ok = F.coalesce(F.col("__is_object") & F.col("__has_header") & F.col("__has_body"), F.lit(False))
    shape = F.col("__shape")
    count = F.when(shape == "list", F.col("__n_list")).when(shape == "object", F.lit(1)).otherwise(F.lit(0))
    missing = F.lit(False)
    for c in _REQUIRED:
        missing = missing | F.col(c).isNull()
    rules = _rules(
        [
            ("missing_field", missing),
            ("page_no", F.col("page_no") <= 0),
            ("total_count", F.col("response_total_count") < 0),
            ("returned_count", F.col("returned_item_count") < 0),
            ("structure", ~structure_ok),
            ("result_code", structure_ok & F.coalesce(F.col("__code") != "00", F.lit(True))),
            ("item_shape", structure_ok & (shape == "bad")),
            ("item_count", structure_ok & (count != F.col("returned_item_count"))),
            ("page_no_mismatch", structure_ok & _mismatch(F.col("__page_no"), F.col("page_no"))),
            ("total_mismatch", structure_ok & _mismatch(F.col("__total"), F.col("response_total_count"))),
        ]
    )
    return nodes.select(*base, rules.alias(out))


def run_verdicts(runs: DataFrame, pages: DataFrame) -> DataFrame:
    """Verdict of each run from its pages, whose column ``broken_rules`` lists
    the page rules they break, in two small aggregations.

    Pages are first grouped per (run, page_no), then per run; every rule is
    a boolean or a count in fixed-size aggregation state, so a run with many
    pages (a hot date) never gathers its pages in one place. Equivalent to
    ``quality_report(runs, page_checks(pages), batch_checks(runs, pages))``.
    """
    per_page = pages.groupBy(*RUN, "page_no").agg(
        F.count(F.lit(1)).alias("c"),
        F.min("response_total_count").alias("tmin"),
        F.max("response_total_count").alias("tmax"),
        F.sum("returned_item_count").alias("ret"),
        F.sum(F.size("broken_rules")).alias("viol"),
        *[F.max(F.array_contains("broken_rules", r)).alias(f"p_{r}") for r in PAGE_RULES],
    )
    per_run = per_page.groupBy(*RUN).agg(
        F.sum("c").alias("n"),
        F.sum(F.when(F.col("page_no").isNotNull(), F.col("c"))).alias("n_numbered"),
        F.count("page_no").alias("nd"),
        F.min("page_no").alias("mn"),
        F.max("page_no").alias("mx"),
        F.min("tmin").alias("tmin"),
        F.max("tmax").alias("tmax"),
        F.sum("ret").alias("ret"),
        F.sum("viol").alias("page_viol"),
        *[F.max(f"p_{r}").alias(f"p_{r}") for r in PAGE_RULES],
    )
    j = runs.select(*RUN).distinct().join(per_run, RUN, "left")
    empty = F.col("n").isNull()
    single_total = F.col("tmin").isNotNull() & (F.col("tmin") == F.col("tmax"))
    contiguous = (
        (F.coalesce(F.col("n_numbered"), F.lit(0)) == F.col("n"))
        & (F.col("nd") == F.col("n"))
        & (F.col("mn") == 1)
        & (F.col("mx") == F.col("n"))
    )
    batch = {
        "empty_batch": empty,
        "total_differs": ~empty & F.col("tmin").isNotNull() & (F.col("tmin") != F.col("tmax")),
        "page_sequence": ~empty & ~F.coalesce(contiguous, F.lit(False)),
        "item_sum": ~empty & single_total & F.coalesce(F.col("ret") != F.col("tmin"), F.lit(False)),
    }
    page_hit = F.lit(False)
    for r in PAGE_RULES:
        page_hit = page_hit | F.coalesce(F.col(f"p_{r}"), F.lit(False))
    batch_names = F.array_compact(F.array(*[F.when(cond, F.lit(r)) for r, cond in batch.items()]))
    page_names = F.array_compact(
        F.array(*[F.when(F.coalesce(F.col(f"p_{r}"), F.lit(False)), F.lit(r)) for r in PAGE_RULES])
    )
    n_viol = (F.coalesce(F.col("page_viol"), F.lit(0)) + F.size(batch_names)).cast("bigint")
    first_batch = F.lit(None).cast("string")
    for r in reversed(BATCH_RULES):
        first_batch = F.when(batch[r], F.lit(BATCH_RULE_CLASS[r])).otherwise(first_batch)
    return j.select(
        "run_id",
        F.col("requested_base_date").alias("base_date"),
        F.when(n_viol > 0, F.lit("invalid")).otherwise(F.lit("valid")).alias("status"),
        F.when(page_hit, F.lit("DQ")).otherwise(first_batch).alias("error_class"),
        n_viol.alias("violation_count"),
        F.array_sort(F.array_union(page_names, batch_names)).alias("rules"),
        F.when(page_hit, F.lit("raw_page_checks")).when(F.size(batch_names) > 0, F.lit("raw_batch_checks")).alias(
            "failed_check"
        ),
    )


def raw_quality_report(quote_pages: DataFrame) -> DataFrame:
    """Verdict of every run of Raw from all Raw gates."""
    runs = quote_pages.select(*RUN).distinct()
    return run_verdicts(runs, with_page_rules(success_pages(quote_pages), "broken_rules")).drop("failed_check")


def item_count_check(quote_pages: DataFrame, items: DataFrame) -> DataFrame:
    """Runs without successful pages ('no_pages', DQ) or whose flattened item
    count differs from the total their first page declared ('item_count', PG)."""
    runs = quote_pages.select(*RUN).distinct()
    first = run_first_pages(success_pages(quote_pages))
    counts = items.groupBy("run_id", "requested_base_date").agg(F.count(F.lit(1)).alias("actual"))
    j = runs.join(first, RUN, "left").join(counts, RUN, "left")
    actual = F.coalesce(F.col("actual"), F.lit(0)).cast("bigint")
    no_pages = F.col("first_page_no").isNull()
    expected = F.col("declared_total").cast("bigint")
    out = j.select(
        "run_id",
        F.col("requested_base_date").alias("base_date"),
        F.when(no_pages, F.lit("no_pages"))
        .when(F.coalesce(expected != actual, F.lit(True)), F.lit("item_count"))
        .alias("rule"),
        F.when(~no_pages, expected).alias("expected"),
        actual.alias("actual"),
    )
    return out.where(F.col("rule").isNotNull()).select(
        "run_id",
        "base_date",
        "rule",
        F.when(F.col("rule") == "no_pages", F.lit("DQ")).otherwise(F.lit("PG")).alias("error_class"),
        "expected",
        "actual",
    )


# DuckDB SQL stating the results of the pagination gate, used as a test oracle.
RAW_BATCH_CHECKS_SQL = """
WITH runs AS (SELECT DISTINCT run_id, requested_base_date FROM quote_pages),
p AS (SELECT DISTINCT * FROM quote_pages WHERE result_code = '00'),
s AS (SELECT run_id, requested_base_date, count(*) AS n, count(page_no) AS n_page_no,
             count(DISTINCT page_no) AS nd, min(page_no) AS mn, max(page_no) AS mx,
             count(DISTINCT response_total_count) AS n_totals, min(response_total_count) AS total,
             sum(returned_item_count) AS returned_sum
      FROM p GROUP BY ALL),
j AS (SELECT runs.run_id, runs.requested_base_date, s.* EXCLUDE (run_id, requested_base_date)
      FROM runs LEFT JOIN s USING (run_id, requested_base_date))
SELECT run_id, requested_base_date AS base_date, rule, CASE WHEN rule = 'empty_batch' THEN 'DQ' ELSE 'PG' END AS error_class
FROM (SELECT run_id, requested_base_date, unnest([
        CASE WHEN n IS NULL THEN 'empty_batch' END,
        CASE WHEN n IS NOT NULL AND n_totals > 1 THEN 'total_differs' END,
        CASE WHEN n IS NOT NULL AND NOT coalesce(n_page_no = n AND nd = n AND mn = 1 AND mx = n, false)
             THEN 'page_sequence' END,
        CASE WHEN n IS NOT NULL AND n_totals = 1 AND returned_sum <> total THEN 'item_sum' END]) AS rule FROM j)
WHERE rule IS NOT NULL"""
