"""Literal cases: the three-row day, rounding and tie cases, page plans,
previews, and the bounded ranking plan against the plain window."""

from __future__ import annotations

import datetime as dt
import json
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quoteyard import schemas
from quoteyard.functions.text import one_line_preview
from quoteyard.operators import items, mart, raw, ranking, triage

D = dt.date(2023, 6, 1)
TS = dt.datetime(2023, 6, 2, 10, 0, 0)


def staging_rows(spark, quotes):
    """Staging rows from (isin, open, close, volume, value) tuples on date D."""
    rows = [
        (1, D, isin[3:9], isin, f"name {isin}", "KOSPI", c, None, None, o, max(o, c), min(o, c), v, tv, 1000, 1000 * c, TS)
        for isin, o, c, v, tv in quotes
    ]
    return spark.createDataFrame(rows, schemas.STAGING)


def by_isin(df):
    return {r["isin_code"]: r for r in df.collect()}


def test_three_row_day(spark):
    # Invented quotes: isin, open, close, volume, value.
    quotes = [("QZ0000000A01", 8000, 7900, 500, 3950000), ("QZ0000000B01", 2100, 2500, 9000, 22500000), ("QZ0000000C01", 0, 640, 0, 0)]
    out = by_isin(mart.daily_rankings(staging_rows(spark, quotes)))
    a, b, c = (out[q[0]] for q in quotes)
    assert (a.intraday_price_change, a.intraday_change_rate, a.movement_direction) == (-100, Decimal("-1.250000"), "DOWN")
    assert (a.movement_rank, a.trading_volume_rank, a.trading_value_rank) == (1, 2, 2)
    assert (b.intraday_price_change, b.intraday_change_rate, b.movement_direction) == (400, Decimal("19.047619"), "UP")
    assert (b.movement_rank, b.trading_volume_rank, b.trading_value_rank) == (1, 1, 1)
    assert (c.intraday_price_change, c.intraday_change_rate, c.movement_direction) == (640, None, "UP")
    assert (c.movement_rank, c.trading_volume_rank, c.trading_value_rank) == (None, 3, 3)


CASES = [
    # Made-up quotes: isin, open, close, rate, direction, movement rank
    ("QZ0000000011", 100, 110, Decimal("10.000000"), "UP", 1),
    ("QZ0000000021", 200, 220, Decimal("10.000000"), "UP", 1),
    ("QZ0000000031", 2560, 2583, Decimal("0.898438"), "UP", 2),
    ("QZ0000000041", 1000000000, 1000000001, Decimal("0.000000"), "UP", 3),
    ("QZ0000000051", 100, 90, Decimal("-10.000000"), "DOWN", 1),
    ("QZ0000000061", 512, 511, Decimal("-0.195313"), "DOWN", 2),
    ("QZ0000000071", 100, 100, Decimal("0.000000"), "FLAT", None),
    ("QZ0000000081", 0, 0, None, "FLAT", None),
    ("QZ0000000091", 0, 5, None, "UP", None),
]


@pytest.mark.parametrize("plan", ["window", "bounded"])
def test_rounding_and_ties(spark, plan):
    quotes = [(isin, o, c, 10, 10) for isin, o, c, *_ in CASES]
    out = by_isin(mart.daily_rankings(staging_rows(spark, quotes), plan=plan))
    for isin, _, _, rate, direction, rank in CASES:
        r = out[isin]
        assert (r.intraday_change_rate, r.movement_direction, r.movement_rank) == (rate, direction, rank), isin


def test_current_snapshot_keeps_latest_load_once(spark):
    early, late = TS, TS + dt.timedelta(days=30)
    base = [(1, D, "000001", "QZ0000000011", "a", "M", 10, None, None, 9, 11, 8, 1, 1, 1, 1)]
    rows = [r + (early,) for r in base] + [r + (late,) for r in base] * 2
    stale_only = [(1, D, "000002", "QZ0000000021", "b", "M", 10, None, None, 9, 11, 8, 1, 1, 1, 1, early)]
    df = spark.createDataFrame(rows + stale_only, schemas.STAGING)
    cur = mart.current_snapshot(df).collect()
    assert [(r.isin_code, r.processed_at) for r in cur] == [("QZ0000000011", late)]


def _random_values(n, seed):
    rnd = random.Random(seed)
    pool = [0, -5, 2**40, -(2**40), 2**62, -(2**62), 7, 7, 7] + [rnd.randint(-(2**63), 2**63 - 1) for _ in range(20)]
    return [rnd.choice(pool) if rnd.random() < 0.3 else rnd.randint(-1000, 1000) for _ in range(n)]


def test_bounded_rank_equals_window(spark):
    """The bounded plan gives the same dense ranks as the window, including
    ties, nulls, negative and extreme keys, over several groups."""
    vals = _random_values(3000, 7)
    rows = [(i % 3, None if i % 17 == 0 else v) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "g int, k bigint").withColumn("id", F.monotonically_increasing_id())
    w = ranking.dense_rank_desc(df, ["g"], F.col("k"), "r", plan="window").select("id", "r").collect()
    b = ranking.dense_rank_desc(df, ["g"], F.col("k"), "r", plan="bounded").select("id", "r").collect()
    assert sorted(map(tuple, w)) == sorted(map(tuple, b))
    # brute force on one group
    g0 = sorted({v for g, v in rows if g == 0 and v is not None}, reverse=True)
    expected = {v: i + 1 for i, v in enumerate(g0)}
    got = {r.k: r.r for r in ranking.dense_rank_desc(df, ["g"], F.col("k"), "r", plan="bounded").where("g = 0").collect()}
    assert all(got[v] == expected[v] for v in expected)
    assert got.get(None) is None


def _page(spark, run, page_no, total, size, items_json, rid, code="00"):
    payload = json.dumps(
        {"response": {"header": {"resultCode": code, "resultMsg": "NORMAL SERVICE."},
                      "body": {"items": {"item": items_json}, "numOfRows": str(size), "pageNo": str(page_no),
                               "totalCount": str(total)}}}
    )
    return (rid, run, D, page_no, size, total, 1, 200, code, "NORMAL SERVICE.", TS, payload)


def test_page_plan_sizes(spark):
    rows = [_page(spark, "r201", 1, 201, 100, [], 1), _page(spark, "r0", 1, 0, 100, [], 2)]
    plan = raw.page_plan(spark.createDataFrame(rows, schemas.RAW)).collect()
    got = sorted((r.run_id, r.page_no, r.planned_pages) for r in plan)
    assert got == [("r0", 1, 1), ("r201", 1, 3), ("r201", 2, 3), ("r201", 3, 3)]


def test_item_shapes(spark):
    obj = {"basDt": "20230601", "isinCd": "QZ0000000A01"}
    shapes = {1: [], 2: obj, 3: [{}, {}], 4: {}, 5: "", 6: None, 7: [obj, obj]}
    rows = [_page(spark, f"r{k}", 1, 0, 100, v, k) for k, v in shapes.items()]
    counts = {}
    for r in items.explode_items(spark.createDataFrame(rows, schemas.RAW)).collect():
        counts[r.source_response_id] = counts.get(r.source_response_id, 0) + 1
    assert counts == {2: 1, 3: 2, 7: 2}


def test_typed_parsing(spark):
    rows = [(0, "20230601", " -150 ", "0", "-0.98"), (1, "20230230", "not-a-number", "1,234", "1.2345678"),
            (2, "  ", "", None, "NaN"), (3, "2023-06-01", "１２", "12.0", "1e3")]
    df = spark.createDataFrame(rows, "item_pos int, basDt string, vs string, clpr string, fltRt string")
    for f, _ in schemas.ITEM_FIELDS:
        if f not in df.columns:
            df = df.withColumn(f, F.lit(None).cast("string"))
    df = df.select(F.lit(1).cast("bigint").alias("source_response_id"), F.lit("r").alias("run_id"),
                   F.lit(D).alias("requested_base_date"), F.lit(1).alias("page_no"),
                   "item_pos", *[f for f, _ in schemas.ITEM_FIELDS])
    t = items.typed_prices(df).orderBy("item_pos").collect()
    assert (t[0].base_date, t[0].price_change, t[0].close_price, t[0].change_rate) == (D, -150, 0, Decimal("-0.98"))
    assert (t[1].base_date, t[1].price_change, t[1].close_price, t[1].change_rate) == (None, None, None, None)
    assert (t[2].base_date, t[2].price_change, t[2].close_price, t[2].change_rate) == (None, None, None, None)
    assert (t[3].base_date, t[3].price_change, t[3].close_price, t[3].change_rate) == (None, None, None, Decimal("1000"))
    bad = {(r.item_pos, r.column) for r in items.cast_failures(df).collect()}
    assert bad == {(1, "base_date"), (1, "price_change"), (1, "close_price"), (1, "change_rate"),
                   (2, "change_rate"), (3, "base_date"), (3, "price_change"), (3, "close_price")}


def test_preview_and_triage(spark):
    # Made-up responses for the test, including a body echoing a request URL.
    long_body = "x" * 300
    rows = [
        (1, "r", D, 1, 100, TS, 5, True, None, None, None),
        (2, "r", D, 1, 100, TS, 5, False, 503, "text/html", "<html>key=SECRET</html>"),
        (3, "r", D, 1, 100, TS, 5, False, 200, "text/xml", "<response>\n\t<a/>  </response>"),
        (4, "r", D, 1, 100, TS, 5, False, 200, "text/plain", long_body),
        (5, "r", D, 1, 100, TS, 5, False, 200, "application/json", '{"response":{"header":{"resultCode":"99","resultMsg":"LIMIT"}}}'),
        (6, "r", D, 1, 100, TS, 5, False, 200, "application/json", None),
    ]
    out = {r.request_id: r for r in triage.response_triage(spark.createDataFrame(rows, schemas.FETCH_LOG)).collect()}
    assert [out[i].outcome for i in range(1, 7)] == ["timeout", "http_error", "non_json", "non_json", "api_error", "non_json"]
    assert out[2].preview is None and out[1].preview is None
    assert out[3].preview == "<response> <a/> </response>"
    assert out[4].preview == "x" * 200 + "..."
    assert out[5].result_code == "99"
    assert out[6].preview == ""


def test_whitespace_preview_expression(spark):
    df = spark.createDataFrame([("　a  b\x1c",)], "s string")
    assert df.select(one_line_preview(F.col("s"))).first()[0] == "a b"


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_approx_staging_stats_within_bounds(spark, dataset):
    from conftest import data_dir
    from quoteyard import jobs

    root = data_dir(dataset)
    exact = {r.base_date: r for r in jobs.staging_stats(spark, root).collect()}
    approx = {r.base_date: r for r in jobs.approx_staging_stats(spark, root).collect()}
    assert exact.keys() == approx.keys()
    for col_a, col_e in [("approx_unique_isins", "unique_isin_count"), ("approx_source_pages", "source_response_count")]:
        within5 = 0
        for d, e in exact.items():
            a, x = approx[d][col_a], e[col_e]
            assert approx[d].row_count == e.row_count
            if x <= 100:
                assert abs(a - x) <= 2
            assert abs(a - x) <= 0.10 * x + 2
            within5 += abs(a - x) <= 0.05 * x
        assert within5 >= 0.99 * len(exact)
