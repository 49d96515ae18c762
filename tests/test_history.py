"""Price bars, instrument periods and page ranges on a few rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, duck_rows
from quoteyard import jobs, schemas
from quoteyard.operators import audits, history, mart, raw
from quoteyard.operators.item_checks import TransformStage

LOADED = dt.datetime(2024, 5, 1)


def quotes(spark, rows):
    """Staging rows from the given fields; the others get plain values."""
    plain = {f.name: 7 for f in schemas.STAGING.fields} | {
        "short_code": "QZ001A", "isin_code": "QZ0QZ001A001", "item_name": "Maple", "market_category": "KOSPI",
        "change_rate": Decimal(1), "processed_at": LOADED,
    }
    return spark.createDataFrame([tuple((plain | row)[f.name] for f in schemas.STAGING.fields) for row in rows], schemas.STAGING)


def day(text):
    return dt.date.fromisoformat(text)


def test_bars_skip_halted_days_and_reach_over_gaps(spark):
    bar = lambda d, o, h, lo, c, v: {
        "base_date": day(d), "open_price": o, "high_price": h, "low_price": lo, "close_price": c, "trading_volume": v, "trading_value": -v
    }
    table = quotes(spark, [
        bar("2024-01-01", 0, 0, 0, 300, 0),  # Monday, halted
        bar("2024-01-03", 310, 330, 290, 301, 2**62),
        bar("2024-01-07", 305, 320, 280, 307, 2**62),  # Sunday
        bar("2024-02-01", 0, 0, 0, 0, 5),  # a week of one halted day, closed at 0
        bar("2024-03-01", 10, 12, 9, 11, 5),
    ])
    rows = {(r.period, r.period_start): r for r in history.period_bars(table).collect()}
    first = rows["week", day("2024-01-01")]
    assert first[3:8] == (3, 310, 330, 280, 307) and first.total_volume == 2**63 and first.total_value == -(2**63)
    assert first.change_rate is None
    halted = rows["week", day("2024-01-29")]
    assert halted[3:8] == (1, None, None, None, 0) and halted.change_rate == Decimal(-100)
    assert rows["week", day("2024-02-26")].change_rate is None
    assert {k[1] for k in rows if k[0] == "month"} == {day("2024-01-01"), day("2024-02-01"), day("2024-03-01")}


def test_bar_rates_are_exact(spark):
    cases = [(3, 4, "33.333333"), (200_000_000, 200_000_001, "0.000001"), (1, 9 * 10**18, "899999999999999999900"), (-8, 8, "-200")]
    for before, after, rate in cases:
        rows = [{"base_date": day(d), "close_price": c} for d, c in (("2024-01-01", before), ("2024-02-05", after))]
        found = history.period_bars(quotes(spark, rows)).where("period = 'month' and change_rate is not null").collect()
        assert [r.change_rate for r in found] == [Decimal(rate)]


def test_blank_names_end_no_period(spark):
    names = [("2024-01-01", " "), ("2024-01-02", "Maple"), ("2024-01-03", "\u00a0"), ("2024-01-09", " Maple"), ("2024-01-10", "Cedar"), ("2024-01-11", "Maple")]
    rows = [{"base_date": day(d), "item_name": n, "market_category": ["kospi ", "KOSPI"][i % 2]} for i, (d, n) in enumerate(names)]
    rows += [rows[1], {"base_date": day("2024-01-12"), "isin_code": "QZ0QZ002B001"}]
    found = history.instrument_history(quotes(spark, rows)).orderBy("isin_code", "valid_from").collect()
    assert [(r.valid_from.day, r.valid_to.day, r.quote_count, r.item_name, r.is_listed) for r in found] == [
        (1, 1, 1, None, False), (2, 9, 3, "Maple", False), (10, 10, 1, "Cedar", False), (11, 11, 1, "Maple", False), (12, 12, 1, "Maple", True)
    ]
    assert history.instrument_history(quotes(spark, [])).count() == history.period_bars(quotes(spark, [])).count() == 0


def test_a_huge_page_number_builds_no_huge_list(spark):
    page = {"run_id": "r", "requested_base_date": day("2024-01-01"), "result_code": "00"}
    rows = [page | {"response_id": i, "page_no": n} for i, n in enumerate((-1, 1, 2, 2, 2**31 - 1))]
    pages = spark.createDataFrame([tuple(r.get(c) for c in schemas.RAW.fieldNames()) for r in rows], schemas.RAW.simpleString())
    gaps = raw.page_gaps(pages)
    assert sorted((r.page_no, r.page_count) for r in gaps.where("page_count > 0").collect()) == [(-1, 1), (2, 2)]
    assert all(2 < r.page_no < 2**31 - 1 for r in gaps.where("page_count = 0").limit(2).collect())


def test_ranks_of_a_built_mart_pass_their_check(spark):
    tied = [{"base_date": day("2024-01-01"), "isin_code": f"QZ0QZ{i:03d}A001", "close_price": 7 + i % 5, "trading_volume": i % 4, "trading_value": i % 3} for i in range(200)]
    built = mart.daily_rankings(quotes(spark, tied)).orderBy(F.rand(3)).checkpoint()
    for rows_per_task in (1000, 7):
        assert audits.mart_rank_checks(built, rows_per_task).count() == 0
        wrong = built.withColumn("trading_volume_rank", F.col("trading_volume_rank") + (F.col("isin_code") == "QZ0QZ003A001").cast("int"))
        assert [(r.isin_code, r.stored, r.expected) for r in audits.mart_rank_checks(wrong, rows_per_task).collect()] == [("QZ0QZ003A001", 2, 1)]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "name, sql, keys",
    [
        ("adjusted_prices", history.ADJUSTED_PRICES_SQL, 2),
        ("price_indicators", history.PRICE_INDICATORS_SQL, 2),
        ("market_index", history.MARKET_INDEX_SQL, 2),
    ],
)
def test_figures_match_reference_sql_but_for_rounding(spark, dataset, name, sql, keys):
    columns, expected = duck_rows(data_dir(dataset), sql)
    found = {tuple(r[:keys]): r[keys:] for r in getattr(jobs, name)(spark, data_dir(dataset)).select(*columns).collect()}
    assert len(found) == len(expected)
    number = lambda values: [float("nan") if v is None else v for v in values]
    for row in expected:
        assert number(found[tuple(row[:keys])]) == pytest.approx(number(row[keys:]), rel=1e-9, abs=1e-12, nan_ok=True)


def test_a_split_scales_earlier_prices(spark):
    # Closes at 100, splits in two (the feed restates 50), misses a day, and splits again unseen.
    closes = [("2024-01-01", 100, None), ("2024-01-02", 55, 5), ("2024-01-04", 20, -7), ("2024-01-05", 22, 2)]
    rows = [{"base_date": day(d), "close_price": c, "price_change": m} for d, c, m in closes]
    other = [{"base_date": day(f"2024-01-0{i}"), "isin_code": "QZ0QZ002B001"} for i in range(1, 6)]
    found = history.adjusted_prices(quotes(spark, rows + other)).where("isin_code = 'QZ0QZ001A001'").orderBy("base_date").collect()
    assert [(r.adjustment, r.adjusted_close) for r in found] == [(0.5, 50), (1, 55), (1, 20), (1, 22)]


def test_versions_of_a_quote(spark):
    item = {
        "basDt": "20240102", "srtnCd": "QZ001A", "isinCd": "QZ0QZ001A001", "itmsNm": "Maple", "mrktCtg": "KOSPI", "vs": "1", "fltRt": "0.5",
        "mkp": "5", "hipr": "9", "lopr": "4", "trqu": "3", "trPrc": "20", "lstgStCnt": "100", "mrktTotAmt": "700",
    }
    # Closes by run: a repeat, a correction, two values at once, a faulty one, another date, and the first value again.
    runs = [["7"], ["7", "7"], ["8"], ["7", "8"], ["x"], ["9"], ["7"]]
    rows = []
    for i, closes in enumerate(runs):
        items = [item | {"clpr": c} | ({"basDt": "20240103"} if c == "9" else {}) for c in closes]
        payload = json.dumps({"response": {"header": {"resultCode": "00"}, "body": {"items": {"item": items}}}})
        rows.append((i, f"run-{i}", day("2024-01-02"), 1, 100, len(items), len(items), 200, "00", None, dt.datetime(2024, 1, 3 + i), payload))
    found = history.quote_versions(TransformStage(spark.createDataFrame(rows, schemas.RAW), keep=False).rows).orderBy("version").collect()
    assert [(r.version, r.valid_from.day, r.valid_to and r.valid_to.day, r.report_count, r.close_price) for r in found] == [
        (1, 3, 5, 2, 7), (2, 5, 9, 1, 8), (3, 9, None, 1, 7)
    ]
