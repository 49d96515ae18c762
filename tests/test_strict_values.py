"""Texts that are almost JSON, numbers that almost fit, and rates at the edge of rounding.

The pages and prices are made up for the test.
"""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quoteyard import schemas
from quoteyard.functions import json as pj
from quoteyard.functions.metrics import intraday_rate
from quoteyard.functions.parse import parse_rate
from quoteyard.operators.items import explode_items
from quoteyard.operators.triage import response_triage

PAGE = '{"response":{"header":{"resultCode":"00"},"body":{"items":{"item":%s},"totalCount":1}}}'


def test_text_after_a_value_is_not_json(spark):
    texts = ['503 Service Unavailable', '{"a":1}}', '{"a":1}]', '{"a":1} {"b":2}', "1,2", "", " ", None,
             "{'a':1}", '{"a":1},0] tail', '{"a":1},1] tail', '["a"', "{a:1}"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert rows.where(pj.variant(F.col("t")).isNotNull()).count() == 0
    good = spark.createDataFrame([('{"a":1}\n',), ('"x"',), ("[1]",), ("12",)], "t string")
    assert good.where(pj.variant(F.col("t")).isNotNull()).count() == 4


def test_triage_of_a_page_with_other_text_after_it(spark):
    bodies = [PAGE % "[]", (PAGE % "[]") + "}", "503 Service Unavailable"]
    rows = [{"request_id": i, "run_id": "r", "page_no": i, "timed_out": False, "http_status": 200, "body": b} for i, b in enumerate(bodies)]
    log = spark.createDataFrame([tuple(r.get(c) for c in schemas.FETCH_LOG.fieldNames()) for r in rows], schemas.FETCH_LOG.simpleString())
    found = {r.request_id: r.outcome for r in response_triage(log).collect()}
    assert found == {0: "ok", 1: "non_json", 2: "non_json"}


@pytest.mark.parametrize(
    "item, codes",
    [
        ('[{"isinCd":"A"},{"isinCd":"B"}]', ["A", "B"]),
        (r'["{\"isinCd\":\"S\"}",{"isinCd":"A"},null,5]', [None, "A", None, None]),
        ('{"isinCd":"A"}', ["A"]),
        ("{}", []),
        ('""', []),
        ("null", []),
        ("7", []),
    ],
)
def test_items_of_every_shape(spark, item, codes):
    page = {"response_id": 1, "run_id": "r", "page_no": 1, "result_code": "00", "payload": PAGE % item}
    pages = spark.createDataFrame([tuple(page.get(c) for c in schemas.RAW.fieldNames())], schemas.RAW.simpleString())
    assert [r.isinCd for r in explode_items(pages).orderBy("item_pos").collect()] == codes
    assert explode_items(pages.withColumn("payload", F.concat("payload", F.lit(" x")))).count() == 0


def test_rates_that_do_not_fit_are_null(spark):
    cases = {
        "0.98": "0.98", "-1.50": "-1.5", "1e-6": "0.000001", "100e-8": "0.000001", "1.2300000000000000000000": "1.23",
        "0.98000000000000000001": None, "1e-19": None, "0.0000001": None, "1e12": None, "0e-30": "0", ".5": "0.5", "x": None,
    }
    rows = spark.createDataFrame([(t,) for t in cases], "t string").select("t", parse_rate(F.col("t")).alias("v")).collect()
    assert {r.t: r.v for r in rows} == {t: v and Decimal(v) for t, v in cases.items()}


def test_rate_is_rounded_once(spark):
    cases = {
        (2560, 2583): "0.898438", (512, 511): "-0.195313", (10**9, 10**9 + 1): "0", (100, 110): "10",
        (3000000001, 3000000016): "0", (-100, -110): "10", (-100, -90): "-10", (1, 20_000_000_000): None, (0, 5): None,
        (9 * 10**18, -9 * 10**18): "-200",
    }
    prices = spark.createDataFrame(list(cases), "o long, c long")
    found = {(r.o, r.c): r.v for r in prices.select("o", "c", intraday_rate(F.col("o"), F.col("c")).alias("v")).collect()}
    assert found == {k: v and Decimal(v) for k, v in cases.items()}
