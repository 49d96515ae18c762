"""Distributed paged fetch and the scheduled daily job, over a recorded
transport built by the test (responses are made up for the test)."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

from pyspark.sql import functions as F

from quoteyard import schemas
from quoteyard.operators.raw import page_gaps
from quoteyard.plans import daily, ingest
from quoteyard.plans.warehouse import Warehouse
from quoteyard.sources.tables import read_table
from quoteyard.sources.transport import RecordedTransport
from conftest import data_dir

D = dt.date(2025, 1, 6)
T0 = dt.datetime(2025, 1, 7, 10, 0, 0)


def item(i):
    code = f"{i:06d}"
    return {"basDt": "20250106", "srtnCd": code, "isinCd": f"QZ7{code}00{i % 10}", "itmsNm": f"Item {i}",
            "mrktCtg": "MAIN", "clpr": str(100 + i), "vs": "1", "fltRt": "0.50", "mkp": "100", "hipr": str(110 + i),
            "lopr": "90", "trqu": str(1000 + i), "trPrc": str(100000 + i), "lstgStCnt": "1000", "mrktTotAmt": "100000"}


def body(page_no, total, size):
    items = [item(i) for i in range((page_no - 1) * size, min(page_no * size, total))]
    return json.dumps({"response": {"header": {"resultCode": "00", "resultMsg": "NORMAL SERVICE."},
                                    "body": {"items": {"item": items}, "numOfRows": size, "pageNo": page_no,
                                             "totalCount": total}}})


def recorded_log(spark):
    """Run 'first' times out on page 2; run 'second' (later) succeeds."""
    rows, rid = [], 1
    for run, start, pages in [("first", T0, {1: "ok", 2: "timeout"}), ("second", T0 + dt.timedelta(hours=1), {1: "ok", 2: "ok", 3: "ok"})]:
        for p, kind in pages.items():
            ok = kind == "ok"
            rows.append((rid, run, D, p, 10, start + dt.timedelta(seconds=p), 5, not ok, 200 if ok else None,
                         "application/json" if ok else None, body(p, 25, 10) if ok else None))
            rid += 1
    return spark.createDataFrame(rows, schemas.FETCH_LOG)


def test_paged_fetch_sizes_from_page_one(spark):
    dates = spark.createDataFrame([(D, 10)], "base_date date, page_size int")
    got = ingest.paged_fetch(dates, RecordedTransport(recorded_log(spark), attempt=2), job_id="job").collect()
    assert sorted(r.page_no for r in got) == [1, 2, 3]
    assert {r.run_id for r in got} == {"job-20250106"}
    assert all(not r.timed_out for r in got)
    receipts, pages = ingest.judge_runs(ingest.paged_fetch(dates, RecordedTransport(recorded_log(spark), 2), "job"))
    assert [(r.status, r.raw_page_count, r.raw_item_count) for r in receipts.collect()] == [("kept", 3, 25)]


def test_daily_run_retries_as_a_new_run(spark):
    requests = spark.createDataFrame([(1, T0, None, D, None, 10, None)], schemas.RUN_REQUESTS)
    empty_raw = spark.createDataFrame([], schemas.RAW)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-daily-"))
    log = recorded_log(spark)
    out = daily.daily_run(spark, wh, requests, empty_raw, lambda a: RecordedTransport(log, a)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.resolution, r.attempts, r.collection_status, r.publish_status, r.verification_status) == (
        "explicit", 2, "kept", "published", "verified")
    staged = wh.staging().where(F.col("base_date") == D)
    assert staged.count() == 25 and wh.mart().where(F.col("base_date") == D).count() == 25


def test_page_zero_is_reported(spark):
    pages = read_table(spark, data_dir("sf0.001"), "quote_pages").where("result_code = '00'").limit(1)
    odd = pages.withColumns({"page_no": F.lit(0), "run_id": F.lit("made-up-run")})
    assert [(r.page_no, r.page_count) for r in page_gaps(odd).collect()] == [(0, 1)]
