"""Publishing scenarios: snapshots replace whole dates, failures and
interrupted writes change nothing, reruns publish nothing twice, and the
streaming publish ends in the same tables as the batch job."""

from __future__ import annotations

import datetime as dt
import functools
import json
import os
import tempfile

from pyspark.sql import functions as F

from conftest import data_dir
from quoteyard import schemas
from quoteyard.operators import audits
from quoteyard.operators.item_checks import TransformStage
from quoteyard.operators.raw import distinct_pages
from quoteyard.plans import publish
from quoteyard.plans.backfill import run_backfill
from quoteyard.plans.warehouse import Warehouse, new_publish_id
from quoteyard.sources.tables import read_table
from quoteyard.streaming.publish_stream import incremental_publish

D = dt.date(2023, 6, 1)
T0 = dt.datetime(2023, 6, 2, 10, 0, 0)

def quote(code, name, opened, closed, volume):
    """A quote invented for these tests."""
    high, low = max(opened, closed), min(opened, closed)
    fields = {"basDt": "20230601", "srtnCd": code, "isinCd": f"QZ0{code}001", "itmsNm": name, "mrktCtg": "KOSDAQ", "clpr": closed,
              "vs": 25, "fltRt": "0.5", "mkp": opened, "hipr": high if opened else 0, "lopr": low if opened else 0, "trqu": volume,
              "trPrc": volume * closed, "lstgStCnt": 4000000, "mrktTotAmt": 4000000 * closed}
    return {k: str(v) for k, v in fields.items()}


A = quote("QZ001A", "Maple", 8000, 7900, 500)
B = quote("QZ002B", "Cedar", 2000, 2500, 9000)
C = quote("QZ003C", "Birch", 0, 640, 0)  # halted for the day


def run_pages(spark, run_id, items, collected_at, rid):
    payload = json.dumps({"response": {"header": {"resultCode": "00", "resultMsg": "NORMAL SERVICE."},
                                       "body": {"items": {"item": items}, "numOfRows": "100", "pageNo": "1",
                                                "totalCount": str(len(items))}}})
    row = (rid, run_id, D, 1, 100, len(items), len(items), 200, "00", "NORMAL SERVICE.", collected_at, payload)
    return spark.createDataFrame([row], schemas.RAW)


def fresh(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))


def isins(df):
    return sorted(r.isin_code for r in df.where(F.col("base_date") == D).collect())


def test_shrinking_snapshot(spark):
    wh = fresh(spark)
    publish.publish(wh, run_pages(spark, "run-1", [A, B, C], T0, 1))
    assert isins(wh.staging()) == isins(wh.mart()) == sorted(["QZ0QZ003C001", "QZ0QZ002B001", "QZ0QZ001A001"])
    publish.publish(wh, run_pages(spark, "run-2", [A, B], T0 + dt.timedelta(days=1), 2))
    assert isins(wh.staging()) == isins(wh.mart()) == sorted(["QZ0QZ002B001", "QZ0QZ001A001"])


def test_failed_republish_keeps_both_tables(spark):
    wh = fresh(spark)
    publish.publish(wh, run_pages(spark, "run-1", [A, B, C], T0, 1))
    bad = dict(A, srtnCd="!!!!!!")
    out = publish.publish(wh, run_pages(spark, "run-2", [bad, B, C], T0 + dt.timedelta(days=1), 2)).collect()
    assert [(r.status, r.error_class) for r in out] == [("failed", "DQ")]
    assert len(isins(wh.staging())) == len(isins(wh.mart())) == 3
    assert {r.short_code for r in wh.staging().collect()} == {"QZ001A", "QZ002B", "QZ003C"}


def test_interrupted_write_stays_invisible(spark):
    wh = fresh(spark)
    publish.publish(wh, run_pages(spark, "run-1", [A, B, C], T0, 1))
    rows = wh.staging().where(F.col("isin_code") == "QZ0QZ002B001")
    wh.write_versions(rows, wh.mart().where(F.col("isin_code") == "QZ0QZ002B001"), new_publish_id())
    # The writer stops here, before its pointer is committed.
    assert len(isins(wh.staging())) == len(isins(wh.mart())) == 3


def test_empty_source_keeps_snapshot(spark):
    wh = fresh(spark)
    publish.publish(wh, run_pages(spark, "run-1", [A, B, C], T0, 1))
    out = publish.publish(wh, run_pages(spark, "run-2", [], T0 + dt.timedelta(days=1), 2)).collect()
    assert [(r.status, r.staging_row_count) for r in out] == [("skipped_empty_source", 0)]
    assert len(isins(wh.staging())) == 3


def test_rerun_publishes_nothing_twice(spark):
    wh = fresh(spark)
    pages = run_pages(spark, "run-1", [A, B, C], T0, 1)
    publish.publish(wh, pages)
    n_log = wh.log().count()
    publish.publish(wh, pages)
    assert wh.log().count() == n_log
    assert {r.run_id for r in publish.verify(wh).collect() if r.verification_status == "verified"} == {"run-1"}


def _table_rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_stream_with_restart_equals_batch(spark):
    root = data_dir("odd")
    pages = read_table(spark, root, "quote_pages")
    landing = tempfile.mkdtemp(prefix="landing-")
    cut = sorted(r.collected_at for r in pages.select("collected_at").distinct().collect())
    bounds = [cut[len(cut) // 3], cut[2 * len(cut) // 3]]
    parts = [
        pages.where(F.col("collected_at") < bounds[0]),
        pages.where((F.col("collected_at") >= bounds[0]) & (F.col("collected_at") < bounds[1])),
        pages.where(F.col("collected_at") >= bounds[1]),
    ]
    stream_wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-stream-"), base_root=root)
    ckpt = os.path.join(stream_wh.root, "checkpoint")
    for i, part in enumerate(parts[:2]):
        part.coalesce(1).write.parquet(os.path.join(landing, f"part{i}"))
    incremental_publish(spark, landing + "/*", stream_wh, ckpt, max_files_per_trigger=1)
    # Restart with the same checkpoint once the last part has landed.
    parts[2].coalesce(1).write.parquet(os.path.join(landing, "part2"))
    streamed = incremental_publish(spark, landing + "/*", stream_wh, ckpt, max_files_per_trigger=1)

    batch_wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-batch-"), base_root=root)
    batched = publish.publish(batch_wh, distinct_pages(pages))
    cols = publish.OUTCOME_COLUMNS
    assert _table_rows(streamed, cols) == _table_rows(batched, cols)
    s_cols = [c for c in (f.name for f in schemas.STAGING.fields) if c != "processed_at"]
    m_cols = [c for c in (f.name for f in schemas.MART.fields) if c != "calculated_at"]
    assert _table_rows(stream_wh.staging(), s_cols) == _table_rows(batch_wh.staging(), s_cols)
    assert _table_rows(stream_wh.mart(), m_cols) == _table_rows(batch_wh.mart(), m_cols)


def paged_run(spark, run_id, items, size, collected_at, first_rid):
    """One run of ``items`` cut into pages of ``size``."""
    rows = []
    pages = [items[i:i + size] for i in range(0, len(items), size)] or [[]]
    for n, chunk in enumerate(pages, start=1):
        item = chunk[0] if len(chunk) == 1 else chunk
        payload = json.dumps({"response": {"header": {"resultCode": "00", "resultMsg": "NORMAL SERVICE."},
                                           "body": {"items": {"item": item}, "numOfRows": str(size),
                                                    "pageNo": str(n), "totalCount": str(len(items))}}})
        rows.append((first_rid + n, run_id, D, n, size, len(items), len(chunk), 200, "00", "NORMAL SERVICE.",
                     collected_at, payload))
    return spark.createDataFrame(rows, schemas.RAW)


def test_page_size_does_not_change_the_mart(spark):
    # Made-up quotes for the test: a small day with ties and a zero open.
    quotes = [A, B, C] + [quote(f"QZ1{i:02d}D", f"Willow {i}", 8000, 8000 + 40 * i, 1000 * (i % 3)) for i in range(7)]
    m_cols = [c for c in (f.name for f in schemas.MART.fields) if c != "calculated_at"]
    marts = []
    for size in (1, 3, 100):
        wh = fresh(spark)
        out = publish.publish(wh, paged_run(spark, f"run-{size}", quotes, size, T0, 1000 * size)).collect()
        assert [(r.status, r.staging_row_count) for r in out] == [("published", len(quotes))]
        marts.append(_table_rows(wh.mart().drop("calculated_at"), m_cols))
    assert marts[0] == marts[1] == marts[2]


def test_only_the_date_that_fails_its_audit_is_held_back(spark):
    # The made-up rate of the extreme quote does not fit its column.
    wh, next_day = fresh(spark), D + dt.timedelta(days=1)
    extreme = dict(quote("QZ900X", "Rowan", 1, 20_000_000_000, 5), basDt=next_day.strftime("%Y%m%d"))
    other = run_pages(spark, "run-2", [extreme], T0, 2).withColumn("requested_base_date", F.lit(next_day))
    out = publish.publish(wh, run_pages(spark, "run-1", [A, B, C], T0, 1).unionByName(other)).collect()
    assert {(r.run_id, r.status, r.staging_row_count) for r in out} == {("run-1", "published", 3), ("run-2", "failed", 0)}
    assert wh.staging().count() == wh.mart().count() == 3


def test_a_range_stops_at_the_date_that_fails_its_audit(spark):
    days = [D + dt.timedelta(days=i) for i in range(4)]
    pages = []
    for i, day in enumerate(days):
        # The made-up quote of the second day passes the gates, but its rate does not fit its column.
        own = quote("QZ900X", "Rowan", 1, 20_000_000_000, 5) if i == 1 else A
        run = run_pages(spark, f"run-{i}", [dict(own, basDt=day.strftime("%Y%m%d"))], T0 + dt.timedelta(days=i), i)
        pages.append(run.withColumn("requested_base_date", F.lit(day)))
    asked = [(1, days[0], days[2]), (2, days[3], days[3])]
    requests = spark.createDataFrame(asked, "request_id long, base_date date, end_date date")
    for _ in range(2):  # a second run resumes at the same date and publishes nothing twice
        wh = wh if _ else fresh(spark)
        found = run_backfill(wh, requests, functools.reduce(lambda a, b: a.unionByName(b), pages)).collect()
        assert sorted(tuple(r) for r in found) == [
            (1, days[0], "published"), (1, days[1], "failed"), (1, days[2], "not_run"), (2, days[3], "published")
        ]
        assert {r.base_date for r in wh.staging().collect()} == {r.base_date for r in wh.mart().collect()} == {days[0], days[3]}
        assert wh.log().count() == 2


def test_a_wrong_ranking_function_does_not_pass_the_audit(spark, monkeypatch):
    monkeypatch.setattr(F, "dense_rank", F.row_number)
    tied = [dict(A), dict(B, trqu=A["trqu"]), dict(C)]
    out = publish.publish(fresh(spark), run_pages(spark, "run-1", tied, T0, 1)).collect()
    assert [(r.status, r.error_class) for r in out] == [("failed", "DQ")]


def test_corrections_between_two_collections(spark):
    later = [dict(A, clpr=str(int(A["clpr"]) + 1)), B, quote("QZ800N", "Hazel", 500, 505, 7)]
    pages = run_pages(spark, "run-1", [A, B, C], T0, 1).unionByName(run_pages(spark, "run-2", later, T0 + dt.timedelta(days=9), 2))
    loads = publish.collected_loads(TransformStage(pages))
    found = {r.isin_code: r.change for r in audits.load_corrections(loads).collect()}
    assert found == {A["isinCd"]: "changed", C["isinCd"]: "removed", later[2]["isinCd"]: "added"}
