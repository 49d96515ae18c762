"""Collection, publishing and date jobs equal a plain-Python evaluation of
their rules on the small and the odd tables."""

from __future__ import annotations

import pytest

import bruteforce as bf
from conftest import canon, data_dir
from quoteyard import jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request):
    root = data_dir(request.param)
    return root, bf.read(root, "quote_pages")


def _rows(df, cols):
    return canon([tuple(r) for r in df.select(*cols).collect()])


def test_response_triage(spark, case):
    root, _ = case
    cols = ["request_id", "run_id", "base_date", "page_no", "outcome", "http_status", "result_code", "preview"]
    assert _rows(jobs.response_triage(spark, root), cols) == canon(bf.response_triage(bf.read(root, "fetch_log")))


def test_raw_envelope(spark, case):
    root, _ = case
    cols = ["run_id", "requested_base_date", "page_no", "requested_num_of_rows", "response_total_count",
            "returned_item_count", "http_status", "result_code", "result_message", "payload"]
    df = jobs.raw_envelope(spark, root)
    assert _rows(df, cols) == canon(bf.raw_envelope(bf.read(root, "fetch_log")))
    ids = df.select("run_id", "requested_base_date", "page_no", "response_id", "collected_at").collect()
    assert len({r["response_id"] for r in ids}) == len({(r[0], r[1], r[2]) for r in ids})
    per_run = {}
    for r in ids:
        per_run.setdefault(r["run_id"], set()).add(r["collected_at"])
    assert all(len(v) == 1 for v in per_run.values())


def test_ingest_runs(spark, case):
    root, _ = case
    cols = ["run_id", "base_date", "status", "failure", "raw_page_count", "raw_item_count"]
    assert _rows(jobs.ingest_runs(spark, root), cols) == canon(bf.ingest_runs(bf.read(root, "fetch_log")))


def test_stream_ingest_runs_equals_batch(spark, case):
    root, _ = case
    cols = ["run_id", "base_date", "status", "failure", "raw_page_count", "raw_item_count"]
    assert _rows(jobs.stream_ingest_runs(spark, root), cols) == canon(bf.ingest_runs(bf.read(root, "fetch_log")))


def test_skip_empty_source(spark, case):
    root, pages = case
    cols = ["run_id", "base_date", "status", "staging_row_count", "mart_row_count"]
    assert _rows(jobs.skip_empty_source(spark, root), cols) == canon(bf.skip_empty_source(pages))


def test_recollect_dates(spark, case):
    root, pages = case
    assert _rows(jobs.recollect_dates(spark, root), ["base_date", "run_id", "failed_check"]) == canon(
        bf.recollect_dates(pages)
    )


def test_staging_load_check(spark, case):
    root, pages = case
    cols = ["run_id", "base_date", "rule", "expected", "actual", "error_class"]
    expected = canon(bf.staging_load_check(pages, bf.read(root, "stock_prices")))
    assert _rows(jobs.staging_load_check(spark, root), cols) == expected


def test_staging_load(spark, case):
    root, pages = case
    assert _rows(jobs.staging_load(spark, root), ["run_id", "base_date", "loaded_rows"]) == canon(bf.staging_load(pages))


def test_snapshot_replace(spark, case):
    root, pages = case
    expected = canon(bf.snapshot_replace(pages, bf.read(root, "stock_prices")))
    assert _rows(jobs.snapshot_replace(spark, root), bf.STAGING_COLS) == expected


def test_backfill(spark, case):
    root, pages = case
    expected = canon(bf.backfill(bf.read(root, "run_requests"), pages))
    assert _rows(jobs.backfill(spark, root), ["request_id", "base_date", "status"]) == expected


def test_backfill_ranges(spark, case):
    root, pages = case
    expected = canon(bf.backfill_ranges(pages, bf.read(root, "stock_prices"), bf.read(root, "published_rankings")))
    assert _rows(jobs.backfill_ranges(spark, root), ["start_date", "end_date", "action", "date_count"]) == expected


def test_verify_snapshot(spark, case):
    root, pages = case
    cols = ["run_id", "base_date", "status", "verification_status", "key_mismatch_count"]
    assert _rows(jobs.verify_snapshot(spark, root), cols) == canon(bf.verify_snapshot(pages))


def test_incremental_publish_equals_batch(spark, case):
    root, pages = case
    cols = ["run_id", "base_date", "status", "error_class", "staging_row_count", "mart_row_count"]
    assert _rows(jobs.incremental_publish(spark, root), cols) == canon(bf.publish_outcomes(pages))
