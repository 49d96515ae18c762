"""The JSON-parsing queries equal a plain-Python evaluation of their rules
on the small and the odd tables."""

from __future__ import annotations

import pytest

import bruteforce as bf
from conftest import canon, data_dir
from quoteyard import jobs

DATASETS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=DATASETS)
def case(request):
    root = data_dir(request.param)
    return root, bf.read(root, "quote_pages")


def _rows(df, cols):
    return canon([tuple(r) for r in df.select(*cols).collect()])


def test_explode_items(spark, case):
    root, pages = case
    cols = ["source_response_id", "run_id", "requested_base_date", "page_no", "item_pos"] + [f for f, _ in bf.FIELDS]
    expected = canon([tuple(r[c] for c in cols) for r in bf.explode_items(pages)])
    assert _rows(jobs.explode_items(spark, root), cols) == expected


def test_typed_prices(spark, case):
    root, pages = case
    cols = ["source_response_id", "item_pos"] + [c for _, c in bf.FIELDS]
    expected = canon([tuple(r[c] for c in cols) for r in bf.typed(bf.explode_items(pages))])
    assert _rows(jobs.typed_prices(spark, root), cols) == expected


def test_cast_failures(spark, case):
    root, pages = case
    cols = ["source_response_id", "item_pos", "run_id", "base_date", "column", "value", "error_class"]
    assert _rows(jobs.cast_failures(spark, root), cols) == canon(bf.cast_failures(bf.explode_items(pages)))


def test_required_fields(spark, case):
    root, pages = case
    cols = ["run_id", "base_date", "source_response_id", "item_pos", "column", "error_class"]
    expected = canon(bf.required_fields(bf.typed(bf.explode_items(pages))))
    assert _rows(jobs.required_fields(spark, root), cols) == expected


def test_duplicate_keys(spark, case):
    root, pages = case
    cols = ["run_id", "requested_base_date", "base_date", "isin_code", "occurrences", "error_class"]
    expected = canon(bf.duplicate_keys(bf.typed(bf.explode_items(pages))))
    assert _rows(jobs.duplicate_keys(spark, root), cols) == expected


def test_value_ranges(spark, case):
    root, pages = case
    cols = ["run_id", "base_date", "source_response_id", "item_pos", "rule", "error_class"]
    expected = canon(bf.value_ranges(bf.typed(bf.explode_items(pages))))
    assert _rows(jobs.value_ranges(spark, root), cols) == expected


def test_code_formats(spark, case):
    root, pages = case
    cols = ["run_id", "base_date", "source_response_id", "item_pos", "rule", "value", "error_class"]
    expected = canon(bf.code_formats(bf.typed(bf.explode_items(pages))))
    assert _rows(jobs.code_formats(spark, root), cols) == expected


def test_batch_date_check(spark, case):
    root, pages = case
    cols = ["run_id", "base_date", "rule", "error_class", "dates"]
    expected = canon(bf.batch_date_check(pages, bf.typed(bf.explode_items(pages))))
    assert _rows(jobs.batch_date_check(spark, root), cols) == expected


def test_item_count_check(spark, case):
    root, pages = case
    cols = ["run_id", "base_date", "rule", "error_class", "expected", "actual"]
    expected = canon(bf.item_count_check(pages, bf.explode_items(pages)))
    assert _rows(jobs.item_count_check(spark, root), cols) == expected


def test_raw_page_checks(spark, case):
    root, pages = case
    cols = ["response_id", "run_id", "base_date", "page_no", "rule", "error_class"]
    assert _rows(jobs.raw_page_checks(spark, root), cols) == canon(bf.raw_page_checks(pages))


def test_raw_batch_checks(spark, case):
    root, pages = case
    cols = ["run_id", "base_date", "rule", "error_class"]
    assert _rows(jobs.raw_batch_checks(spark, root), cols) == canon(bf.raw_batch_checks(pages))


def test_raw_quality_report(spark, case):
    root, pages = case
    cols = ["run_id", "base_date", "status", "error_class", "violation_count", "rules"]
    assert _rows(jobs.raw_quality_report(spark, root), cols) == canon(bf.raw_quality_report(pages))


def test_transform_runs(spark, case):
    root, pages = case
    cols = ["run_id", "base_date", "status", "first_check", "error_class", "raw_item_count", "item_count"]
    assert _rows(jobs.transform_runs(spark, root), cols) == canon(bf.transform_runs(pages))


def test_publish_snapshot_outcomes(spark, case):
    root, pages = case
    cols = ["run_id", "base_date", "status", "error_class", "staging_row_count", "mart_row_count"]
    assert _rows(jobs.publish_snapshot(spark, root), cols) == canon(bf.publish_outcomes(pages))
