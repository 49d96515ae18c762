"""Streaming jobs cut into several micro-batches and restarted end where the
batch jobs end."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from conftest import data_dir
from quoteyard import schemas
from quoteyard.operators.raw import distinct_pages, of_same_dates
from quoteyard.plans import ingest
from quoteyard.sources.tables import read_table
from quoteyard.streaming.ingest_stream import stream_ingest_runs
from quoteyard.streaming.raw_stream import stream_raw_append


def _split(df, ts_col, parts):
    cuts = sorted(r[0] for r in df.select(ts_col).distinct().collect())
    bounds = [cuts[len(cuts) * i // parts] for i in range(1, parts)]
    out, lo = [], None
    for b in bounds + [None]:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(ts_col) >= lo)
        if b is not None:
            cond = cond & (F.col(ts_col) < b)
        out.append(df.where(cond))
        lo = b
    return out


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_stream_ingest_with_restart_equals_batch(spark):
    root = data_dir("odd")
    log = read_table(spark, root, "fetch_log")
    stored = distinct_pages(read_table(spark, root, "quote_pages"))
    landing, out = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="stream-ingest-")
    parts = _split(log, "requested_at", 3)
    for i, p in enumerate(parts[:2]):
        p.coalesce(1).write.parquet(os.path.join(landing, f"part{i}"))
    ckpt = os.path.join(out, "checkpoint")
    stream_ingest_runs(spark, landing + "/*", stored, out, ckpt, max_files_per_trigger=1)
    parts[2].coalesce(1).write.parquet(os.path.join(landing, "part2"))
    streamed = stream_ingest_runs(spark, landing + "/*", stored, out, ckpt, max_files_per_trigger=1)
    batch, _ = ingest.ingest(spark, log, stored, tempfile.mkdtemp(prefix="batch-ingest-"))
    cols = ingest.RECEIPT_COLUMNS
    assert _rows(streamed, cols) == _rows(batch, cols)


def test_stream_raw_append_with_restart_stores_each_key_once(spark):
    root = data_dir("odd")
    pages = read_table(spark, root, "quote_pages")
    landing, out = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="stream-raw-")
    parts = _split(pages, "collected_at", 3)
    for i, p in enumerate(parts):
        p.coalesce(1).write.parquet(os.path.join(landing, f"part{i}"))
    raw_path, ckpt = os.path.join(out, "raw"), os.path.join(out, "checkpoint")
    stream_raw_append(spark, landing + "/*", raw_path, ckpt, max_files_per_trigger=1)
    # Replaying every file again under a new checkpoint stores nothing new.
    table = stream_raw_append(spark, landing + "/*", raw_path, os.path.join(out, "checkpoint2"))
    keys = table.groupBy(*schemas.RAW_KEY).count()
    assert keys.where(F.col("count") > 1).count() == 0
    assert table.count() == pages.select(*schemas.RAW_KEY).distinct().count()


def test_a_run_stopped_between_its_pages_is_kept_in_the_end(spark):
    from test_collection import recorded_log

    log = recorded_log(spark).where("run_id = 'second'")
    stored = spark.createDataFrame([], schemas.RAW)
    for cut in (1, 2):
        landing, out = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="stream-cut-")
        seen = []
        for name, part in (("a", log.where(F.col("page_no") <= cut)), ("b", log.where(F.col("page_no") > cut))):
            part.coalesce(1).write.parquet(os.path.join(landing, name))
            receipts = stream_ingest_runs(spark, landing + "/*", stored, out, os.path.join(out, "checkpoint"))
            seen.append([(r.status, r.raw_page_count) for r in receipts.collect()])
        assert seen == [[("failed", 0)], [("kept", 3)]]


def test_arriving_pages_are_compared_with_their_own_dates_only(spark, tmp_path):
    stored = distinct_pages(read_table(spark, data_dir("sf0.001"), "quote_pages"))
    stored.coalesce(1).write.partitionBy("requested_base_date").parquet(str(tmp_path / "raw"))
    first = stored.agg(F.min("requested_base_date")).first()[0]
    arriving = stored.where(F.col("requested_base_date") == first)
    read = of_same_dates(spark.read.schema(schemas.RAW).parquet(str(tmp_path / "raw")), arriving)
    files = {r[0] for r in read.select(F.input_file_name()).distinct().collect()}
    assert len(files) == 1 and f"requested_base_date={first}" in files.pop()
    plan = read._jdf.queryExecution().executedPlan().toString()
    assert "requested_base_date" in plan.split("PartitionFilters: ")[1].split("PushedFilters")[0]
    assert of_same_dates(stored, stored.limit(0)).count() == 0
