"""Backfill: publish every date of requested ranges in one job.

Each date's latest run and the audit of what it wrote decide its status; dates
after a range's first failing date are not run. The published dates are written as one audited
version and verified afterwards; a rerun skips dates whose visible version
already comes from the same run, so it resumes at the first unfinished date.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteyard.operators.item_checks import TransformStage
from quoteyard.plans import dates, publish
from quoteyard.plans.warehouse import Warehouse
from quoteyard.session import job_timestamp, shared_dir

log = logging.getLogger(__name__)


def run_backfill(wh: Warehouse, requests: DataFrame, quote_pages: DataFrame) -> DataFrame:
    """Publish and verify the requested ranges; one status row per request and date.

    The plan is made twice: from the gates, to know what to write, and again
    once the written dates are audited. A date that fails its audit stops its
    range, so the dates after it are not made visible, unless another range
    reaches them.
    """
    ts = job_timestamp()
    stage = TransformStage(quote_pages, processed_at=ts)
    shared_dir(wh.spark)
    outcomes = publish.run_outcomes(stage).checkpoint()
    latest = dates.latest_runs(stage.pages).checkpoint()

    def published(plan: DataFrame) -> DataFrame:
        chosen = plan.where(F.col("status") == "published")
        return chosen.select("base_date", "run_id", "expected_rows").dropDuplicates(["base_date"])

    winners = published(dates.backfill_plan(requests, latest, outcomes)).checkpoint()
    # Only the runs published here get receipts, and no other date is touched.
    own = outcomes.join(winners.select("base_date", "run_id"), ["base_date", "run_id"], "left_semi")
    settled = []

    def settle(audited: DataFrame) -> DataFrame:
        failed = audited.where(F.col("status") == "failed")
        rest = outcomes.join(failed, ["base_date", "run_id"], "left_anti").unionByName(failed)
        settled.append(dates.backfill_plan(requests, latest, rest).checkpoint())
        reached = settled[0].where(F.col("status").isin("published", "failed")).select("base_date", "run_id")
        return audited.join(reached, ["base_date", "run_id"], "left_semi")

    publish.publish(wh, quote_pages, winners=winners, job_ts=ts, stage=stage, outcomes=own, settle=settle)
    failed = publish.verify(wh).where(F.col("verification_status") == "failed").select("base_date").collect()
    if failed:
        log.warning("verification failed for %d published dates", len(failed))
    stage.release()
    return settled[0].select("request_id", "base_date", "status")
