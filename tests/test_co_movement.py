"""Correlated returns: blocks of instruments against a comparison of all pairs. Prices are made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import numpy as np
import pytest

from quoteyard.operators import co_movement

SCHEMA = "base_date date, isin_code string, close_price long, price_change long, processed_at timestamp"


def quotes(instruments: int, dates: int) -> list[tuple]:
    rng = random.Random(2)
    rows = []
    for day in range(dates):
        date, market = dt.date(2024, 1, 1) + dt.timedelta(day), rng.randint(-40, 40)
        for i in range(instruments):
            if rng.random() < 0.1:
                continue
            change = None if rng.random() < 0.05 else 7 if i == 0 else market * (i % 3) + rng.randint(-20, 20)
            close = 1007 if i == 0 else 5 if rng.random() < 0.02 else 1000 + i
            rows.append((date, f"Q{i:03}", close, change, dt.datetime(2024, 6, 1)))
    # The last two always move alike, whatever their prices.
    return rows + [(r[0], f"T{k}", r[2] * k, r[3] and r[3] * k, r[4]) for r in rows if r[1] == "Q001" for k in (2, 3)]


def all_pairs(rows: list[tuple], n: int, min_dates: int) -> set[tuple]:
    series: dict[str, dict] = {}
    for date, isin, close, change, _ in rows:
        if change is not None and close - change > 0:
            series.setdefault(isin, {})[date] = change / (close - change)
    found = set()
    for isin, own in series.items():
        partners = []
        for partner, other in series.items():
            common = sorted(own.keys() & other.keys())
            a, b = [own[d] for d in common], [other[d] for d in common]
            if partner != isin and len(common) >= min_dates and len(set(a)) > 1 and len(set(b)) > 1:
                partners.append((-round(float(np.corrcoef(a, b)[0, 1]), 6), partner, len(common)))
        found |= {(isin, i, p, Decimal(f"{-c:.6f}"), count) for i, (c, p, count) in enumerate(sorted(partners)[:n], 1)}
    return found


@pytest.mark.parametrize("block", [512, 5])
def test_blocks_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(co_movement, "BLOCK", block)
    rows = quotes(20, 40)
    found = co_movement.co_movers(spark.createDataFrame(rows + rows[:9], SCHEMA), n=4, min_dates=25).collect()
    assert {tuple(r) for r in found} == all_pairs(rows, 4, 25)
    assert len(found) == 4 * 21  # all but the one that never varies
    assert ("T2", 1, "Q001", Decimal(1)) in {tuple(r)[:4] for r in found}


def test_no_quotes(spark):
    assert co_movement.co_movers(spark.createDataFrame([], SCHEMA)).collect() == []
