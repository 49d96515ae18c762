"""Intraday metrics of a daily quote, as exact column arithmetic."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from quoteyard import schemas


def intraday_change(open_price: Column, close_price: Column) -> Column:
    """Close minus open, in whole currency units (not the feed's change field)."""
    return close_price - open_price


def intraday_rate(open_price: Column, close_price: Column) -> Column:
    """(close - open) * 100 / open in percent, rounded to 6 places half away
    from zero; null when open is 0 or the rate does not fit decimal(18,6).

    The rate is counted in whole millionths, half the divisor added before a
    whole-number division, since a decimal quotient would be rounded twice.
    """
    opened = open_price.cast("decimal(20,0)")
    size, moved = F.abs(opened), F.abs(close_price.cast("decimal(20,0)") - opened)
    millionths = F.call_function("div", moved * F.lit(200_000_000) + size, size * F.lit(2))
    sign = F.when((close_price < open_price) != (open_price < 0), F.lit(-1)).otherwise(F.lit(1))
    rate = (millionths * sign * F.lit(Decimal("0.000001"))).try_cast(schemas.RATE)
    return F.when(moved < size * F.lit(10**10), rate)


def change_rate(previous: Column, current: Column) -> Column:
    """(current - previous) * 100 / previous in percent as decimal(38,6), rounded
    half away from zero; null when previous is null or 0.

    What is divided is first made a multiple of the divisor, so that the
    quotient is whole and nothing is rounded twice.
    """
    before = previous.cast("decimal(19,0)")
    size, moved = F.abs(before), F.abs(current.cast("decimal(19,0)") - before)
    halves, divisor = (moved * F.lit(200_000_000) + size).cast("decimal(30,0)"), (size * F.lit(2)).cast("decimal(20,0)")
    millionths = ((halves - halves % divisor) / divisor).cast("decimal(30,0)")
    sign = F.when((current < previous) != (previous < 0), F.lit(-1)).otherwise(F.lit(1))
    return F.when(previous != 0, (millionths * sign * F.lit(Decimal("0.000001"))).cast("decimal(38,6)"))


def movement_direction(open_price: Column, close_price: Column) -> Column:
    """'UP', 'DOWN' or 'FLAT' from the prices (never from the rounded rate)."""
    return (
        F.when(close_price > open_price, F.lit("UP"))
        .when(close_price < open_price, F.lit("DOWN"))
        .otherwise(F.lit("FLAT"))
    )


def rate_micros(rate: Column) -> Column:
    """A decimal(18,6) rate as a whole number of millionths (exact, bigint)."""
    return (rate * F.lit(1000000)).cast("bigint")
