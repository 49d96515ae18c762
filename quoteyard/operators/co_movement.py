"""Which instruments move together: correlations of daily returns.

Every pair of instruments is compared, but pairs never become rows. Instruments
with enough returns are dealt to blocks, each pair of blocks is one task, and a
task gets the correlations of all its pairs from a few matrix products. It returns
the best partners of each instrument alone. A task holds two blocks of series, each
as long as the calendar at most.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteyard.operators.mart import CURRENT_STAGING_SQL, current_snapshot
from quoteyard.session import shared_dir

# Instruments in a block, about.
BLOCK = 512
# Below this share of its square sum a variance has lost digits, and the pair is computed again from its returns.
LEAST_SPREAD = 1e-3
MILLION = 1_000_000
_NONE = -2 * MILLION


def _series(rows: pd.DataFrame, days: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A line of returns for each instrument, and where it has one."""
    values, known = np.zeros((2, len(rows), len(days)))
    for line, mask, own, returns in zip(values, known, rows["days"], rows["returns"]):
        at = np.searchsorted(days, own)
        line[at], mask[at] = returns, 1
    return values, known


def _correlation(one: np.ndarray, other: np.ndarray) -> float:
    """The correlation of two series; NaN if either does not vary."""
    if one.min() == one.max() or other.min() == other.max():
        return math.nan
    one, other = one - one.mean(), other - other.mean()
    return float(one @ other / math.sqrt((one @ one) * (other @ other)))


def correlate(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray], min_dates: int) -> tuple[np.ndarray, np.ndarray]:
    """Correlations of all series of two blocks over their common dates, in millionths, and the numbers of these dates.

    Pairs with fewer common dates, or where a series does not vary on them, have a value below all others.
    """

    def centred(values: np.ndarray, known: np.ndarray) -> np.ndarray:
        return (values - (values.sum(axis=1) / known.sum(axis=1))[:, None]) * known

    (a, in_a), (b, in_b) = one, other
    x, y = centred(a, in_a), centred(b, in_b)
    dates = in_a @ in_b.T
    sum_x, sum_y = x @ in_b.T, in_a @ y.T
    squares_x, squares_y = dates * (x**2 @ in_b.T), dates * (in_a @ (y**2).T)
    spread_x, spread_y = squares_x - sum_x**2, squares_y - sum_y**2
    enough = dates >= min_dates
    clear = enough & (spread_x > LEAST_SPREAD * squares_x) & (spread_y > LEAST_SPREAD * squares_y)
    found = np.full(dates.shape, math.nan)
    found[clear] = (dates * (x @ y.T) - sum_x * sum_y)[clear] / np.sqrt(spread_x[clear] * spread_y[clear])
    for i, j in np.argwhere(enough & ~clear):
        common = (in_a[i] * in_b[j]) > 0
        found[i, j] = _correlation(a[i, common], b[j, common])
    rounded = np.sign(found) * np.floor(np.minimum(np.abs(found), 1) * MILLION + 0.5)
    return np.where(np.isnan(rounded), _NONE, rounded).astype(np.int64), dates.astype(np.int64)


def _best(names: np.ndarray, partners: np.ndarray, millionths: np.ndarray, dates: np.ndarray, n: int) -> pd.DataFrame:
    """The n partners of greatest correlation of each line; partners are in order of their names, which decides ties."""
    order = np.argsort(-millionths, axis=1, kind="stable")[:, :n]
    lines = np.repeat(np.arange(len(names)), order.shape[1])
    order = order.ravel()
    real = millionths[lines, order] != _NONE
    lines, order = lines[real], order[real]
    return pd.DataFrame(
        {"isin_code": names[lines], "partner_isin_code": partners[order], "millionths": millionths[lines, order], "common_dates": dates[lines, order]}
    )


def co_movers(stock_prices: DataFrame, n: int = 10, min_dates: int = 60) -> DataFrame:
    """For each instrument the ``n`` others whose daily returns correlate most with its own.

    A return is the price change over the close before it, and is missing where
    that close is not above 0. A pair counts if both have a return on at least
    ``min_dates`` common dates and both vary there. Of equal correlations the
    smaller partner code comes first. Instruments without such a pair have no row.
    """
    shared_dir(stock_prices.sparkSession)
    before = F.col("close_price") - F.col("price_change")
    quotes = current_snapshot(stock_prices, columns=["close_price", "price_change"]).where(before > 0)
    returns = quotes.select("isin_code", F.unix_date("base_date").alias("day"), (F.col("price_change") / before).cast("double").alias("return"))
    varied = (F.count(F.lit(1)) >= max(min_dates, 2)) & (F.min("return") < F.max("return"))
    whole = returns.groupBy("isin_code").agg(F.sort_array(F.collect_list(F.struct("day", "return"))).alias("quotes"), varied.alias("varied"))
    series = whole.where("varied").select("isin_code", F.col("quotes.day").alias("days"), F.col("quotes.return").alias("returns")).checkpoint()
    blocks = math.ceil(series.count() / BLOCK) or 1

    def compare(key: tuple[int, int], rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("isin_code")
        days = np.unique(np.concatenate(rows["days"].to_numpy()))
        sides = [rows[rows["block"] == block] for block in key]
        names = [side["isin_code"].to_numpy() for side in sides]
        if not len(names[0]) or not len(names[1]):
            return pd.DataFrame(columns=["isin_code", "partner_isin_code", "millionths", "common_dates"])
        one = _series(sides[0], days)
        if key[0] == key[1]:
            found, dates = correlate(one, one, min_dates)
            # Both sides of a pair take the value above the diagonal.
            found = np.triu(found, 1) + np.triu(found, 1).T
            np.fill_diagonal(found, _NONE)
            return _best(*names, found, dates, n)
        found, dates = correlate(one, _series(sides[1], days), min_dates)
        return pd.concat([_best(*names, found, dates, n), _best(*reversed(names), found.T, dates.T, n)])

    block = F.pmod(F.xxhash64("isin_code"), F.lit(blocks)).cast("int")
    dealt = series.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    pairs = dealt.groupBy(F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    best = pairs.applyInPandas(compare, "isin_code string, partner_isin_code string, millionths long, common_dates long")
    order = Window.partitionBy("isin_code").orderBy(F.desc("millionths"), "partner_isin_code")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    correlation = (F.col("millionths") / MILLION).cast("decimal(7,6)").alias("correlation")
    return ranked.select("isin_code", "rank", "partner_isin_code", correlation, "common_dates")


CO_MOVERS_SQL = (
    "WITH "
    + CURRENT_STAGING_SQL
    + """,
r AS (SELECT isin_code, base_date, price_change / (close_price - price_change) AS ret FROM current_staging
      WHERE close_price - price_change > 0),
pairs AS (SELECT a.isin_code, b.isin_code AS partner_isin_code, count(*) AS common_dates,
                 CAST(round(corr(a.ret, b.ret), 6) AS DECIMAL(7,6)) AS correlation
          FROM r a JOIN r b ON a.base_date = b.base_date AND a.isin_code <> b.isin_code
          GROUP BY ALL HAVING count(*) >= 60 AND min(a.ret) < max(a.ret) AND min(b.ret) < max(b.ret)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY isin_code ORDER BY correlation DESC, partner_isin_code) AS rank FROM pairs)
SELECT isin_code, rank, partner_isin_code, correlation, common_dates FROM ranked WHERE rank <= 10"""
)
