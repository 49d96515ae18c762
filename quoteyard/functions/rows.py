"""Row expansion helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Longest array that a range of numbers is expanded through.
_BLOCK = 1 << 16


def expand(values: Column, name: str) -> Column:
    """One output row per array element, the element in column ``name``.

    Written as ``inline`` over an array of one-field structs: with a rule
    array computed from many VARIANT lookups in the same projection, this
    plans an order of magnitude faster than ``explode`` on Spark 4.1.
    """
    return F.inline(F.transform(values, lambda x: F.struct(x.alias(name))))


def expand_range(df: DataFrame, first: Column, last: Column, name: str) -> DataFrame:
    """One row per whole number from ``first`` to ``last`` (int), the number in
    column ``name``; no row when ``last`` is smaller or a bound is null.

    Numbers are expanded in blocks that are dealt to all tasks, so a range of
    billions of them is neither an array nor held by one task.
    """
    begin, end = first.cast("bigint"), last.cast("bigint")
    blocks = F.sequence(F.lit(0).cast("bigint"), F.when(end >= begin, F.call_function("div", end - begin, F.lit(_BLOCK))))
    start = F.col("_begin") + F.col("_block") * _BLOCK
    within = F.sequence(start, F.least(F.col("_end"), start + (_BLOCK - 1))).cast("array<int>")
    spread = df.select("*", begin.alias("_begin"), end.alias("_end"), F.explode(blocks).alias("_block"))
    return spread.hint("rebalance").select(*df.columns, F.explode(within).alias(name))
