"""Dense ranking within groups, exact at any group size.

``Window.partitionBy(date)`` puts a whole date into one task. That is the
fastest plan while a date holds a few million rows, but one hot date can hold
a tenth of a table. ``dense_rank_desc`` therefore has two plans:

* ``window``: one shuffle on the group columns and a sort per rank;
* ``bounded``: an exact dense rank whose every window partition holds at most
  2^21 rows, whatever the skew. A bigint key ``w`` is split into a 22-bit top
  part ``w >> 42``, a middle part ``w >> 21`` and the value itself. Distinct
  values are counted per middle prefix, those counts per top prefix, and
  prefix sums at each level give the number of distinct smaller keys, so a
  value's rank is its offset plus its position inside its own 2^21-wide
  prefix. All steps are ``groupBy`` (with map-side partial aggregation),
  equi-joins on high-cardinality keys and small windows.

``plan="auto"`` measures the largest group (one aggregate over the group
columns only) and switches to ``bounded`` above ``max_window_rows``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest group ranked with a plain window before switching to the bounded plan.
DEFAULT_MAX_WINDOW_ROWS = 4_000_000

_TOP_SHIFT = 42
_MID_SHIFT = 21


def largest_group_rows(df: DataFrame, group_cols: list[str]) -> int:
    """Row count of the largest group (0 for an empty input)."""
    row = df.groupBy(*group_cols).count().agg(F.max("count").alias("m")).first()
    return int(row["m"] or 0) if row else 0


def choose_plan(df: DataFrame, group_cols: list[str], plan: str, max_window_rows: int) -> str:
    if plan != "auto":
        return plan
    return "window" if largest_group_rows(df, group_cols) <= max_window_rows else "bounded"


def dense_rank_desc(
    df: DataFrame,
    group_cols: list[str],
    key: Column,
    out_col: str,
    plan: str = "auto",
    max_window_rows: int = DEFAULT_MAX_WINDOW_ROWS,
) -> DataFrame:
    """Add ``out_col``: dense rank of bigint ``key`` in descending order within
    ``group_cols``; rows whose key is null get a null rank."""
    chosen = choose_plan(df, group_cols, plan, max_window_rows)
    if chosen == "window":
        w = Window.partitionBy(*group_cols).orderBy(key.desc_nulls_last())
        return df.withColumn(out_col, F.when(key.isNotNull(), F.dense_rank().over(w).cast("bigint")))
    if chosen != "bounded":
        raise ValueError(f"unknown ranking plan: {plan}")
    return _bounded_dense_rank(df, group_cols, key, out_col)


def rank_table(df: DataFrame, group_cols: list[str], key_col: str, out_col: str) -> DataFrame:
    """Exact dense rank (descending) of every distinct non-null ``key_col``
    value within ``group_cols``: columns (*group_cols, key_col, out_col).

    Every window partition holds at most 2^21 rows (see the module notes).
    """
    g = list(group_cols)
    wkey = "__rank_w"
    # Bitwise NOT turns descending order of the key into ascending order of w
    # without the overflow of negation.
    distinct_w = (
        df.where(F.col(key_col).isNotNull())
        .select(*g, F.col(key_col), F.bitwise_not(F.col(key_col)).alias(wkey))
        .distinct()
        .withColumn("__mid", F.shiftright(wkey, _MID_SHIFT))
    )
    mid_counts = distinct_w.groupBy(*g, "__mid").agg(F.count(F.lit(1)).alias("__n_mid"))
    mid_counts = mid_counts.withColumn("__top", F.shiftright("__mid", _TOP_SHIFT - _MID_SHIFT))
    top_counts = mid_counts.groupBy(*g, "__top").agg(F.sum("__n_mid").alias("__n_top"))

    before = Window.unboundedPreceding, -1
    top_offsets = top_counts.withColumn(
        "__off_top",
        F.coalesce(F.sum("__n_top").over(Window.partitionBy(*g).orderBy("__top").rowsBetween(*before)), F.lit(0)),
    ).select(*g, "__top", "__off_top")

    mid_offsets = (
        mid_counts.join(top_offsets, [*g, "__top"])
        .withColumn(
            "__off_mid",
            F.col("__off_top")
            + F.coalesce(
                F.sum("__n_mid").over(Window.partitionBy(*g, "__top").orderBy("__mid").rowsBetween(*before)),
                F.lit(0),
            ),
        )
        .select(*g, "__mid", "__off_mid")
    )
    return (
        distinct_w.join(mid_offsets, [*g, "__mid"])
        .withColumn(
            out_col,
            (F.col("__off_mid") + F.row_number().over(Window.partitionBy(*g, "__mid").orderBy(wkey))).cast("bigint"),
        )
        .select(*g, key_col, out_col)
    )


def _bounded_dense_rank(df: DataFrame, group_cols: list[str], key: Column, out_col: str) -> DataFrame:
    keyed = df.withColumn("__rank_key", key)
    ranks = rank_table(keyed, group_cols, "__rank_key", out_col)
    return keyed.join(ranks, [*group_cols, "__rank_key"], "left").select(*df.columns, out_col)


def bounded_dense_ranks(df: DataFrame, specs: list[tuple[list[str], Column, str]]) -> DataFrame:
    """Several bounded dense ranks over one input: each rank table is built
    from the same (persisted) input and joined back once, so ranks do not
    nest and the input is not recomputed per rank."""
    keys = [f"__rank_key{i}" for i in range(len(specs))]
    base = df.select("*", *[key.alias(k) for (_, key, _), k in zip(specs, keys)]).persist(StorageLevel.MEMORY_AND_DISK)
    out = base
    for (groups, _, name), k in zip(specs, keys):
        out = out.join(rank_table(base, groups, k, name), [*groups, k], "left")
    return out.select(*df.columns, *[name for _, _, name in specs])
