"""Mix sources of documents to target weights by weighted fair queueing.

Each source is a queue of its documents in a shuffled order, repeated as often
as its target needs. Words are served at a rate in proportion to the source's
target, so a document is finished at a virtual time: the words of its source up
to its end, divided by the target. All queues together are the mix, sorted by
that time and cut where the budget is spent, at time 1.

Everything is built-in Spark expressions. No source is ordered in one task:
documents are dealt into buckets of their shuffled order, which are numbered
from the sizes of those before them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteyard.session import new_output_dir

# Rows that one task puts in order, about.
ROWS_PER_BUCKET = 1 << 17
# How often the mix may take a document.
MOST_PASSES = 3
SPACE = r"\x20\x09-\x0D"


def n_words(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for a null text.

    Each word becomes one letter, so no list of words is built.
    """
    letters = F.regexp_replace(F.coalesce(text, F.lit("")), f"[^{SPACE}]+", "w")
    return F.length(F.translate(letters, " \t\n\x0b\x0c\r", "")).cast("long")


def repeating_weights(sources: DataFrame, weights: list[float]) -> DataFrame:
    """Add ``weight`` to a table of one row per ``source``: the given weights in turn, by code point, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.withColumn("weight", F.element_at(F.lit([float(w) for w in weights]), (place - 1) % len(weights) + 1))


def share_out(sources: DataFrame, most: int = MOST_PASSES) -> DataFrame:
    """Add ``target``: each source's part of all words by ``weight``, at most ``most`` times its ``source_size``.

    What a source cannot take is shared by weight among the others. Sources fill
    up in the order of size per weight, so the first ones to be full are found
    from running sums over one row per source.
    """
    room, up_to = F.col("source_size") * float(most), Window.orderBy("_ratio", F.col("source").asc_nulls_last())
    running = up_to.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ordered = sources.withColumn("_ratio", room / F.col("weight"))
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(room).over(running), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(running), F.lit(0.0))
    )
    # A source that is full keeps all before it full; the first that is not sets the level of the rest.
    leveled = ordered.withColumn("_level", F.when(F.col("_ratio") > level, level))
    rest = F.first("_level", ignorenulls=True).over(up_to.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return leveled.withColumn("target", F.coalesce(rest * F.col("weight"), room)).drop("_ratio", "_level")


def _running_start(sizes: DataFrame, groups: list[str], order: str, size: str) -> DataFrame:
    """Add ``_start``: the sum of ``size`` over the rows before, in a table of one row per bucket."""
    before = Window.partitionBy(*groups).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return sizes.withColumn("_start", F.coalesce(F.sum(size).over(before), F.lit(0)))


def schedule(documents: DataFrame, weights: list[float], most: int = MOST_PASSES) -> DataFrame:
    """Every document with its place in the queue of its source.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``,
    ``target`` (of the source, in words) and ``before`` (words of the source
    ahead of it in each pass).
    """
    order = ["_shuffled", "doc_id", "size"]
    sized = documents.select("doc_id", "source", n_words(F.col("text")).alias("size"))
    sized = sized.withColumn("_shuffled", F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("mix")), 1))
    # Hashes are spread evenly, so equal ranges of them hold equally many rows of a source.
    buckets = max(1, -(-documents.count() // ROWS_PER_BUCKET))
    dealt = sized.withColumn("_bucket", F.shiftright(F.shiftright("_shuffled", 32) * buckets, 31))

    sums = dealt.groupBy("source", "_bucket").agg(F.sum("size").alias("_size"))
    starts = _running_start(sums, ["source"], "_bucket", "_size")
    totals = repeating_weights(sums.groupBy("source").agg(F.sum("_size").alias("source_size")), weights)
    targets = share_out(totals, most).drop("weight").withColumnRenamed("source", "_source")
    known = starts.join(targets, F.col("source").eqNullSafe(F.col("_source"))).select(
        "_source", F.col("_bucket").alias("_in"), "_start", "source_size", "target"
    )
    within = Window.partitionBy("source", "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    queued = dealt.withColumn("_through", F.sum("size").over(within))
    placed = queued.join(known, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_bucket") == F.col("_in")))
    before = F.col("_start") + F.col("_through") - F.col("size")
    return placed.select("doc_id", "source", "size", "source_size", "target", before.alias("before"))


def mix(scheduled: DataFrame, most: int = MOST_PASSES) -> DataFrame:
    """The mix in order: one row for each time that a document is taken.

    Returns ``doc_id``, ``source``, ``pass`` (from 0), ``finish`` (virtual time,
    up to 1), ``words`` (taken this time) and ``position`` (words of the mix
    ahead of it). The document that a source is serving when the budget is spent
    is cut there. Fair queueing spends the budget evenly over virtual time, so
    equal slices of it hold equal parts of the mix, and a task sorts each.
    """
    ahead = F.col("before") + F.col("source_size") * F.col("pass")
    words = F.least("size", F.floor("target").cast("long") - ahead)
    passes = scheduled.where("size > 0").select("*", F.explode(F.lit(list(range(most)))).alias("pass"))
    taken = passes.withColumn("words", words).where("words > 0").withColumn("finish", (ahead + F.col("words")) / F.col("target"))
    slices = max(1, -(-scheduled.count() // ROWS_PER_BUCKET))
    cut = taken.withColumn("_slice", F.least(F.floor(F.col("finish") * slices), F.lit(slices - 1)).cast("long"))
    starts = _running_start(cut.groupBy("_slice").agg(F.sum("words").alias("_size")), [], "_slice", "_size").drop("_size")
    within = Window.partitionBy("_slice").orderBy("finish", "source", "doc_id", "pass", "before")
    ordered = cut.withColumn("_through", F.sum("words").over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    position = (F.col("_start") + F.col("_through") - F.col("words")).alias("position")
    return ordered.join(starts, "_slice").select("doc_id", "source", "pass", "finish", "words", position)


def mix_documents(documents: DataFrame, weights: list[float], most: int = MOST_PASSES) -> DataFrame:
    """What a mix as large as all documents takes of each of them.

    Reads ``doc_id`` (unique), ``source`` and ``text``. Returns ``doc_id``,
    ``size`` (words), ``source_size``, ``target`` (words that its source should
    give), ``taken`` (words over all passes) and ``position`` (words of the mix
    ahead of its first use, null when it is not used). Each source gives its
    target but for a fraction of a word. The order depends on ids and sizes
    alone, so reruns agree. A null source is a source like any other, and a text
    without words is never taken.
    """
    # Stored: texts are read once, and what follows works on a few numbers for each document.
    path = new_output_dir(documents.sparkSession, "mix")
    schedule(documents, weights, most).write.parquet(path)
    scheduled = documents.sparkSession.read.parquet(path)
    used = mix(scheduled, most).groupBy("doc_id").agg(F.sum("words").alias("_words"), F.min("position").alias("position"))
    return scheduled.join(used, "doc_id", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("_words", F.lit(0)).cast("long").alias("taken"), "position"
    )
