"""Placement of rows on weighted shards by a hierarchical weighted hash tree.

A row descends region, rack and shard. At each level every child draws
``-ln(u) / weight``, with ``u`` hashed from the row's key and the child's name,
and the smallest draw wins, so a child gets rows in proportion to its weight.
Draws of other children never change, so when a weight changes, rows move only
into or out of the subtree whose weight it is. A shard added as a region of its
own takes rows only into itself.

Everything is built-in Spark expressions: no shuffle is needed to place rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows that one task numbers when slots are given out, about.
ROWS_PER_BUCKET = 1 << 18


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree; weights of racks and regions are the sums of their shards'."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def even_tree(shards: int, racks: int = 2, per_rack: int = 2) -> list[Shard]:
    """Equal shards, ``per_rack`` to a rack and ``racks`` racks to a region; what is left over gets regions of its own."""
    per_region = racks * per_rack
    whole = shards - shards % per_region
    tree = [Shard(i, f"region-{i // per_region}", f"rack-{i // per_rack}") for i in range(whole)]
    return tree + [Shard(i, f"region-of-{i}", f"rack-of-{i}") for i in range(whole, shards)]


def grown(tree: list[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree with one more shard in a region of its own: rows move only into it."""
    number = max((s.number for s in tree), default=-1) + 1
    return [*tree, Shard(number, f"region-of-{number}", f"rack-of-{number}", weight)]


def _draw(key: Column, name: str, weight: float) -> Column:
    """An exponential draw of rate ``weight`` that depends on the key and the child's name alone."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11).cast("double") + 0.5) / float(1 << 53)
    return -F.ln(uniform) / F.lit(weight)


def _descend(key: Column, children: dict[str, tuple[float, Column]]) -> Column:
    """The value of the child with the smallest draw."""
    if len(children) == 1:
        return next(iter(children.values()))[1]
    draws = {name: _draw(key, name, weight) for name, (weight, _) in children.items()}
    least = F.least(*draws.values())
    choice = F.lit(None)
    for name, (_, value) in reversed(children.items()):
        choice = F.when(draws[name] == least, value).otherwise(choice)
    return choice


def shard_of(key: Column, tree: list[Shard]) -> Column:
    """The shard number of a key; a null key is a key like any other."""
    used = [s for s in tree if s.weight > 0]
    if not used:
        raise ValueError("the tree has no shard with a positive weight")
    regions = {}
    for region in dict.fromkeys(s.region for s in used):
        racks = {}
        for rack in dict.fromkeys(s.rack for s in used if s.region == region):
            leaves = [s for s in used if (s.region, s.rack) == (region, rack)]
            shards = {f"{region}/{rack}/{s.number}": (s.weight, F.lit(s.number)) for s in leaves}
            racks[f"{region}/{rack}"] = (sum(s.weight for s in leaves), _descend(key, shards))
        regions[region] = (sum(w for w, _ in racks.values()), _descend(key, racks))
    return _descend(key, regions)


def with_slots(rows: DataFrame, shard: str, order: list[str]) -> DataFrame:
    """Number the rows of each shard from 0 without gaps, in a column ``slot``.

    Each shard is dealt into hash buckets of bounded size, rows are numbered in
    their bucket in the given order, and a bucket starts where those before it
    end. Only the counts, one row per bucket, are summed in one place. Equal
    rows get different slots.
    """
    total = rows.count()
    buckets = max(1, -(-total // ROWS_PER_BUCKET))
    dealt = rows.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    sizes = dealt.groupBy(shard, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = F.expr(f"coalesce(sum(_size) over (partition by `{shard}` order by _bucket rows between unbounded preceding and 1 preceding), 0)")
    starts = sizes.select(shard, "_bucket", before.alias("_start"))
    place = F.expr(f"row_number() over (partition by `{shard}`, _bucket order by {', '.join(f'`{c}`' for c in order)})")
    numbered = dealt.withColumn("_place", place).join(starts, [shard, "_bucket"])
    return numbered.withColumn("slot", F.col("_start") + F.col("_place") - 1).drop("_bucket", "_start", "_place")


def place_documents(documents: DataFrame, tree: list[Shard]) -> DataFrame:
    """Shard and slot of every document, with the shard it would have after one more was added.

    Reads ``doc_id`` and ``text`` only. Returns ``doc_id``, ``size`` (UTF-8 bytes
    plus 1), ``text_crc32`` (of the UTF-8 bytes; a null text counts as empty),
    ``law`` (``key``: the id and the tree alone decide), ``shard``, ``slot`` and
    ``grown_shard``. Documents of equal text lie together only by chance.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = documents.select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), tree).alias("shard"),
        shard_of(F.col("doc_id"), grown(tree)).alias("grown_shard"),
    )
    columns = ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"]
    return with_slots(placed, "shard", ["doc_id", "text_crc32"]).select(*columns)
