"""Groups of documents whose five-word shingles have a Jaccard similarity of 0.75 or more.

Documents with the same set of shingles count as one from the start. Sets that
agree in a key made of four minimum hashes are put into one group; with KEYS
such keys a pair at the threshold shares none in about one of 10**10 cases.
Inside a group a token-group matrix finds the links: similar sets form clusters,
each cluster keeps the union of its tokens, and a set is only compared with the
members of clusters whose union it overlaps enough. Every member is then linked with
one of its cluster, so a cloud of near copies never becomes all its pairs. Links of all
groups are joined into connected components.

No task gets a whole large group. It is dealt into blocks of bounded size, each
with the group's pivot, one of its sets, added. Sets that this leaves unconnected
with the pivot are then compared with every block. In a cloud of near copies these
are few.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteyard.llm.components import connected
from quoteyard.llm.slices import SliceHashes, mix
from quoteyard.session import shared_dir

WORDS = 5
PERCENT = 75
KEYS, HASHES_PER_KEY = 60, 4
# Columns of the token-group matrix; tokens that share one only loosen the bound.
COLUMNS = 1 << 14
# Members of an opened cluster that are compared at first, and at a time at most.
OPENED, MOST_OPENED = 64, 1 << 10
# Shingles that are min-hashed at a time in one document.
PART = 1 << 12
# Bytes of tokens and matrix rows that one task links, about; the second comparison takes twice as many.
BLOCK_BYTES = 1 << 25


@functools.cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower case of each byte (A-Z alone), whether it is white space, and the multipliers of the minimum hashes."""
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    space = np.zeros(256, bool)
    space[[0x20, *range(0x09, 0x0E)]] = True
    multipliers = np.random.default_rng(11).integers(0, 1 << 31, KEYS * HASHES_PER_KEY, np.uint32) * np.uint32(2) + np.uint32(1)
    return lower, space, multipliers


def shingles(text: str | None) -> np.ndarray:
    """Sorted hashes of a text's distinct runs of five words; of all its words if they are fewer; empty without words."""
    lower, space, _ = _tables()
    data = lower[np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)]
    edges = np.flatnonzero(np.diff(np.concatenate([[True], space[data], [True]]).astype(np.int8)))
    starts, stops = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    words = SliceHashes(data)(starts, stops)
    size = min(WORDS, len(words))
    joined = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        joined = mix(joined + words[i : i + len(joined)])
    return np.unique(joined)


def _group_keys(tokens: np.ndarray) -> np.ndarray:
    multipliers = _tables()[2]
    least = np.full(len(multipliers), np.iinfo(np.uint32).max, np.uint32)
    low = (tokens >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(low), PART):
        np.minimum(least, (low[i : i + PART, None] * multipliers).min(axis=0), out=least)
    rows = least.reshape(KEYS, HASHES_PER_KEY).astype(np.uint64)
    keys = np.arange(KEYS, dtype=np.uint64)
    for column in rows.T:
        keys = mix(keys * np.uint64(31) + column)
    return keys.view(np.int64)


def _name(tokens: np.ndarray) -> int:
    """What a set is known by: the sum of its mixed tokens and its size."""
    return int(mix(np.array([mix(tokens).sum(dtype=np.uint64) + np.uint64(len(tokens))])).view(np.int64)[0])


def _describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sizes, names, keys = [], [], []
        for text in batch["text"]:
            tokens = shingles(text)
            sizes.append(len(tokens))
            names.append(_name(tokens) if len(tokens) else None)
            keys.append(_group_keys(tokens) if len(tokens) else [])
        # Named as nullable from the start: by way of floats, names would lose their last digits.
        yield pd.DataFrame({"doc_id": batch["doc_id"].to_numpy(), "n_shingles": sizes, "own": pd.array(names, "Int64"), "keys": keys})


def cluster_sets(sets: list[np.ndarray]) -> list[list[int]]:
    """Places of the sets, put together where links connect them."""
    if not sets:
        return []
    known, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(tokens) for tokens in sets])
    numbered = np.split(numbers, np.cumsum(sizes)[:-1])
    # 1 for the tokens of the set at hand.
    held = np.zeros(len(known), np.int32)
    clusters: list[list[int]] = []
    smallest: list[int] = []
    # A row for each token column, so that one set's tokens are read as whole rows.
    unions = np.zeros((min(COLUMNS, len(known)), 16), bool)
    for i in np.argsort(sizes, kind="stable").tolist():
        tokens = numbered[i]
        held[tokens] = 1
        columns = tokens % COLUMNS
        # A partner has 75 % of this set's size at least. Similar sets share 75 parts in 175 of their sizes' sum.
        partner = np.maximum(100 * np.array(smallest, np.int64), PERCENT * len(tokens))
        overlap = unions[columns, : len(clusters)].sum(axis=0, dtype=np.int64)
        bound = 100 * (100 + PERCENT) * overlap >= PERCENT * (100 * len(tokens) + partner)
        linked = []
        for c in np.flatnonzero(bound).tolist():
            begin, opened = 0, OPENED
            while begin < len(clusters[c]):
                members = clusters[c][begin : begin + opened]
                own = sizes[members]
                shared = np.add.reduceat(held[np.concatenate([numbered[m] for m in members])], np.cumsum(own) - own)
                if (100 * shared >= PERCENT * (len(tokens) + own - shared)).any():
                    linked.append(c)
                    break
                begin, opened = begin + opened, min(2 * opened, MOST_OPENED)
        held[tokens] = 0
        if not linked:
            if len(clusters) == unions.shape[1]:
                unions = np.concatenate([unions, np.zeros_like(unions)], axis=1)
            linked = [len(clusters)]
            unions[:, len(clusters)] = False
            clusters.append([])
            smallest.append(len(tokens))
        home, *others = linked
        for c in reversed(others):
            clusters[home] += clusters[c]
            unions[:, home] |= unions[:, c]
            unions[:, c] = unions[:, len(clusters) - 1]
            smallest[home] = min(smallest[home], smallest[c])
            clusters[c], smallest[c] = clusters[-1], smallest[-1]
            clusters.pop()
            smallest.pop()
        clusters[home].append(i)
        unions[columns, home] = True
    return clusters


def _link_group(group: pd.DataFrame) -> pd.DataFrame:
    sets = [np.frombuffer(t, np.uint64) for t in group["tokens"]]
    # Where an id has several texts, only one of them is the set that was asked for.
    right = [i for i, (own, tokens) in enumerate(zip(group["own"], sets, strict=True)) if own == _name(tokens)]
    own = group["own"].to_numpy()[right]
    # All members are linked with the smallest of their cluster, which most groups that share them agree on.
    links = [(own[c], np.full(len(c), own[c].min())) for c in cluster_sets([sets[i] for i in right]) if len(c) > 1]
    a, b = (np.concatenate([np.empty(0, np.int64), *side]) for side in (zip(*links, strict=True) if links else ((), ())))
    return pd.DataFrame({"a": a, "b": b})[a != b]


def _blocks(n_bytes: Column, block_bytes: int) -> Column:
    return F.ceil(n_bytes / block_bytes).cast("int")


def _numbers(count: Column) -> Column:
    return F.sequence(F.lit(0), count - 1)


def _unconnected(spread: DataFrame, roots: DataFrame, block_bytes: int) -> DataFrame:
    """``own``, ``group``, ``block`` and ``part`` of the comparisons left in large groups.

    ``spread`` holds the members of these groups with their blocks, ``roots`` the
    components known. Members outside their pivot's component are dealt into
    parts, and every part meets every block of its group.
    """
    rooted = spread.join(roots.withColumnRenamed("node", "own"), "own", "left").withColumn("root", F.coalesce("root", "own"))
    pivots = rooted.where("own = `group`").select("group", F.col("root").alias("pivot"))
    apart = rooted.join(pivots, "group").where("root != pivot").checkpoint()
    parts = apart.groupBy("group").agg(_blocks(F.sum("n_bytes"), block_bytes).alias("parts"))
    part = F.pmod(F.xxhash64("own"), "parts").cast("int")
    left = apart.join(parts, "group").select("own", "group", F.explode(_numbers(F.col("blocks"))).alias("block"), part.alias("part"))
    right = spread.join(parts, "group").select("own", "group", "block", F.explode(_numbers(F.col("parts"))).alias("part"))
    return left.unionByName(right).distinct()


def group_similar(documents: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id of the documents reachable by links.

    Null texts and those without words have no shingles and stand alone. Repeated
    rows give repeated rows, an empty table an empty one. ``block_bytes`` sets how
    much of a group one task links, and has no effect on the result.
    """

    @F.pandas_udf("binary")
    def tokens(texts: pd.Series) -> pd.Series:
        return pd.Series([shingles(t).tobytes() for t in texts], dtype=object)

    texts = documents.select("doc_id", "text")
    shared_dir(documents.sparkSession)
    described = texts.mapInPandas(_describe, "doc_id long, n_shingles long, own long, keys array<long>").checkpoint()
    keyed = described.where("own is not null").select("own", "n_shingles", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("own").alias("group"), F.max("own").alias("last")).where("`group` != last").select("key", "group")
    members = keyed.join(shared, "key").select("own", "group", (F.col("n_shingles") * 8 + COLUMNS).alias("n_bytes")).distinct().checkpoint()
    sets = described.where("own is not null").groupBy("own").agg(F.min("doc_id").alias("first"))

    def link(places: DataFrame) -> DataFrame:
        """Links between the sets of each place: a group, or a block and a part of it."""
        # One document of each set gives its text.
        wanted = places.groupBy("own").agg(F.collect_list(F.struct("group", "block", "part")).alias("places")).join(sets, "own")
        fetched = wanted.join(texts, F.col("first") == F.col("doc_id")).select("own", "places", tokens("text").alias("tokens"))
        placed = fetched.select("own", F.explode("places").alias("place"), "tokens")
        return placed.groupBy("place").applyInPandas(_link_group, "a long, b long")

    large = members.groupBy("group").agg(_blocks(F.sum("n_bytes"), block_bytes).alias("blocks")).where("blocks > 1")
    dealt = members.join(large, "group", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("own"), "blocks").cast("int")).checkpoint()
    # The pivot, whose name the group bears, goes to every block.
    block = F.explode(F.when(F.col("own") == F.col("group"), _numbers(F.col("blocks"))).otherwise(F.array("block")))
    roots = connected(link(dealt.select("own", "group", block.alias("block"), F.lit(0).alias("part"))))
    spread = dealt.where("blocks > 1")
    if not spread.isEmpty():
        more = link(_unconnected(spread, roots, block_bytes))
        roots = connected(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(more))
    least = roots.join(sets, roots["node"] == sets["own"]).groupBy("root").agg(F.min("first").alias("component_id"))
    components = roots.join(least, "root").select(F.col("node").alias("own"), "component_id")
    copies = sets.join(components, "own", "left").select("own", F.coalesce("component_id", "first").alias("component_id"))
    found = described.select("doc_id", "n_shingles", "own").join(copies, "own", "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
