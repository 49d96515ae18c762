"""Benchmark decontamination: find passages of benchmark items in documents, edits included.

A passage of m bytes that occurs with at most k edits shares at least
m + 1 - q * (k + 1) of its q-grams with the text around it, and all of them lie
within k of one diagonal. So q-grams shared by a document and a passage are
counted in overlapping diagonal bands; only regions that reach the bound are
verified, by an alignment that fills a band of the edit table.

Texts are searched in overlapping segments, of which equal ones count once, and
q-grams that are frequent on both sides are paired in blocks of bounded size. So
long runs of one character take no more memory than other text.

Documents are only mapped, never shuffled. The benchmark is sent to them in
blocks of bounded size, one pass over the documents each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Q = 12
# Edits allowed per byte of a passage.
EDIT_RATE = 0.06
# Items are searched in passages of this many bytes that start every STEP bytes, so a quote of
# PASSAGE + STEP - 1 bytes holds a whole one wherever it starts. Passages side by side, of up to
# twice as many bytes, let edits lie closer together.
PASSAGE, STEP = 96, 16
# Items shorter than this many bytes are too common to tell anything and are not searched.
SHORTEST = 30
# Bytes of text that are searched together, and how far they reach into the next ones: more than a passage with its edits.
SEGMENT, OVERLAP = 1 << 12, 256
# Places of equal q-grams in a segment and the benchmark that are paired at a time, about.
MOST_PAIRS = 1 << 20
# Bytes of benchmark text in one block.
BLOCK_BYTES = 4 << 20
_TABLE_BITS = 20
_SPREAD = np.uint64(0x9E3779B97F4A7C15)

MATCH_SCHEMA = "doc_id long, item_id long, matched_bytes long, item_bytes long, edits int, start long, end long"


def normalise(text: str) -> bytes:
    """Lower-case UTF-8 with each run of white space as one space."""
    return " ".join(text.lower().split()).encode("utf-8", "replace")


def _grams(data: np.ndarray) -> np.ndarray:
    """A hash of the Q = 12 bytes from each place on: those 8, and the last 8 spread over all bits."""
    if len(data) < Q:
        return np.empty(0, np.uint64)
    pairs = data[:-1].astype(np.uint64) | data[1:].astype(np.uint64) << np.uint64(8)
    fours = pairs[:-2] | pairs[2:] << np.uint64(16)
    eights = fours[:-4] | fours[4:] << np.uint64(32)
    return eights[:-4] ^ (eights[4:] * _SPREAD)


def _slot(grams: np.ndarray) -> np.ndarray:
    return (grams * _SPREAD) >> np.uint64(64 - _TABLE_BITS)


@dataclass(frozen=True)
class PassageIndex:
    """Benchmark items in one row of bytes, their passages, and where each q-gram occurs."""

    data: bytes
    items: np.ndarray  # id of each item
    edges: np.ndarray  # where each item starts, and the end of the last
    starts: np.ndarray  # of the passages: first those side by side, then those that overlap
    stops: np.ndarray
    side_by_side: int  # number of the former
    budgets: np.ndarray  # edits allowed
    bounds: np.ndarray  # q-grams that must be shared
    present: np.ndarray  # whether a slot holds a q-gram
    grams: np.ndarray  # sorted, distinct
    first: np.ndarray  # where each q-gram's occurrences start in the next
    occurrences: np.ndarray  # number of the q-gram times the length of data, plus the place; sorted


def index_passages(items: list[tuple[int, str]]) -> PassageIndex:
    """Index the passages of ``(item_id, text)`` pairs."""
    searched = [(item, data) for item, data in ((item, normalise(text)) for item, text in items) if len(data) >= SHORTEST]
    edges = np.cumsum([0, *(len(data) for _, data in searched)])
    tiles, windows = [], []
    for begin, (_, data) in zip(edges.tolist(), searched):
        count = max(1, len(data) // PASSAGE)
        cuts = [begin + len(data) * i // count for i in range(count + 1)]
        tiles += zip(cuts, cuts[1:])
        last = len(data) - PASSAGE
        if last > 0:
            windows += [(begin + at, begin + at + PASSAGE) for at in [*range(0, last, STEP), last]]
    starts, stops = np.array(tiles + windows, np.int64).reshape(-1, 2).T
    lengths = stops - starts
    # With more edits than this the bound on shared q-grams would say nothing.
    budgets = np.clip((lengths * EDIT_RATE).astype(np.int64), 0, (lengths + 1) // Q - 2)
    joined = b"".join(data for _, data in searched)
    every = _grams(np.frombuffer(joined, np.uint8))
    place = np.argsort(every, kind="stable")
    distinct, first = np.unique(every[place], return_index=True)
    present = np.zeros(1 << _TABLE_BITS, bool)
    present[_slot(distinct)] = True
    return PassageIndex(
        joined,
        np.array([item for item, _ in searched], np.int64),
        edges,
        starts,
        stops,
        len(tiles),
        budgets,
        lengths + 1 - Q * (budgets + 1),
        present,
        distinct,
        np.append(first, len(every)),
        np.repeat(np.arange(len(distinct)), np.diff(np.append(first, len(every)))) * len(joined) + place,
    )


def _runs(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``first[i]`` and the numbers after it, ``counts[i]`` in all, for each i."""
    return np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def banded_alignment(passage: bytes, regions: list[bytes], budget: int) -> tuple[int, int, int]:
    """Fewest edits that turn the passage into some part of a region, the number of that region, and the part's end.

    The edits are ``budget + 1`` if more are needed. Each region starts where the
    passage may start at the earliest, so only a band of the table, as wide as the
    region is longer than the passage, is filled. All regions are aligned at once.
    """
    width = max(max(map(len, regions)) - len(passage), 0) + 2 * budget + 1
    padded = np.full((len(regions), len(passage) + width + budget), -1, np.int16)
    for line, region in zip(padded, regions):
        line[budget : budget + len(region)] = np.frombuffer(region, np.uint8)[: len(line) - budget]
    steps = np.arange(width, dtype=np.int16)
    # rows[r, j]: edits of the passage so far against text of region r that ends at place i + j - budget
    rows = np.zeros((len(regions), width), np.int16)
    below = np.full_like(rows, budget + 2)
    for i, byte in enumerate(passage):
        np.add(rows[:, 1:], 1, out=below[:, :-1])
        rows = np.minimum(rows + (padded[:, i : i + width] != byte), below)
        rows = np.minimum.accumulate(rows - steps, axis=1) + steps
        if rows.min() > budget:
            return budget + 1, 0, 0
    number, end = divmod(int(rows.argmin()), width)
    return int(rows[number, end]), number, end + len(passage) - budget


def _known_grams(index: PassageIndex, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of a text whose q-gram the index holds, and the numbers of those q-grams."""
    hits = np.flatnonzero(index.present[_slot(grams)])
    at = np.searchsorted(index.grams, grams[hits])
    real = at < len(index.grams)
    real[real] = index.grams[at[real]] == grams[hits[real]]
    return hits[real], at[real]


def _tally(keys: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys, all under ``size``, that occur in themselves or one below, and how often."""
    if size > 8 * len(keys):
        return np.unique(np.concatenate([keys, keys + 1]), return_counts=True)
    counts = np.bincount(keys, minlength=size)
    counts[1:] += counts[:-1].copy()
    found = np.flatnonzero(counts)
    return found, counts[found]


def _regions(index: PassageIndex, hits: np.ndarray, at: np.ndarray, first: np.ndarray, last: np.ndarray, low: int, high: int) -> Iterator[tuple[int, int, int]]:
    """Passages that start from ``low`` to ``high`` and ranges of diagonals that share enough q-grams with a segment.

    ``first`` and ``last`` delimit the occurrences of each q-gram ``at`` that are looked at.
    """
    counts = last - first
    if counts.sum() > MOST_PAIRS and high - low > STEP:
        middle = (low + high) // 2
        base = at * len(index.data) + middle
        reach = np.clip(np.searchsorted(index.occurrences, base + 2 * PASSAGE), first, last)
        yield from _regions(index, hits, at, first, reach, low, middle)
        yield from _regions(index, hits, at, np.clip(np.searchsorted(index.occurrences, base), first, last), last, middle, high)
        return
    place = index.occurrences[_runs(first, counts)] - np.repeat(at, counts) * len(index.data)
    hits = np.repeat(hits, counts)
    passages, diagonals = [], []
    for own in (slice(0, index.side_by_side), slice(index.side_by_side, None)):
        # Passages of one kind start and stop in the same order, so those around a q-gram are a run.
        starts = index.starts[own]
        begin, end = np.searchsorted(starts, [low, high])
        from_ = np.maximum(np.searchsorted(index.stops[own], place + Q), begin)
        counts = np.maximum(np.minimum(np.searchsorted(starts, place, "right"), end) - from_, 0)
        passages.append(_runs(from_ + own.start, counts))
        diagonals.append(np.repeat(hits - place, counts) + index.starts[passages[-1]])
    passage, diagonal = np.concatenate(passages), np.concatenate(diagonals)
    if not len(passage):
        return
    # Bands of twice the needed width that overlap by half hold every range of that width.
    width = 2 * index.budgets[passage] + 1
    band = (diagonal + (1 << 40)) // width
    least, size = band.min(), band.max() - band.min() + 2
    present = np.flatnonzero(np.bincount(passage - passage.min())) + passage.min()
    rank = np.zeros(present[-1] - present[0] + 1, np.int64)
    rank[present - present[0]] = np.arange(len(present))
    keys = rank[passage - present[0]] * size + band - least
    found, shared = _tally(keys, len(present) * int(size))
    enough = shared >= index.bounds[present[found // size]]
    for key in found[enough]:
        owner, number = int(present[key // size]), int(key % size)
        step = 2 * int(index.budgets[owner]) + 1
        start = (number + int(least) - 1) * step - (1 << 40)
        yield owner, start, start + 2 * step


def _segments(index: PassageIndex, raw: bytes) -> Iterator[tuple[int, bytes, Iterator[tuple[int, int, int]]]]:
    """Where each segment of a text starts, its bytes, and the regions in it; of equal segments only the first."""
    hits, at = _known_grams(index, _grams(np.frombuffer(raw, np.uint8)))
    seen = set()
    for number in np.unique(np.concatenate([hits, np.maximum(hits - OVERLAP, 0)]) // SEGMENT).tolist():
        begin = number * SEGMENT
        segment = raw[begin : begin + SEGMENT + OVERLAP]
        if segment in seen:
            continue
        seen.add(segment)
        own = slice(*np.searchsorted(hits, [begin, begin + len(segment) - Q + 1]))
        yield begin, segment, _regions(index, hits[own] - begin, at[own], index.first[at[own]], index.first[at[own] + 1], 0, len(index.data))


def _fewest_edits(passage: bytes, regions: list[bytes], budget: int) -> tuple[int, int, int]:
    """As ``banded_alignment``, which only regions without the passage itself need."""
    for number, region in enumerate(regions):
        exact = region.find(passage)
        if exact >= 0:
            return 0, number, exact + len(passage)
    return banded_alignment(passage, regions, budget)


def _best_places(index: PassageIndex, raw: bytes) -> dict[int, tuple[int, int]]:
    """The fewest edits with which a text holds each passage that it holds, and where that place ends."""
    best: dict[int, tuple[int, int]] = {}
    for offset, segment, regions in _segments(index, raw):
        for owner, own in groupby(regions, key=lambda region: region[0]):
            begin, stop, budget = int(index.starts[owner]), int(index.stops[owner]), int(index.budgets[owner])
            least = best[owner][0] if owner in best else budget + 1
            if not least:
                continue
            places: dict[bytes, int] = {}  # equal regions are looked at once
            for _, low, high in own:
                start = max(low - budget, 0)
                places.setdefault(segment[start : high + stop - begin + budget], start)
            edits, number, end = _fewest_edits(index.data[begin:stop], list(places), budget)
            if edits < least:
                best[owner] = edits, offset + list(places.values())[number] + end
    return best


def find_passages(index: PassageIndex, text: str | None) -> Iterator[dict]:
    """A match for each benchmark item of which the text holds at least one passage."""
    raw = normalise(text) if text else b""
    if len(raw) < Q or not len(index.items):
        return
    covered: dict[int, np.ndarray] = {}  # which bytes of an item were found
    matches: dict[int, dict] = {}
    for owner, (edits, end) in sorted(_best_places(index, raw).items()):
        begin, stop = int(index.starts[owner]), int(index.stops[owner])
        number = int(np.searchsorted(index.edges, begin, "right")) - 1
        offset, size = int(index.edges[number]), int(index.edges[number + 1] - index.edges[number])
        known = covered.setdefault(number, np.zeros(size, bool))[begin - offset : stop - offset]
        if known.all():
            continue
        start = max(end - (stop - begin), 0)
        counted = edits
        if edits and known.any():
            # Only edits in bytes that no other passage covers are new; no passage lies inside another, so these are one run.
            new = np.flatnonzero(~known)
            piece = index.data[begin + int(new[0]) : begin + int(new[-1]) + 1]
            counted = _fewest_edits(piece, [raw[max(start + int(new[0]) - 2 * edits, 0) : end]], edits)[0]
        match = matches.setdefault(int(index.items[number]), {"matched_bytes": 0, "item_bytes": size, "edits": 0, "start": start, "end": end})
        match["matched_bytes"] += int((~known).sum())
        match["edits"] += counted
        match["start"], match["end"] = min(match["start"], start), max(match["end"], end)
        known[:] = True
    for item, match in sorted(matches.items()):
        yield {"item_id": item, **match}


def _blocks(benchmark: DataFrame) -> Iterator[PassageIndex]:
    """The benchmark's items, read partition by partition, in blocks of about BLOCK_BYTES."""
    block, size, sent = [], 0, False
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    for row in items.toLocalIterator():
        block.append((row["item_id"], row["text"]))
        size += len(row["text"])
        if size >= BLOCK_BYTES:
            yield index_passages(block)
            block, size, sent = [], 0, True
    if block or not sent:
        yield index_passages(block)


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """A row for each document and benchmark item of which it holds a passage, with the columns of MATCH_SCHEMA.

    ``matched_bytes`` of the item's ``item_bytes`` were found with ``edits``
    edits, between ``start`` and ``end`` of the document's bytes in lower case
    with single spaces. Null and empty texts hold nothing, and items under
    SHORTEST bytes are not searched.
    """
    context = documents.sparkSession.sparkContext
    texts = documents.select("doc_id", "text").where("text is not null")

    def search(shared) -> DataFrame:
        def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = [{"doc_id": i, **match} for i, text in zip(batch["doc_id"], batch["text"], strict=True) for match in find_passages(shared.value, text)]
                if rows:
                    yield pd.DataFrame(rows)

        return texts.mapInPandas(scan, MATCH_SCHEMA)

    return reduce(DataFrame.unionByName, [search(context.broadcast(index)) for index in _blocks(benchmark)])


def holds_passage(index: PassageIndex, text: Column) -> Column:
    """Whether a text holds a passage of the index; false for null and empty texts."""
    shared = SparkSession.active().sparkContext.broadcast(index)

    @F.pandas_udf("boolean")
    def leaks(texts: pd.Series) -> pd.Series:
        return pd.Series([any(True for _ in find_passages(shared.value, text)) for text in texts], dtype=bool)

    return leaks(text)


def remove_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns and without a shuffle."""
    kept = documents
    for index in _blocks(benchmark):
        kept = kept.where(~holds_passage(index, F.col("text")))
    return kept
