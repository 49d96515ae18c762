"""Exact removal of repeated passages by prefix-free parsing and suffix sorting.

Texts are parsed at triggers: places whose next TRIGGER bytes have the least
rolling hash of all that a passage of LENGTH bytes around them can hold. Equal
passages have their triggers at equal places, so a passage can only be repeated
where a trigger is. A phrase is a trigger with all passages that belong to it.

The parse (which phrase stands where) is aggregated by Spark. Triggers found once
are dropped, and where all phrases of a trigger are equal, all of it is repeated.
What is left is a dictionary of distinct phrases, each fetched from one of its
places and sorted in groups of bounded size. Their suffixes are sorted, and equal neighbours in that order, to LENGTH
bytes, are repeated passages. Joined with the parse they give every repeated byte
of the corpus; a text that is copied a thousand times is sorted once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteyard.llm.slices import SliceHashes
from quoteyard.session import shared_dir

LENGTH, TRIGGER = 200, 64
# Bytes of phrases that one task sorts together, about, and the distinct phrases of a trigger that it can take.
GROUP_BYTES, MOST_PHRASES = 1 << 21, 10_000
# Passage starts that are parsed at a time in one text.
PART = 1 << 18
_PLACE = np.uint64((1 << 21) - 1)


def _least_in_reach(values: np.ndarray, reach: int) -> np.ndarray:
    """The minimum of each run of ``reach`` values, by runs of doubling length."""
    length = 1
    while 2 * length <= reach:
        values = np.minimum(values[:-length], values[length:])
        length *= 2
    rest = reach - length
    return np.minimum(values[: len(values) - rest], values[rest:])


def parse(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Phrases of a text in order: where each one's first passage starts, how many passages it has, and the hashes of its trigger and of all its bytes."""
    found = [(np.empty(0, np.int64),) * 2 + (np.empty(0, np.uint64),) * 2]
    for begin in range(0, len(data) - LENGTH + 1, PART):
        part = data[begin : begin + PART + LENGTH - 1]
        hashes = SliceHashes(part)
        rolling = hashes.all_of(TRIGGER)
        # The place in the low bits makes the first of equal triggers win.
        ranked = (rolling & ~_PLACE) | np.arange(len(rolling), dtype=np.uint64)
        trigger = (_least_in_reach(ranked, LENGTH - TRIGGER + 1) & _PLACE).astype(np.int64)
        first = np.flatnonzero(np.append(True, trigger[1:] != trigger[:-1]))
        count = np.diff(np.append(first, len(trigger)))
        found.append((first + begin, count, rolling[trigger[first]], hashes(first, first + count + LENGTH - 1)))
    return tuple(np.concatenate(column) for column in zip(*found, strict=True))


def _bytes_of(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)


def _parse_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        parsed = [parse(_bytes_of(text)) for text in batch["text"]]
        columns = [np.concatenate(column) for column in zip(*parsed, strict=True)] if parsed else [np.empty(0, np.int64)] * 4
        yield pd.DataFrame(
            {
                "doc_id": np.repeat(batch["doc_id"].to_numpy(), [len(p[0]) for p in parsed]),
                "start": columns[0],
                "passages": columns[1],
                "trigger": columns[2].view(np.int64),
                "phrase": columns[3].view(np.int64),
            }
        )


def suffix_ranks(data: np.ndarray, length: int) -> np.ndarray:
    """The rank of each suffix in the order of their first ``length`` bytes; equal ranks mean equal bytes.

    Ranks for 8 bytes are doubled until ``length`` is covered. Suffixes shorter
    than ``length`` are ranked as if followed by zeros.
    """
    padded = np.append(data, np.zeros(2 * length, np.uint8)).astype(np.uint64)
    first = np.zeros(len(data) + length, np.uint64)
    for i in range(8):
        first = first << np.uint64(8) | padded[i : i + len(first)]
    ranks = np.unique(first, return_inverse=True)[1].astype(np.uint64)
    known = 8
    while known < length:
        step = min(known, length - known)
        pairs = ranks[: len(ranks) - step] << np.uint64(32) | ranks[step:]
        ranks = np.append(np.unique(pairs, return_inverse=True)[1].astype(np.uint64), np.zeros(step, np.uint64))
        known += step
    return ranks[: len(data)].astype(np.int64)


def _sort_phrases(group: pd.DataFrame) -> pd.DataFrame:
    """For every phrase of a group, the runs of its passages that the group holds more than once."""
    pieces = [np.frombuffer(p, np.uint8) for p in group["bytes"]]
    begins = np.append(0, np.cumsum([len(p) for p in pieces]))
    ranks = suffix_ranks(np.concatenate(pieces), LENGTH)
    counts = np.array([len(p) - LENGTH + 1 for p in pieces])
    owner = np.repeat(np.arange(len(pieces)), counts)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    own = ranks[begins[owner] + offset]
    # A phrase that stands in several places repeats all its passages.
    weight = np.repeat(np.minimum(group["places"].to_numpy(), 2), counts)
    repeated = np.bincount(own, weights=weight)[own] > 1
    owner, offset = owner[repeated], offset[repeated]
    opens = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (offset[1:] != offset[:-1] + 1))) if len(owner) else owner
    closes = np.append(opens[1:], len(owner)) - 1 if len(owner) else owner
    return pd.DataFrame(
        {
            "trigger": group["trigger"].to_numpy()[owner[opens]],
            "phrase": group["phrase"].to_numpy()[owner[opens]],
            "from": offset[opens],
            "to": offset[closes] + LENGTH,
        }
    )


def _passages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every passage of each phrase, by its hash; how often the phrase stands somewhere counts up to 2."""
    for batch in batches:
        hashes = [SliceHashes(np.frombuffer(data, np.uint8)).all_of(LENGTH) for data in batch["bytes"]]
        counts = [len(h) for h in hashes]
        if sum(counts):
            yield pd.DataFrame(
                {
                    "trigger": np.repeat(batch["trigger"].to_numpy(), counts),
                    "phrase": np.repeat(batch["phrase"].to_numpy(), counts),
                    "from": np.concatenate([np.arange(n, dtype=np.int32) for n in counts]),
                    "passage": np.concatenate(hashes).view(np.int64),
                    "places": np.repeat(np.minimum(batch["places"].to_numpy(), 2), counts),
                }
            )


def _count_passages(phrases: DataFrame) -> DataFrame:
    """The repeated passages of triggers with too many phrases for one task.

    Such a trigger lies in a passage that very many texts hold, each with other
    text around it. Its passages are counted by their hashes, which Spark adds
    up before it shuffles them, so no task gets all phrases.
    """
    passages = phrases.mapInPandas(_passages, "trigger long, phrase long, from int, passage long, places int")
    often = passages.groupBy("passage").agg(F.sum("places").alias("n")).where("n > 1").select("passage")
    return passages.join(often, "passage").select("trigger", "phrase", "from", (F.col("from") + LENGTH).alias("to"))


def find_repeats(documents: DataFrame, most_phrases: int = MOST_PHRASES) -> DataFrame:
    """``doc_id``, ``from`` and ``to``: ranges of UTF-8 bytes that together cover every passage of LENGTH bytes that also starts elsewhere.

    Ranges of a document overlap. Null and shorter texts have none.
    """
    texts = documents.select("doc_id", "text").where("doc_id is not null")
    parsed = texts.mapInPandas(_parse_texts, "doc_id long, start int, passages int, trigger long, phrase long")
    triggers = parsed.groupBy("trigger").agg(F.count(F.lit(1)).alias("n"), (F.min("phrase") == F.max("phrase")).alias("uniform")).where("n > 1")
    # Few places are left; stored, they spare another parse for each use.
    shared_dir(documents.sparkSession)
    places = parsed.join(triggers.select("trigger", "uniform"), "trigger").checkpoint()
    uniform = places.where("uniform").select("doc_id", F.col("start").alias("from"), (F.col("start") + F.col("passages") + LENGTH - 1).alias("to"))

    mixed = places.where("not uniform").select("doc_id", "start", "passages", "trigger", "phrase")
    dictionary = mixed.groupBy("trigger", "phrase").agg(F.count(F.lit(1)).alias("places"), F.min(F.struct("doc_id", "start", "passages")).alias("at"))
    wanted = dictionary.groupBy("at.doc_id").agg(F.collect_list(F.struct("trigger", "phrase", "places", "at.start", "at.passages")).alias("phrases"))
    fetched = wanted.join(texts, "doc_id").select(F.col("text").cast("binary").alias("data"), F.explode("phrases").alias("p"))
    phrases = fetched.select("p.trigger", "p.phrase", "p.places", F.expr(f"substring(data, p.start + 1, p.passages + {LENGTH - 1})").alias("bytes"))
    # The number of phrases of each trigger, and the bytes that are to be sorted in all.
    sizes = dictionary.groupBy("trigger").agg(F.count(F.lit(1)).alias("phrases"), F.sum(F.col("at.passages") + LENGTH).alias("bytes"))
    hot = sizes.where(F.col("phrases") > most_phrases).select("trigger").checkpoint()
    groups = max(1, -(-(sizes.agg(F.sum("bytes")).first()[0] or 0) // GROUP_BYTES))
    group = F.pmod(F.xxhash64("trigger"), F.lit(groups)).alias("group")
    repeated = phrases.join(hot, "trigger", "left_anti").groupBy(group).applyInPandas(_sort_phrases, "trigger long, phrase long, from int, to int")
    if not hot.isEmpty():
        repeated = repeated.unionByName(_count_passages(phrases.join(hot, "trigger", "left_semi")))
    partly = mixed.join(repeated, ["trigger", "phrase"]).select(
        "doc_id", (F.col("start") + F.col("from")).alias("from"), (F.col("start") + F.col("to")).alias("to")
    )
    return uniform.unionByName(partly)


def _cut(data: np.ndarray, ranges: list | None) -> tuple[int, int, int, bytes]:
    """Length of the text, bytes removed, number of removed runs, and what is left."""
    runs: list[list[int]] = []
    for start, stop in sorted((r["from"], r["to"]) for r in (ranges if ranges is not None else ())):
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], stop)
        else:
            runs.append([start, stop])
    edges = [0, *(e for run in runs for e in run), len(data)]
    kept = b"".join(data[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2], strict=True))
    return len(data), len(data) - len(kept), len(runs), kept


def remove_repeats(documents: DataFrame, as_text: bool = False) -> DataFrame:
    """All documents without their repeated passages.

    Adds ``n_bytes`` (of the whole text), ``n_removed``, ``n_spans`` (maximal
    removed runs) and ``kept`` to the columns of ``documents``: the remaining
    bytes, which a cut may have left with half a character, or with ``as_text``
    a string without such halves. Every copy of a passage goes, the first one
    too. A null text counts as empty.
    """

    @F.pandas_udf(f"n_bytes long, n_removed long, n_spans long, kept {'string' if as_text else 'binary'}")
    def cut(texts: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        rows = [_cut(_bytes_of(text), own) for text, own in zip(texts, ranges, strict=True)]
        found = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])
        return found.assign(kept=found["kept"].map(lambda data: data.decode("utf-8", "ignore"))) if as_text else found

    ranges = find_repeats(documents).groupBy("doc_id").agg(F.collect_list(F.struct("from", "to")).alias("_ranges"))
    own = [c for c in documents.columns if c not in ("n_bytes", "n_removed", "n_spans", "kept")]
    # With this filter the join shuffles what the search for phrases has shuffled already.
    known = documents.where("doc_id is not null").join(ranges, "doc_id", "left")
    unknown = documents.where("doc_id is null").withColumn("_ranges", F.lit(None))
    # Else a filter on what is left cuts each text once more, in another Python process.
    return known.unionByName(unknown).withColumn("_cut", cut.asNondeterministic()("text", "_ranges")).select(*own, "_cut.*")
