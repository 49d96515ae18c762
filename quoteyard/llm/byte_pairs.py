"""Byte-level BPE encoding and decoding with a given vocabulary of ranks.

A corpus holds far fewer distinct words than words. Each block of documents is
split into pre-tokens, which are numbered within the block: the documents keep
the numbers by position, and every distinct word goes through one shuffle in
which the same words of all blocks meet and are encoded once. The words of a
block travel in one compressed list for each bucket of words. The ids are joined
back to their block and put in place by position. Decoding looks ids up in the
table of token bytes, whose size is that of the vocabulary.
"""

from __future__ import annotations

import base64
import functools
import json
import unicodedata
import zlib
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteyard.llm import slices

# Characters that are split at a time, and in one block of documents, about.
PART_CHARS, BLOCK_CHARS = 1 << 17, 1 << 21
OTHER, LETTER, NUMBER, SPACE, EDGE = range(5)
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
ENDINGS = ["s", "t", "re", "ve", "m", "ll", "d"]


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a ``.tiktoken`` file, which the driver can read: lines of a base64 token and its id."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, file))}


def _tokens(ranks: dict[bytes, int]) -> dict[int, bytes]:
    return {rank: token for token, rank in ranks.items()}


@functools.cache
def _classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(i))[0], OTHER) for i in range(0x110000)), np.uint8, 0x110000)
    table[WHITE_SPACE] = SPACE
    return table


def pre_token_starts(points: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Where pre-tokens start: runs of letters, of numbers, of white space and of other characters.

    The last of several white-space characters stands alone, or with the run
    after it if it is a space. After an apostrophe that no space precedes, the
    usual English endings are pre-tokens.
    """
    start = np.append(True, classes[1:] != classes[:-1])
    last = np.flatnonzero((classes[:-1] == SPACE) & (classes[1:] < SPACE))
    start[last] = True
    start[last[points[last] == 0x20] + 1] = False
    quotes = np.flatnonzero((points[:-1] == 0x27) & start[:-1] & (classes[1:] == LETTER))
    for i in quotes:
        after = "".join(map(chr, points[i + 1 : i + 3]))
        ending = next((e for e in ENDINGS if after.startswith(e)), None)
        if ending:
            start[i + 1] = False
            start[i + 1 + len(ending) : i + 2 + len(ending)] = True
    return np.flatnonzero(start)


def _first_of_each(numbers: np.ndarray, count: int) -> np.ndarray:
    """Where each of ``count`` numbers occurs first."""
    first = np.zeros(count, np.int64)
    first[numbers[::-1]] = np.arange(len(numbers))[::-1]
    return first


def _same_slices(points: np.ndarray, starts: np.ndarray, stops: np.ndarray, model: np.ndarray) -> bool:
    """Whether each slice equals the one whose number ``model`` gives."""
    lengths = stops - starts
    if (lengths != lengths[model]).any():
        return False
    shifts, ends = starts[model] - starts, np.cumsum(lengths)
    # About PART_CHARS characters are compared at a time, however long the text is.
    for part in np.split(np.arange(len(starts)), np.flatnonzero(np.diff(ends // PART_CHARS)) + 1):
        size = lengths[part]
        own = np.repeat(starts[part] - np.cumsum(size) + size, size) + np.arange(size.sum())
        if (points[own] != points[own + np.repeat(shifts[part], size)]).any():
            return False
    return True


def split_texts(texts: list[str]) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Number the distinct pre-tokens of some texts: the numbers by position, their count per text, and the words."""
    joined = "\0".join([*texts, ""])
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    classes = _classes()[points]
    classes[ends] = EDGE
    starts = pre_token_starts(points, classes)
    stops = np.append(starts[1:], len(points))
    hashes = slices.SliceHashes(points)(starts, stops)
    real = classes[starts] != EDGE
    starts, stops, hashes = starts[real], stops[real], hashes[real]
    numbers, distinct = pd.factorize(hashes)
    first = _first_of_each(numbers, len(distinct))
    if not _same_slices(points, starts, stops, first[numbers]):
        # Different words can have equal hashes; the words themselves decide then.
        numbers, distinct = pd.factorize(np.array([joined[i:j] for i, j in zip(starts, stops)], object))
        first = _first_of_each(numbers, len(distinct))
    counts = np.diff(np.append(0, np.searchsorted(starts, ends)))
    return numbers, counts, [joined[starts[i] : stops[i]] for i in first]


def _grouped(ids: list, texts: list[str], most: int) -> Iterator[tuple[list, list[str]]]:
    """Runs of documents of about ``most`` characters."""
    begin, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text) + 1
        if size >= most:
            yield ids[begin : i + 1], texts[begin : i + 1]
            begin, size = i + 1, 0
    if begin < len(texts):
        yield ids[begin:], texts[begin:]


def _number_block(texts: list[str]) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """As ``split_texts``, part by part; frequent words come early and have small numbers."""
    known: dict[str, int] = {}
    numbers, counts = [], []
    for _, part in _grouped(texts, texts, PART_CHARS):
        own, per_text, words = split_texts(part)
        places = np.fromiter((known.setdefault(w, len(known)) for w in words), np.uint32, len(words))
        numbers.append(places[own])
        counts.append(per_text)
    return np.concatenate(numbers), np.concatenate(counts), list(known)


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, list, list[str]]]:
    """Blocks of documents, numbered alike whenever the same table is read."""
    partition, at = TaskContext.get().partitionId(), 0
    for batch in batches:
        for ids, texts in _grouped(batch["doc_id"].tolist(), [t or "" for t in batch["text"]], BLOCK_CHARS):
            yield (partition << 24) + at, ids, texts
            at += 1


def _bucket_of(words: list[str], buckets: int) -> np.ndarray:
    return np.fromiter((zlib.crc32(w.encode("utf-8", "surrogatepass")) % buckets for w in words), np.uint32, len(words))


def _pack(numbers: np.ndarray) -> bytes:
    """Numbers by order of their bytes, so that the many zeros of high order compress to little."""
    return zlib.compress(np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes(), 2)


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).view("<u4").ravel()


def encode_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merge neighbouring tokens, the pair of lowest rank first, until no pair is in the vocabulary."""
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    stops = list(range(1, size + 1))  # where the token that starts here ends; 0 where none starts
    starts = list(range(-1, size))  # where the token that ends here starts
    pairs = [(ranks[word[i : i + 2]], i, i + 2) for i in range(size - 1) if word[i : i + 2] in ranks]
    heapify(pairs)
    while pairs:
        _, start, stop = heappop(pairs)
        middle = stops[start]
        if not 0 < middle < stop or stops[middle] != stop:
            continue  # one of the two has been merged with another token since
        stops[start], stops[middle], starts[stop] = stop, 0, start
        if stop < size and (rank := ranks.get(word[start : stops[stop]])) is not None:
            heappush(pairs, (rank, start, stops[stop]))
        if start and (rank := ranks.get(word[starts[start] : stop])) is not None:
            heappush(pairs, (rank, starts[start], stop))
    return [ranks[word[i:stop]] for i, stop in enumerate(stops) if stop]


def _reassemble(blocks: pd.DataFrame, encoded: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for block in blocks.itertuples():
        bucket = _unpack(block.buckets)
        ids = np.empty(len(bucket), object)
        for own in encoded.itertuples():
            flat, places = _unpack(own.ids), np.flatnonzero(bucket == own.bucket)
            stops = np.cumsum(_unpack(own.lengths), dtype=np.int64)
            if len(stops) != len(places):
                raise RuntimeError("the documents changed between two readings; encode a stored table")
            for place, start, stop in zip(places, np.append(0, stops[:-1]), stops, strict=True):
                ids[place] = flat[start:stop].tobytes()
        numbers, stops = _unpack(block.numbers), np.cumsum(block.counts)
        for doc_id, start, stop in zip(block.ids, np.append(0, stops[:-1]), stops, strict=True):
            rows.append((doc_id, np.frombuffer(b"".join(ids[numbers[start:stop]]), np.int32)))
    return pd.DataFrame(rows, columns=["doc_id", "ids"])


def _join_tokens(batch: pd.Series, tokens: dict[int, bytes]) -> pd.Series:
    token = tokens.__getitem__
    return pd.Series([b"".join(map(token, one.tolist())) for one in batch], dtype=object)


def encode(documents: DataFrame, ranks: dict[bytes, int], as_bytes: bool = False) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every document; null and empty texts have no ids.

    With ``as_bytes`` also ``packed``, the ids as unsigned 32-bit numbers, the
    lowest byte first, and ``decoded``, the bytes that they stand for. Both are
    made where the ids are, which spares sending these to Python again.

    ``documents`` is read twice and must be a stored table, whose rows come in
    the same order each time; a difference ends the job with an error.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(ranks)
    tokens = spark.sparkContext.broadcast(_tokens(ranks)) if as_bytes else None
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block, ids, texts in _blocks(batches):
            numbers, counts, words = _number_block(texts)
            row = {"block": block, "ids": ids, "counts": counts.tolist(), "numbers": _pack(numbers), "buckets": _pack(_bucket_of(words, buckets))}
            yield pd.DataFrame([row])

    def list_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block, _, texts in _blocks(batches):
            words = _number_block(texts)[2]
            bucket = _bucket_of(words, buckets)
            order = np.argsort(bucket, kind="stable")
            own, starts = np.unique(bucket[order], return_index=True)
            lists = [json.dumps([words[i] for i in part], ensure_ascii=False) for part in np.split(order, starts[1:])] if len(own) else []
            yield pd.DataFrame({"bucket": own, "block": block, "words": [zlib.compress(x.encode("utf-8", "surrogatepass")) for x in lists]})

    def encode_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A bucket's lists follow each other, so each distinct word is encoded once.
        last, known = None, {}
        for batch in batches:
            for row in batch.itertuples():
                if row.bucket != last:
                    last, known = row.bucket, {}
                found = []
                for word in json.loads(zlib.decompress(row.words).decode("utf-8", "surrogatepass")):
                    if word not in known:
                        known[word] = encode_word(word.encode("utf-8", "replace"), shared.value)
                    found.append(known[word])
                flat = np.fromiter((i for ids in found for i in ids), np.uint32)
                lengths = np.fromiter(map(len, found), np.uint32, len(found))
                yield pd.DataFrame([{"block": row.block, "bucket": row.bucket, "lengths": _pack(lengths), "ids": _pack(flat)}])

    def reassemble(blocks: pd.DataFrame, encoded: pd.DataFrame) -> pd.DataFrame:
        whole = _reassemble(blocks, encoded)
        if tokens is None:
            return whole
        packed = pd.Series([ids.astype("<u4").tobytes() for ids in whole["ids"]], dtype=object)
        return whole.assign(packed=packed, decoded=_join_tokens(whole["ids"], tokens.value))

    texts = documents.select(F.col("doc_id").cast("string").alias("doc_id"), "text")
    placed = texts.mapInPandas(number, "block long, ids array<string>, counts array<int>, numbers binary, buckets binary")
    words = texts.mapInPandas(list_words, "bucket int, block long, words binary").repartition("bucket").sortWithinPartitions("bucket")
    encoded = words.mapInPandas(encode_words, "block long, bucket int, lengths binary, ids binary")
    schema = "doc_id string, ids array<int>" + (", packed binary, decoded binary" if as_bytes else "")
    whole = placed.groupBy("block").cogroup(encoded.groupBy("block")).applyInPandas(reassemble, schema)
    return whole.withColumn("doc_id", F.col("doc_id").cast(documents.schema["doc_id"].dataType))


def decode(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that a column of id arrays stands for."""
    table = SparkSession.active().sparkContext.broadcast(_tokens(ranks))

    @F.pandas_udf("binary")
    def join_bytes(batch: pd.Series) -> pd.Series:
        return _join_tokens(batch, table.value)

    return join_bytes(ids)
