"""How two tokenizers cut the same texts: a byte-level BPE (A) and a SentencePiece model (B).

Where tokens of both end at the same byte, the text is cut into groups, and the
two tokens that end there are linked. Most groups hold one token of each with
equal bytes. Those are the fast path: a table from A ids to the B ids of equal
bytes recognises them, and they are counted in vectors as long as the
vocabulary. Only the links of other groups are counted as pairs in a shuffle.

No token of either spans the space before a word. So the distinct words of many
texts are encoded once, and each text is put together from its words.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteyard.session import new_output_dir

# Pre-tokens of the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The fast encoder recurses over white space, so longer runs go to the slower one.
_LONG_SPACE = re.compile(r"\s{100000}")
# Characters of text whose distinct words are encoded together, about.
SLICE = 1 << 22
_COLUMNS = {"n_a": "long", "n_b": "long", "n_groups": "long", "n_links": "long", "groups_sha256": "string"}


def _byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write for bytes: printable Latin-1 for itself, the others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Aligned(NamedTuple):
    """One text: its numbers of tokens, the two tokens that end each group, and the groups as ``a1,a2|b1;a3|b2,b3``."""

    n_a: int
    n_b: int
    link_a: np.ndarray
    link_b: np.ndarray
    groups: str


class _Words(NamedTuple):
    """Words with a space before each; the links of word i are those from ``first_link[i]`` to ``first_link[i + 1]``."""

    kept: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    first_link: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray
    groups: list[str]


class Tokenizers:
    """Both tokenizers from the contents of their files, which travel to the tasks."""

    def __init__(self, byte_bpe: str, pieces: bytes):
        self.byte_bpe, self.model = byte_bpe, pieces

    @classmethod
    def read(cls, byte_bpe: str, pieces: str) -> Tokenizers:
        """From the paths of a tokenizers JSON file, whose ids are in the order of its merges, and of a SentencePiece model."""
        with open(byte_bpe, encoding="utf-8") as a, open(pieces, "rb") as b:
            return cls(a.read(), b.read())

    def __getstate__(self) -> dict:
        return {"byte_bpe": self.byte_bpe, "model": self.model}

    @cached_property
    def bytes_a(self) -> list[bytes]:
        letters = _byte_letters()
        vocabulary = json.loads(self.byte_bpe)["model"]["vocab"]
        table = [b""] * (max(vocabulary.values()) + 1)
        for token, number in vocabulary.items():
            table[number] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        return table

    @cached_property
    def pieces(self):
        import sentencepiece

        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def bytes_b(self) -> list[bytes]:
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        return [bytes([int(n[3:5], 16)]) if self.pieces.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]

    @cached_property
    def same(self) -> np.ndarray:
        """For each A id the B id of equal bytes, or -1; a piece goes before a single byte."""
        known = {token: i for i, token in enumerate(self.bytes_b) if self.pieces.is_byte(i)}
        known |= {token: i for i, token in enumerate(self.bytes_b) if not self.pieces.is_byte(i)}
        return np.array([known.get(token, -1) for token in self.bytes_a])

    @cached_property
    def _fast(self):
        import tiktoken

        special = {t["content"] for t in json.loads(self.byte_bpe)["added_tokens"]}
        ranks = {token: i for i, token in enumerate(self.bytes_a) if token.decode("utf-8", "replace") not in special}
        return tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def _slow(self):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(self.byte_bpe)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def encode_a(self, text: str) -> list[int]:
        if len(text) > 100_000 and _LONG_SPACE.search(text):
            return self._slow.encode(text, add_special_tokens=False).ids
        return self._fast.encode_ordinary(text)

    @cached_property
    def _lengths(self) -> tuple[np.ndarray, np.ndarray]:
        return tuple(np.array([len(token) for token in table]) for table in (self.bytes_a, self.bytes_b))

    @cached_property
    def _written(self) -> tuple[np.ndarray, ...]:
        """Decimal ids with what follows them: another id of the group, or the end of its part."""
        write = lambda table, end: np.array([f"{i}{end}" for i in range(len(table))], object)
        return write(self.bytes_a, ","), write(self.bytes_a, "|"), write(self.bytes_b, ","), write(self.bytes_b, ";")

    @cached_property
    def _between_words(self) -> re.Pattern:
        """Spaces after other than white space: no pre-token of A spans one, nor does a piece of B, unless its model says so."""
        return re.compile(r" (?<=\S )(?!\Z)" if not any(re.search(rb"[^\s] ", piece) for piece in self.bytes_b) else r"(?!)")

    def align(self, texts: list[str]) -> Iterator[Aligned | None]:
        """How A and B cut a space and each text; None where a text is empty or a tokenizer does not keep all bytes.

        Tokens of both end with each word, so every distinct word is encoded once.
        """
        split = [self._between_words.split(text) if text else [] for text in texts]
        words = [*chain.from_iterable(split)]
        distinct = dict.fromkeys(words)
        known = self._align_words([*distinct])
        distinct.update(zip(distinct, range(len(distinct)), strict=True))
        codes = np.fromiter(map(distinct.__getitem__, words), np.int64, len(words))
        stops = np.cumsum([len(own) for own in split])
        # The links of every text, one after the other.
        n_links = np.diff(known.first_link)[codes]
        link_stops = np.append(0, np.cumsum(n_links))
        places = np.arange(link_stops[-1]) + np.repeat(known.first_link[codes] - link_stops[:-1], n_links)
        for own, stop in zip(split, stops.tolist(), strict=True):
            at = codes[stop - len(own) : stop]
            if not own or not known.kept[at].all():
                yield None
                continue
            links = places[link_stops[stop - len(own)] : link_stops[stop]]
            groups = "".join([known.groups[i] for i in at.tolist()])[:-1]
            yield Aligned(int(known.n_a[at].sum()), int(known.n_b[at].sum()), known.link_a[links], known.link_b[links], groups)

    def _align_words(self, words: list[str]) -> _Words:
        data = [b" " + word.encode() for word in words]
        encoded = [self.encode_a(" " + word) for word in words], self.pieces.encode(words, num_threads=1)
        tables = self.bytes_a, self.bytes_b
        kept = np.ones(len(words), bool)
        for ids, table in zip(encoded, tables, strict=True):
            kept &= [b"".join([table[i] for i in own]) == word for own, word in zip(ids, data, strict=True)]
        for i in np.flatnonzero(~kept).tolist():
            encoded[0][i] = encoded[1][i] = []
        n_a, n_b = (np.array([len(own) for own in ids], np.int64) for ids in encoded)
        a, b = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in encoded)
        ends = (np.cumsum(length[ids]) for length, ids in zip(self._lengths, (a, b), strict=True))
        _, last_a, last_b = np.intersect1d(*ends, assume_unique=True, return_indices=True)
        parts = self._describe(a, b, last_a, last_b)
        cuts = np.append(0, np.cumsum(n_a + n_b)).tolist()
        first_link = np.searchsorted(last_a, np.append(0, np.cumsum(n_a)))
        return _Words(kept, n_a, n_b, first_link, a[last_a], b[last_b], ["".join(parts[i:j]) for i, j in pairwise(cuts)])

    def _describe(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> list[str]:
        """The groups as text, a string for each token: ``a1,a2|b1;a3|b2,b3;``."""
        parts = np.empty(len(a) + len(b), object)
        middle_a, end_a, middle_b, end_b = self._written
        for ids, last, middle, end, before in ((a, last_a, middle_a, end_a, last_b), (b, last_b, middle_b, end_b, last_a)):
            written = middle[ids]
            written[last] = end[ids[last]]
            group = np.searchsorted(last, np.arange(len(ids)))
            # Tokens of the other side that come first: those of earlier groups, for B also those of its own group.
            others = np.append(0, before + 1)
            parts[np.arange(len(ids)) + others[group + (ids is b)]] = written
        return parts.tolist()


def _slices(texts: list[str | None]) -> Iterator[list[str]]:
    """The texts in turn, in lists of about SLICE characters."""
    own, size = [], 0
    for text in texts:
        own.append(text or "")
        size += len(own[-1])
        if size >= SLICE:
            yield own
            own, size = [], 0
    if own:
        yield own


def _counted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(values, return_counts=True)


def align_texts(documents: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """Token and group counts of every document with its links, distinct ones once.

    ``same_ids`` and ``same_n`` are the fast path's A ids and how often each is
    linked; ``pairs`` holds the other links. ``row`` tells equal documents apart.
    Texts without tokens get zeros, an empty ``groups_sha256`` and no links.
    """
    sent = documents.sparkSession.sparkContext.broadcast(tokenizers)
    size_b = 1 << 32

    def aligned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = sent.value
        for batch in batches:
            rows = []
            for found in chain.from_iterable(map(own.align, _slices(batch["text"].tolist()))):
                if found is None:
                    rows.append((0, 0, 0, 0, "", [], [], []))
                    continue
                n_a, n_b, link_a, link_b, groups = found
                same = own.same[link_a] == link_b
                ids, times = _counted(link_a[same])
                pairs, often = _counted(link_a[~same] * size_b + link_b[~same])
                others = [{"a": p // size_b, "b": p % size_b, "n": n} for p, n in zip(pairs.tolist(), often.tolist(), strict=True)]
                digest = hashlib.sha256(groups.encode()).hexdigest()
                rows.append((n_a, n_b, len(link_a), len(link_a), digest, ids, times, others))
            out = pd.DataFrame(rows, columns=[*_COLUMNS, "same_ids", "same_n", "pairs"])
            yield pd.concat([batch[["row", "doc_id"]].reset_index(drop=True), out], axis=1)

    texts = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    kinds = ", ".join(f"{name} {kind}" for name, kind in _COLUMNS.items())
    doc_id = documents.schema["doc_id"].dataType.simpleString()
    return texts.mapInPandas(
        aligned, f"row long, doc_id {doc_id}, {kinds}, same_ids array<int>, same_n array<int>, pairs array<struct<a: int, b: int, n: int>>"
    )


def _same_counts(aligned: DataFrame, size: int) -> np.ndarray:
    """How often the corpus links each A id with the B id of equal bytes."""

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            if len(batch):
                np.add.at(total, np.concatenate(batch["same_ids"].to_numpy()).astype(np.int64), np.concatenate(batch["same_n"].to_numpy()))
        used = np.flatnonzero(total)
        yield pd.DataFrame({"id": used, "n": total[used]})

    counts = np.zeros(size, np.int64)
    # At most one row for each id of the vocabulary.
    for row in aligned.select("same_ids", "same_n").mapInPandas(add_up, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        counts[row.id] = row.n
    return counts


def align_corpus(documents: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """Each document's tokens, groups and links, judged by how common its links are in the corpus.

    Reads ``doc_id`` and ``text``; other columns are ignored. An id pair's count
    is the number of links of the corpus that hold it. ``n_best`` counts the
    document's links whose pair is the commonest of its B id, ties included, and
    ``count_sum`` adds up the counts of its links. Equal rows stay apart.
    """
    spark = documents.sparkSession
    folder = new_output_dir(spark, "alignment")
    align_texts(documents, tokenizers).write.parquet(f"{folder}/documents")
    aligned = spark.read.parquet(f"{folder}/documents")

    pairs = aligned.select("row", F.inline("pairs"))
    pairs.groupBy("a", "b").agg(F.sum("n").alias("count")).write.parquet(f"{folder}/pairs")
    # Read back, the table's size is known when its join is planned.
    counts = spark.read.parquet(f"{folder}/pairs")

    same, partner = _same_counts(aligned, len(tokenizers.same)), tokenizers.same
    best = np.zeros(len(tokenizers.bytes_b), np.int64)
    for row in counts.groupBy("b").agg(F.max("count").alias("count")).collect():  # one row for each id of B at most
        best[row.b] = row["count"]
    np.maximum.at(best, partner[partner >= 0], same[partner >= 0])
    is_best = (partner >= 0) & (same == best[partner])

    @F.pandas_udf("best long, total long")
    def fast_path(ids: pd.Series, times: pd.Series) -> pd.DataFrame:
        found = [(int(n[is_best[i]].sum()), int((n * same[i]).sum())) for i, n in zip(ids, times, strict=True)]
        return pd.DataFrame(found, columns=["best", "total"])

    most = spark.createDataFrame(pd.DataFrame({"b": np.arange(len(best)), "most": best}), "b int, most long")
    judged = counts.join(F.broadcast(most), "b").select("a", "b", "count", (F.col("count") == F.col("most")).alias("is_best"))
    others = (
        pairs.join(judged, ["a", "b"])
        .groupBy("row")
        .agg(F.sum(F.when(F.col("is_best"), F.col("n")).otherwise(0)).alias("_best"), F.sum(F.col("n") * F.col("count")).alias("_total"))
    )
    scored = aligned.select("row", "doc_id", *_COLUMNS, fast_path("same_ids", "same_n").alias("_same")).join(others, "row", "left")
    return scored.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        (F.col("_same.best") + F.coalesce("_best", F.lit(0))).alias("n_best"),
        (F.col("_same.total") + F.coalesce("_total", F.lit(0))).alias("count_sum"),
        "groups_sha256",
    )
