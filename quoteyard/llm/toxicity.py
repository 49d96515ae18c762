"""Toxicity scores from the most similar labelled examples.

Texts are TF-IDF vectors over all their words; words typical of toxic examples
weigh more, as a few of them decide the label of a long text. A block-max
inverted index holds the vectors of a bounded sample of labelled examples: per
word its weight in each example, and per block of examples the largest such
weight. Common words have a weight for every example, which a matrix product
adds up for many texts at once. A query adds the maxima of its other words to
bound every block, opens blocks from the
highest bound down, and stops when no unopened block can hold one of the k
nearest examples, so the result equals a full search by cosine. The neighbours
vote, the closest ones most, and a monotone curve fitted on the examples' own
leave-one-out votes turns votes into probabilities.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteyard.llm.samples import labelled_texts

# Bounds of the sample of examples: their number and the bytes of any one of them.
EXAMPLES, EXAMPLE_BYTES = 8000, 1 << 16
NEIGHBOURS = 15
BLOCK = 64
# Words in this share of the examples have a weight stored for every example, others only where they occur.
COMMON_SHARE = 1 / 32
# Texts whose scores by common words are worked out together.
TOGETHER = 64
# Blocks that are opened first; each further step opens twice as many.
OPENED = 16
# A neighbour votes with its cosine over its distance from 1, which counts as this much at least.
LEAST_DISTANCE = 0.001
# The base rate votes with this weight.
BASE_WEIGHT = 0.5
WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class ExampleIndex:
    """Inverted index of the examples, and the curve that calibrates votes."""

    words: dict[str, int]  # common ones first
    factors: np.ndarray  # weight of each word, and last that of words in no example
    common: np.ndarray  # common words x examples
    entries: np.ndarray  # where each other word's blocks start in the next two
    block: np.ndarray
    block_max: np.ndarray
    postings: np.ndarray  # where the examples of each word and block start in the next two
    place: np.ndarray
    weight: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    votes: np.ndarray
    rates: np.ndarray


def _counts(words: dict[str, int], text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of a text's distinct words, ``len(words)`` for unknown ones, and their term frequencies."""
    counts = Counter(WORD.findall((text or "").lower()))
    terms = np.fromiter((words.get(w, len(words)) for w in counts), np.int64, len(counts))
    return terms, 1 + np.log(np.fromiter(counts.values(), np.float64, len(counts)))


def _vector(index: ExampleIndex, text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the known words in a text, and their weights in its normalised vector over all words."""
    terms, tf = _counts(index.words, text)
    weights = tf * index.factors[terms]
    known = terms < len(index.words)
    return terms[known], weights[known] / max(np.sqrt((weights**2).sum()), 1e-300)


def _runs(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``first[i]`` and the numbers after it, ``counts[i]`` in all, for each i."""
    return np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def _common_scores(index: ExampleIndex, vectors: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """What common words add to the cosine of each vector and example, as one matrix product."""
    dense = np.zeros((len(vectors), len(index.common)), np.float32)
    for row, (terms, weights) in zip(dense, vectors, strict=True):
        held = terms < len(index.common)
        row[terms[held]] = weights[held]
    return dense @ index.common


def nearest(
    index: ExampleIndex, terms: np.ndarray, weights: np.ndarray, k: int = NEIGHBOURS, leave_out: int = -1, common: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """The k examples of highest cosine above 0, ties by place in the index, and their cosines.

    ``leave_out`` is an example that may not be found; ``common`` are the
    vector's scores by common words where they are known already.
    """
    found, cosines = np.empty(0, np.int64), np.empty(0)
    if not len(terms):
        return found, cosines
    common = (_common_scores(index, [(terms, weights)])[0] if common is None else common).reshape(-1, BLOCK)
    is_rare = terms >= len(index.common)
    terms, weights = terms[is_rare], weights[is_rare]
    counts = index.entries[terms + 1] - index.entries[terms]
    entries, weights = _runs(index.entries[terms], counts), np.repeat(weights, counts)
    blocks = index.block[entries]
    bounds = common.max(axis=1) + np.bincount(blocks, weights * index.block_max[entries], len(common))
    order = np.argsort(-bounds, kind="stable")
    begin, size = 0, OPENED
    while begin < len(order):
        least = cosines[-1] - 1e-6 if len(cosines) == k else 0.0
        step = order[begin : begin + size]
        step = step[bounds[step] > least]
        if not len(step):
            break
        opened = np.zeros(len(bounds), bool)
        opened[step] = True
        held = opened[blocks]
        own = entries[held]
        counts = index.postings[own + 1] - index.postings[own]
        at = _runs(index.postings[own], counts)
        scores = np.bincount(index.place[at], np.repeat(weights[held], counts) * index.weight[at], len(bounds) * BLOCK).astype(np.float64)
        scores.reshape(-1, BLOCK)[step] += common[step]
        near = np.flatnonzero(scores > 0)
        near = near[near != leave_out]
        found, cosines = np.append(found, near), np.append(cosines, scores[near])
        if len(cosines) > k:  # only the k highest and their ties are worth sorting
            high = cosines >= np.partition(cosines, -k)[-k]
            found, cosines = found[high], cosines[high]
        best = np.lexsort((found, -cosines))[:k]
        found, cosines = found[best], cosines[best]
        begin, size = begin + size, 2 * size
    return found, cosines


def nearest_to_all(index: ExampleIndex, texts: list[str | None], leave_out: list[int] | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``nearest`` for each text; some texts at a time share the product for common words."""
    for begin in range(0, len(texts), TOGETHER):
        vectors = [_vector(index, text) for text in texts[begin : begin + TOGETHER]]
        for i, (vector, common) in enumerate(zip(vectors, _common_scores(index, vectors), strict=True), start=begin):
            yield nearest(index, *vector, leave_out=leave_out[i] if leave_out else -1, common=common)


def _vote(index: ExampleIndex, found: np.ndarray, cosines: np.ndarray) -> float:
    """Share of toxic neighbours, the closest ones counting most; weak neighbours count little against the base rate."""
    closeness = cosines / np.maximum(1 - cosines, LEAST_DISTANCE)
    base = index.labels.mean() if len(index.labels) else 0.0
    return float((base * BASE_WEIGHT + closeness @ index.labels[found]) / (BASE_WEIGHT + closeness.sum()))


def _monotone(votes: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of label 1 that rise with the vote: neighbours that fall are pooled until none does."""
    pools: list[list[float]] = []  # sum of labels, size, smallest and largest vote
    # Among equal votes label 1 comes first, so that they end in one pool.
    for vote, label in sorted(zip(votes.tolist(), labels.tolist(), strict=True), key=lambda x: (x[0], -x[1])):
        pools.append([label, 1, vote, vote])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            total, size, _, high = pools.pop()
            pools[-1][0] += total
            pools[-1][1] += size
            pools[-1][3] = high
    edges = [(v, (p[0] + 0.5 * v) / (p[1] + 0.5)) for p in pools for v in (p[2], p[3])]
    return np.array([e[0] for e in edges]), np.maximum.accumulate([e[1] for e in edges])


def _factors(terms: np.ndarray, toxic: np.ndarray, n_words: int, labels: np.ndarray) -> np.ndarray:
    """Inverse document frequency of each word, raised for words typical of toxic examples by the root of their chi-square.

    ``terms`` are the distinct words of all examples, ``toxic`` the labels of
    those examples. The last factor is that of words in no example.
    """
    total, positive = len(labels), labels.sum()
    every = np.bincount(terms, minlength=n_words + 1).astype(np.float64)
    with_ = np.bincount(terms, toxic, minlength=n_words + 1)
    excess = np.maximum(with_ * total - every * positive, 0)
    spread = every * (total - every) * positive * (total - positive)
    chi2 = np.divide(total * excess**2, spread, out=np.zeros(n_words + 1), where=spread > 0)
    return (np.log((1 + total) / (1 + every)) + 1) * (1 + np.sqrt(chi2))


def build_index(ids: list[int], texts: list[str], labels: np.ndarray) -> ExampleIndex:
    """Index examples and calibrate their votes; without examples every score is 0."""
    frequency = Counter(word for text in texts for word in set(WORD.findall(text.lower())))
    ordered = sorted(frequency, key=lambda word: (-frequency[word], word))
    words = {word: i for i, word in enumerate(ordered)}
    n_common = sum(n >= COMMON_SHARE * len(texts) for n in frequency.values())
    counted = [_counts(words, text) for text in texts]
    sizes = np.array([len(terms) for terms, _ in counted], np.int64)
    terms = np.concatenate([np.empty(0, np.int64), *(terms for terms, _ in counted)])
    weights = np.concatenate([np.empty(0), *(tf for _, tf in counted)])
    owner = np.repeat(np.arange(len(texts)), sizes)
    factors = _factors(terms, labels[owner], len(words), labels)
    weights *= factors[terms]
    weights /= np.sqrt(np.bincount(owner, weights**2, minlength=len(texts)))[owner]
    # Examples with the same heaviest common word side by side keep the blocks' maxima tight.
    heaviest = np.full(len(texts), len(words))
    ascending = np.argsort(weights, kind="stable")
    ascending = ascending[terms[ascending] < n_common]
    heaviest[owner[ascending]] = terms[ascending]
    order = np.lexsort((np.array(ids, np.int64), heaviest))
    place = np.empty(len(texts), np.int64)
    place[order] = np.arange(len(texts))
    place = place[owner]
    blocks = max(1, -(-len(texts) // BLOCK))
    common = np.zeros((n_common, blocks * BLOCK), np.float32)
    held = terms < n_common
    common[terms[held], place[held]] = weights[held]
    terms, place, weights = terms[~held], place[~held], weights[~held]
    by_word = np.lexsort((place, terms))
    terms, place, weights = terms[by_word], place[by_word], weights[by_word]
    block = place // BLOCK
    opens = np.flatnonzero(np.append(True, (terms[1:] != terms[:-1]) | (block[1:] != block[:-1]))) if len(terms) else np.empty(0, np.int64)
    index = ExampleIndex(
        words,
        factors,
        common,
        np.searchsorted(terms[opens], np.arange(len(words) + 1)),
        block[opens].astype(np.int32),
        np.maximum.reduceat(weights, opens) if len(opens) else np.empty(0),
        np.append(opens, len(terms)),
        place.astype(np.int32),
        weights,
        np.array(ids, np.int64)[order],
        labels[order].astype(np.float64),
        np.zeros(1),
        np.zeros(1),
    )
    if not texts:
        return index
    votes = np.array([_vote(index, *near) for near in nearest_to_all(index, [texts[i] for i in order], list(range(len(order))))])
    curve = _monotone(votes, index.labels)
    return replace(index, votes=curve[0], rates=curve[1])


def train(documents: DataFrame, labels: DataFrame) -> ExampleIndex:
    """Index a bounded sample of the texts that have a ``label`` (1 toxic); equal texts enter once."""
    rows = labelled_texts(documents, labels, EXAMPLES, EXAMPLE_BYTES)
    return build_index([r["doc_id"] for r in rows], [r["text"] for r in rows], np.array([int(r["label"]) for r in rows]))


def toxicity(index: ExampleIndex, text: Column) -> Column:
    """A struct column: ``score``, the probability that a text is toxic, and ``evidence``, the ids and cosines of the examples that voted.

    A text that shares no word with any example, an empty or a null one, has no
    evidence and the score that the base rate gives.
    """
    shared = SparkSession.active().sparkContext.broadcast(index)

    @F.pandas_udf("score double, evidence array<struct<doc_id: long, cosine: double>>")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for texts in batches:
            rows = []
            for found, cosines in nearest_to_all(known, texts.tolist()):
                score = float(np.interp(_vote(known, found, cosines), known.votes, known.rates))
                rows.append((score, [{"doc_id": int(i), "cosine": float(c)} for i, c in zip(known.ids[found], cosines, strict=True)]))
            yield pd.DataFrame(rows, columns=["score", "evidence"])

    return predict(text)
