"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of every labelled text with Spark and keeps one
matrix of log-probabilities (languages x hash buckets), whose size depends on
neither the number nor the length of the texts. The matrix is broadcast, and
Arrow batches of texts are scored with numpy.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# n-grams of 1 to 3 letters fall into this many buckets.
BUCKETS = 1 << 16
ORDERS = (1, 2, 3)
SMOOTHING = 0.5
# Texts are scored in blocks of about this many characters, to bound memory.
BLOCK_CHARS = 1 << 18
UNDETERMINED = "und"
# A text fits its language if its n-grams are as likely as in all but this share of the labelled texts, less a margin in nats.
UNUSUAL_SHARE, FIT_MARGIN = 0.001, 1.0
# Odd multipliers that spread code points over the hash space, one per place in an n-gram.
_MIX = np.array([2654435761, 2246822519, 3266489917], dtype=np.uint32)


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of each bucket (one row per language) and log-priors."""

    languages: list[str]
    log_prob: np.ndarray
    log_prior: np.ndarray


@functools.cache
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def _letters(text: str) -> np.ndarray:
    """Lower-case code points of a text, each run of other characters as one space, framed by spaces."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _is_letter()[points]
    keep = letter.copy()
    keep[0] = True
    keep[1:] |= letter[:-1]
    return np.where(letter, points, 32)[keep].astype(np.uint32)


def _blocks(texts: list[str | None]) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Runs of texts that have letters: their numbers and their code points, about BLOCK_CHARS in all."""
    numbers, parts, size = [], [], 0
    for i, text in enumerate(texts):
        points = _letters(text) if text else None
        if points is None or len(points) < 2:
            continue
        numbers.append(i)
        parts.append(points)
        size += len(points)
        if size >= BLOCK_CHARS:
            yield np.array(numbers), parts
            numbers, parts, size = [], [], 0
    if numbers:
        yield np.array(numbers), parts


def _buckets(parts: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, every n-gram's bucket and the place of its text in ``parts``."""
    points = np.concatenate(parts)
    owner = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    for n in ORDERS:
        count = len(points) - n + 1
        if count <= 0:
            return
        mixed = np.zeros(count, np.uint32)
        for j in range(n):
            mixed += points[j : j + count] * _MIX[j]
            mixed ^= mixed >> np.uint32(15)
        mixed *= np.uint32(2246822519 + 2 * n)
        inside = owner[:count] == owner[n - 1 :]
        yield (mixed >> np.uint32(16))[inside], owner[:count][inside]


def _count_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    totals: dict[str, np.ndarray] = {}
    texts: dict[str, int] = {}
    for batch in batches:
        for lang, group in batch.groupby("lang"):
            total = totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
            texts[lang] = texts.get(lang, 0) + len(group)
            for _, parts in _blocks(group["text"].tolist()):
                for bucket, _ in _buckets(parts):
                    total += np.bincount(bucket, minlength=BUCKETS)
    for lang, total in totals.items():
        used = np.flatnonzero(total)
        # Bucket -1 carries the number of texts, from which the priors follow.
        yield pd.DataFrame({"lang": lang, "bucket": np.append(used, -1), "n": np.append(total[used], texts[lang])})


def train(labelled: DataFrame) -> LanguageModel:
    """Fit the model on the columns ``text`` and ``lang``; rows where either is null teach nothing."""
    known = labelled.select("text", "lang").where("text is not null and lang is not null")
    counts = known.mapInPandas(_count_batches, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    table = counts.toPandas()
    languages = sorted(table["lang"].unique())
    matrix, texts = np.full((len(languages), BUCKETS), SMOOTHING), np.ones(len(languages))
    for i, lang in enumerate(languages):
        own = table[table["lang"] == lang]
        grams = own[own["bucket"] >= 0]
        matrix[i, grams["bucket"]] += grams["n"]
        texts[i] = own.loc[own["bucket"] < 0, "n"].sum()
    log_prob = np.log(matrix / matrix.sum(axis=1, keepdims=True))
    return LanguageModel(languages, log_prob.astype(np.float32), np.log(texts / texts.sum()))


def score_texts(model: LanguageModel, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The likeliest language of each text, its posterior probability, and the mean log-probability of the text's n-grams in it."""
    found, score, fit = [UNDETERMINED] * len(texts), np.zeros(len(texts)), np.full(len(texts), -np.inf)
    if not model.languages:
        return found, score, fit
    for numbers, parts in _blocks(texts):
        joint = np.tile(model.log_prior, (len(parts), 1))
        grams = np.zeros(len(parts))
        for bucket, owner in _buckets(parts):
            grams += np.bincount(owner, minlength=len(parts))
            for i, row in enumerate(model.log_prob):
                joint[:, i] += np.bincount(owner, weights=row[bucket], minlength=len(parts))
        best = joint.argmax(axis=1)
        posterior = 1 / np.exp(joint - joint.max(axis=1, keepdims=True)).sum(axis=1)
        score[numbers] = posterior
        fit[numbers] = (joint.max(axis=1) - model.log_prior[best]) / grams
        for number, i in zip(numbers, best, strict=True):
            found[number] = model.languages[i]
    return found, score, fit


def identify(model: LanguageModel, text: Column) -> Column:
    """A struct column (``lang``, ``score``, ``fit``) for a text column.

    ``lang`` is one of the languages learned, or ``und`` with score 0 where the
    text is null or holds no letter, or where no labelled text was given.
    ``score`` is the posterior probability of ``lang`` among the languages
    learned; ``fit``, the mean log-probability of the text's n-grams, tells
    whether it is in any of them.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, fit double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            lang, score, fit = score_texts(shared.value, texts.tolist())
            yield pd.DataFrame({"lang": lang, "score": score, "fit": fit})

    # Else a filter on the result scores each text once more, in another Python process.
    return predict.asNondeterministic()(text)


def least_fits(model: LanguageModel, labelled: DataFrame) -> dict[str, float]:
    """The least ``fit`` that is usual for texts of each language, from the columns ``text`` and ``lang``."""
    known = labelled.where("text is not null and lang is not null").select("lang", identify(model, F.col("text")).alias("found"))
    usual = known.where("found.lang = lang").groupBy("lang").agg(F.percentile_approx("found.fit", UNUSUAL_SHARE).alias("fit"))
    return {row["lang"]: row["fit"] - FIT_MARGIN for row in usual.collect()}

