"""Language scores and text measures against plain counts, with repeated rows, odd rows and empty tables."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quoteyard.llm import language, quality_rules

SCHEMA = "doc_id long, text string"


def grams(text: str) -> list[str]:
    letters = re.sub("[^a-z]+", " ", f" {text.lower()} ")
    return [letters[i : i + n] for n in language.ORDERS for i in range(len(letters) - n + 1)]


def posterior(learned: list[tuple[str, str]], text: str) -> dict[str, float]:
    """Naive Bayes by the book: every n-gram counted by itself."""
    joint = {}
    for lang in {lang for _, lang in learned}:
        own = [t for t, other in learned if other == lang]
        counts = Counter(g for t in own for g in grams(t))
        total = counts.total() + language.SMOOTHING * language.BUCKETS
        joint[lang] = math.log(len(own) / len(learned)) + sum(math.log((counts[g] + language.SMOOTHING) / total) for g in grams(text))
    most = max(joint.values())
    whole = sum(math.exp(v - most) for v in joint.values())
    return {lang: math.exp(v - most) / whole for lang, v in joint.items()}


def test_language_scores_equal_plain_counts(spark):
    rng = random.Random(1)

    def words(letters: str, n: int) -> str:
        return rng.choice(["", "7 ", "!"]) + ", ".join("".join(rng.choices(letters, k=rng.randint(1, 4))) for _ in range(n))

    # Few letters, so that hardly any two n-grams share a bucket.
    learned = [(words("aab", 9), "x") for _ in range(12)] + [(words("abb", 9), "y") for _ in range(7)] + [(words("aabbc", 9), "z")]
    learned += learned[:3]
    model = language.train(spark.createDataFrame(learned, "text string, lang string"))
    asked = [words("aabbc", n) for n in (1, 1, 2, 2, 3, 3, 5, 8, 20) for _ in range(4)]
    asked += asked[:2]
    found = spark.createDataFrame(list(enumerate(asked)), SCHEMA).select("text", language.identify(model, F.col("text")).alias("found"))
    for row in found.collect():
        expected = posterior(learned, row.text)
        assert row.found.score == pytest.approx(max(expected.values()), abs=1e-3)
        assert expected[row.found.lang] == pytest.approx(max(expected.values()), abs=1e-3)


def measures(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(3)}
    lines = text.split("\n")
    twice = [i for i, line in enumerate(lines) if re.search(r"[^\x20\x09-\x0D]", line) and line in lines[:i]]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(twice), len(repeated)


def test_text_measures_equal_plain_counts(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choices(["a", "b", "c#", "é", "中", "𝄞", " ", " ", "\n", "\t", "\x0b", " ", "\r", "<", "|"], k=rng.randint(0, 90))) for _ in range(300)]
    texts += [None, "", " ", "\n\n", "a a a", "a a a a", "a b c " * 3000, "x" * 100000]
    texts += texts[-4:]
    rows = quality_rules.measure(spark.createDataFrame(list(enumerate(texts)), SCHEMA)).collect()
    found = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows}
    assert found == {i: measures(text) for i, text in enumerate(texts)}


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert quality_rules.measure(none).collect() == []
    assert quality_rules.judge(none, spark.createDataFrame([], "doc_id long, label int")).collect() == []
