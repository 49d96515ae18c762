"""Whitening, token alignment and source mixing on rows made up for the tests, against direct evaluations."""

from __future__ import annotations

import collections
import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quoteyard.llm import alignment, mixing, whitening

ODD = ["", None, " ", "\n\n \t", "é中文 ▁x", "<|endoftext|></s>", "a" * 3000, "two  spaces and\ttabs 12'll"]


@pytest.mark.parametrize("kind", ["plain", "equal eigenvalues", "one direction", "tiny"])
def test_leading_eigenpairs_equal_a_full_solution(kind):
    rng = np.random.default_rng(3)
    rows = rng.standard_normal((300, 24)) * np.linspace(1, 5, 24)
    matrix = {
        "plain": rows.T @ rows,
        "equal eigenvalues": np.diag([4.0] * 5 + [1.0] * 19),
        "one direction": np.outer(rows[0], rows[0]),
        "tiny": rows.T @ rows * 1e-12,
    }[kind]
    values, vectors = whitening.leading_eigenpairs(matrix)
    known = np.linalg.eigvalsh(matrix)[::-1][: whitening.LEADING]
    assert len(values) == (1 if kind == "one direction" else 8)
    assert np.allclose(values, known[: len(values)], rtol=1e-12, atol=0)
    assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-12 * known[0]) and np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-12)
    count = whitening.Inertia(matrix).below
    assert [count(s) for s in (-1.0, known[0] * 2)] == [0, 24]


def test_whitened_rows(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.standard_normal((200, 6)) * [3, 1, 2, 1, 1, 1]).astype(np.float32)
    rows = [(i, [float(c) for c in v]) for i, v in enumerate(vectors)] + [(0, [float(c) for c in vectors[0]])]
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (904, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<float>").withColumn("component", F.lit("of another job"))
    found = whitening.whiten(table, "vec_id", whitening.Steps(1024, 100_000)).toPandas()
    x = np.floor(1024 * np.array([v for _, v in rows], np.float32).astype(float)).astype(int) + 100_000
    assert len(found) == 6 * 201 and set(found.n) == {201} and set(found.vec_id) == set(range(200))
    apart = {i: int(((201 * row - x.sum(axis=0)) ** 2).sum()) for (i, _), row in zip(rows, x)}
    assert all(apart[i] == d for i, d in zip(found.vec_id, found.deviation))
    wide = np.stack([g.sort_values("vec_id", kind="stable").whitened for _, g in found.groupby("component")])
    assert np.allclose(wide @ wide.T / 201, np.eye(6), atol=1e-9) and found.identity_error.max() < 1e-9
    values = np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1]
    assert np.allclose(found.groupby("component").explained.first(), values / values.sum(), rtol=1e-9)
    for none in (table.where("vec_id > 800"), table.where("vec_id = 7"), table.where("vec_id = 0")):
        assert whitening.whiten(none, "vec_id", whitening.Steps(1024, 0)).count() == 0


def test_alignment_equals_a_direct_count(spark):
    tokenizers = pytest.importorskip("tokenizers")
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    both = alignment.Tokenizers.read(*files)
    plain = tokenizers.Tokenizer.from_file(files[0])
    plain.encode_special_tokens = True
    rng = random.Random(4)
    words = "the tree stands étrange Straße 42 rivers don't ... unbelievably".split()
    texts = [" ".join(rng.choices(words, k=30)) for _ in range(20)] + ODD
    texts.append(texts[0])
    groups, counts = [], collections.Counter()
    for text in texts:
        own, a_at, b_at = [], {}, {}
        a, b = plain.encode(" " + (text or ""), add_special_tokens=False).ids, both.pieces.encode(text or "")
        for ids, table, at in ((a, both.bytes_a, a_at), (b, both.bytes_b, b_at)):
            end = 0
            for place, token in enumerate(ids, start=1):
                end += len(table[token])
                at[end] = place
        if text and b"".join(both.bytes_b[i] for i in b) == (" " + text).encode():
            i = j = 0
            for end in sorted(a_at.keys() & b_at.keys()):
                own.append((a[i : a_at[end]], b[j : b_at[end]]))
                i, j = a_at[end], b_at[end]
        groups.append(own)
        counts.update((g[-1], h[-1]) for g, h in own)
    best = collections.defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("count", F.lit(1))
    for row in alignment.align_corpus(table, both).collect():
        own = groups[row.doc_id]
        links = [(g[-1], h[-1]) for g, h in own]
        written = ";".join(",".join(map(str, g)) + "|" + ",".join(map(str, h)) for g, h in own)
        assert tuple(row)[1:] == (
            sum(len(g) for g, _ in own), sum(len(h) for _, h in own), len(own), len(own), sum(counts[p] == best[p[1]] for p in links),
            sum(counts[p] for p in links), hashlib.sha256(written.encode()).hexdigest() if own else "",
        )
    assert len({i for i, g in enumerate(groups) if g}) > 20
    assert alignment.align_corpus(table.limit(0), both).count() == 0


def test_words_are_encoded_once_and_as_in_their_texts(monkeypatch):
    pytest.importorskip("tiktoken")
    both = alignment.Tokenizers.read(*(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")))
    rng = random.Random(6)
    texts = ["".join(rng.choices([" ", "  ", "\n", "\t", "\0", "\u3000", "a", "the", "é", "'s", "12", "{", "\r"], k=12)) for _ in range(300)]
    for text, found in zip(texts, both.align(texts), strict=True):
        a, b = both.encode_a(" " + text), both.pieces.encode(text)
        groups = [[side.split(",") for side in group.split("|")] for group in found.groups.split(";")]
        assert [[int(i) for group in groups for i in group[side]] for side in (0, 1)] == [a, b]
        assert (found.n_a, found.n_b, len(found.link_a)) == (len(a), len(b), len(groups))
    encoded = []
    encode = both.encode_a
    monkeypatch.setattr(both, "encode_a", lambda text: encoded.append(text) or encode(text))
    assert len(list(both.align(["the old tree and the old river"] * 50))) == 50
    assert sorted(encoded) == [" and", " old", " river", " the", " tree"]


def filled(sizes, weights, most):
    """Targets by sharing the excess again and again until no source has too much."""
    targets, full = {}, {}
    while True:
        open_ = [s for s in sizes if s not in full]
        rest = sum(sizes.values()) - sum(full.values())
        targets = full | {s: rest * weights[s] / sum(weights[o] for o in open_) for s in open_}
        over = {s: most * sizes[s] for s in open_ if targets[s] > most * sizes[s]}
        if not over:
            return targets
        full |= over


@pytest.mark.parametrize("rows_per_bucket", [mixing.ROWS_PER_BUCKET, 20])
def test_mix_meets_its_targets(spark, monkeypatch, rows_per_bucket):
    monkeypatch.setattr(mixing, "ROWS_PER_BUCKET", rows_per_bucket)
    rng = random.Random(2)
    sizes = {"a": 20, "b": 300, "é": 40, "z": 60, None: 25}
    rows = [(s, " ".join(["w"] * rng.randint(0, 40)) + rng.choice(["", "\n", "\u00a0x"])) for s, n in sizes.items() for _ in range(n)]
    rows = [(i, *row) for i, row in enumerate(rows + [("a", None), ("b", "  "), ("only empty", "")])]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("size", F.lit("of another job"))
    found = {r.doc_id: r for r in mixing.mix_documents(table, [5, 2, 1]).collect()}
    assert found == {r.doc_id: r for r in mixing.mix_documents(table.repartition(7), [5, 2, 1]).collect()}
    words = {i: len([w for w in (t or "").replace("\n", " ").split(" ") if w]) for i, _, t in rows}
    total, taken = collections.Counter(), collections.Counter()
    for i, source, _ in rows:
        assert found[i].size == words[i] and 0 <= found[i].taken <= 3 * words[i]
        total[source] += words[i]
        taken[source] += found[i].taken
    order = sorted(total, key=lambda s: (s is None, s or ""))
    targets = filled(dict(total), {s: [5, 2, 1][i % 3] for i, s in enumerate(order)}, 3)
    for i, source, _ in rows:
        assert found[i].target == pytest.approx(targets[source]) and found[i].source_size == total[source]
    assert all(abs(taken[s] - targets[s]) <= 1 for s in total)
    used = sorted((r.position, r.taken) for r in found.values() if r.taken)
    assert used[0][0] == 0 and len({p for p, _ in used}) == len(used)
    assert mixing.mix_documents(table.limit(0), [1.0]).count() == 0
