"""Quality classifier: a small convolutional network over bytes, in numpy.

Learned filters slide over the UTF-8 bytes of the whole text, chunk by chunk;
chunks overlap by a filter's width, so every place is seen and a text of any
length needs the memory of one chunk. Each filter keeps its strongest response
anywhere in the text, and a logistic layer turns those into one probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteyard.llm.samples import labelled_texts

WIDTH, STRIDE = 16, 4
CHANNELS, FILTERS = 6, 24
CHUNK = 1 << 16
# Bounds of the training sample: texts, and the bytes of any one of them.
TRAIN_TEXTS, TRAIN_BYTES = 3000, 1 << 14
EPOCHS, BATCH, RATE = 12, 16, 0.01


@dataclass
class ByteNet:
    """Weights: a vector for each byte, the filters, and the layer that combines them."""

    embedding: np.ndarray  # 256 x CHANNELS
    filters: np.ndarray  # WIDTH * CHANNELS x FILTERS
    offsets: np.ndarray  # FILTERS
    weights: np.ndarray  # FILTERS
    bias: np.ndarray  # 1

    def arrays(self) -> list[np.ndarray]:
        return [self.embedding, self.filters, self.offsets, self.weights, self.bias]


def _chunks(text: str | None) -> Iterator[tuple[int, np.ndarray]]:
    """Overlapping chunks of a text's bytes with their starts; the end is padded with zeros to a whole window."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    for start in range(0, max(len(data), 1), CHUNK):
        chunk = data[start : start + CHUNK + WIDTH - STRIDE]
        short = max(WIDTH - len(chunk), -(len(chunk) - WIDTH) % STRIDE)
        yield start, np.pad(chunk, (0, short))


def _responses(net: ByteNet, chunk: np.ndarray) -> np.ndarray:
    """The filters' responses at every STRIDE-th place of a chunk."""
    rows = net.embedding[chunk]
    step = rows.strides[0]
    places = (len(chunk) - WIDTH) // STRIDE + 1
    windows = np.lib.stride_tricks.as_strided(rows, (places, WIDTH * CHANNELS), (STRIDE * step, rows.itemsize), writeable=False)
    return windows @ net.filters


def _pool(net: ByteNet, text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Each filter's strongest response in the text, and the bytes of the window where it occurs."""
    best = np.full(FILTERS, -np.inf, np.float32)
    where = np.zeros((FILTERS, WIDTH), np.uint8)
    for _, chunk in _chunks(text):
        responses = _responses(net, chunk)
        at = responses.argmax(axis=0)
        top = responses[at, np.arange(FILTERS)]
        better = top > best
        best[better] = top[better]
        where[better] = chunk[at[better, None] * STRIDE + np.arange(WIDTH)]
    return best, where


def _probability(net: ByteNet, pooled: np.ndarray) -> np.ndarray:
    active = np.maximum(pooled + net.offsets, 0)
    return 1 / (1 + np.exp(-np.clip(active @ net.weights + net.bias[0], -30, 30)))


def score_text(net: ByteNet, text: str | None) -> float:
    """The probability that a text is of good quality; a null text counts as empty."""
    best = np.full(FILTERS, -np.inf, np.float32)
    for _, chunk in _chunks(text):
        np.maximum(best, _responses(net, chunk).max(axis=0), out=best)
    return float(_probability(net, best))


def fit(texts: list[str], labels: np.ndarray, seed: int = 7) -> ByteNet:
    """Train by gradient descent (Adam); a filter learns from the window where it responds most."""
    rng = np.random.default_rng(seed)
    net = ByteNet(
        rng.normal(0, 0.5, (256, CHANNELS)).astype(np.float32),
        rng.normal(0, 1 / np.sqrt(WIDTH * CHANNELS), (WIDTH * CHANNELS, FILTERS)).astype(np.float32),
        np.zeros(FILTERS, np.float32),
        rng.normal(0, 0.1, FILTERS).astype(np.float32),
        np.zeros(1, np.float32),
    )
    if not texts:
        return net
    share = float(np.clip(labels.mean(), 0.01, 0.99))
    net.bias[0] = np.log(share / (1 - share))
    if labels.min() == labels.max():
        net.weights[:] = 0
        return net
    first = [np.zeros_like(a) for a in net.arrays()]
    second = [np.zeros_like(a) for a in net.arrays()]
    step = 0
    for epoch in range(EPOCHS):
        order = rng.permutation(len(texts))
        rate = RATE * (1 - epoch / EPOCHS) + 1e-4
        for start in range(0, len(order), BATCH):
            batch = order[start : start + BATCH]
            found = [_pool(net, texts[i]) for i in batch]
            pooled, bytes_ = np.stack([p for p, _ in found]), np.stack([w for _, w in found])
            error = (_probability(net, pooled) - labels[batch]) / len(batch)
            active = np.maximum(pooled + net.offsets, 0)
            back = error[:, None] * net.weights * (active > 0)
            windows = net.embedding[bytes_].reshape(len(batch), FILTERS, -1)
            by_byte = np.zeros_like(net.embedding)
            spread = (back[:, :, None] * net.filters.T).reshape(len(batch), FILTERS, WIDTH, CHANNELS)
            np.add.at(by_byte, bytes_, spread)
            slopes = [by_byte, np.einsum("bf,bfk->kf", back, windows), back.sum(axis=0), active.T @ error, error.sum(keepdims=True)]
            step += 1
            for array, slope, m, v in zip(net.arrays(), slopes, first, second, strict=True):
                m += 0.1 * (slope - m)
                v += 0.01 * (slope * slope - v)
                array -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
    return net


def train(documents: DataFrame, labels: DataFrame) -> ByteNet:
    """Fit the network on a bounded sample of the texts that have a ``label`` (1 good, 0 poor); equal texts enter once."""
    rows = labelled_texts(documents, labels, TRAIN_TEXTS, TRAIN_BYTES)
    return fit([r["text"] for r in rows], np.array([r["label"] for r in rows], np.float32))


def quality(net: ByteNet, text: Column) -> Column:
    """The probability, for each text of a column, that it is of good quality."""
    shared = SparkSession.active().sparkContext.broadcast(net)

    @F.pandas_udf("double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([score_text(shared.value, t) for t in texts], dtype="float64")

    return predict(text)
