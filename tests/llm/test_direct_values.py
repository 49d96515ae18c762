"""Archives, quality scores and shards against direct evaluations in plain Python, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quoteyard.llm import quality_net, sharding, warc

SEED = 42


@pytest.mark.parametrize("rows", [0, 120])
def test_archives_keep_the_last_of_equal_payloads(spark, tmp_path, rows):
    rng = random.Random(5)
    contents = [b"", b"\r\n\r\n", b"short" * 9, bytes(range(256)) * 5, b"y" * 999, b"y" * 1000, b"WARC/1.1\r\n\r\nWARC/1.1\r\n" * 60]
    pages = {i: rng.choice(contents) for i in rng.sample(range(-500, 500), rows)}
    table = spark.createDataFrame(list(pages.items()), "page_id long, payload binary").withColumn("record", F.lit("of another job"))
    marked = warc.mark_revisits(table, "page_id", F.col("payload"))
    stored = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b""))
    identity = F.col("page_id").cast("string")
    headers = {"WARC-Refers-To": F.col("refers_to").cast("string"), "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "payload_digest")}
    warc.write_archives(marked.select(warc.record_bytes(F.col("record_type"), identity, headers, stored).alias("record")), str(tmp_path / "warc"))
    captures = warc.assemble_captures(warc.without_payloads(warc.read_archives(spark, str(tmp_path / "warc"))))
    found = {int(r.record_id): (r.record_type, r.refers_to and int(r.refers_to), r.payload_bytes, r.payload_digest) for r in warc.describe_captures(captures).collect()}

    expected = {}
    for page, payload in pages.items():
        last = max(p for p, other in pages.items() if other == payload)
        revisit = len(payload) >= 1000 and page != last
        expected[page] = ("revisit" if revisit else "response", last if revisit else None, len(payload), hashlib.sha1(payload).hexdigest())
    assert found == expected


def direct_score(net: quality_net.ByteNet, text: str | None) -> float:
    """Every window of the whole text by itself."""
    data = (text or "").encode()
    windows = 1 + max(0, math.ceil((len(data) - quality_net.WIDTH) / quality_net.STRIDE))
    data = data.ljust((windows - 1) * quality_net.STRIDE + quality_net.WIDTH, b"\0")
    best = np.full(quality_net.FILTERS, -np.inf)
    for start in range(0, windows * quality_net.STRIDE, quality_net.STRIDE):
        window = np.concatenate([net.embedding[b] for b in data[start : start + quality_net.WIDTH]])
        best = np.maximum(best, window @ net.filters)
    total = float(np.maximum(best + net.offsets, 0) @ net.weights + net.bias[0])
    return 1 / (1 + math.exp(-total))


def test_quality_scores_equal_every_window_by_itself(spark, monkeypatch):
    rng = random.Random(2)
    texts = ["".join(rng.choices("abc é\n#", k=n)) for n in (1, 15, 16, 17, 100, 400, 700)]
    net = quality_net.fit(texts, np.array([0, 1] * 3 + [0], np.float32))
    asked = [*texts, texts[3], "", None]
    expected = [direct_score(net, t) for t in asked]
    table = spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string")
    scores = table.select("doc_id", quality_net.quality(net, F.col("text")).alias("score"))
    assert np.allclose([r.score for r in scores.orderBy("doc_id").collect()], expected, atol=1e-5)
    assert scores.where("doc_id < 0").count() == 0
    # The same where a text takes several chunks; the last one is longer than a window.
    monkeypatch.setattr(quality_net, "CHUNK", 64)
    long = "".join(rng.choices("abc #", k=64 * 9 + 30))
    assert np.isclose(quality_net.score_text(net, long), direct_score(net, long), atol=1e-5)


def direct_shard(key: int, tree: list[sharding.Shard]) -> int:
    """Walk down the tree; at each level the least exponential draw wins."""
    xxhash = pytest.importorskip("xxhash")

    def draw(name: str, weight: float) -> float:
        own = xxhash.xxh64_intdigest(key.to_bytes(8, "little", signed=True), SEED)
        return -math.log(((xxhash.xxh64_intdigest(name.encode(), own) >> 11) + 0.5) / 2**53) / weight

    left = [s for s in tree if s.weight > 0]
    for level in (lambda s: s.region, lambda s: f"{s.region}/{s.rack}", lambda s: f"{s.region}/{s.rack}/{s.number}"):
        weights: Counter = Counter()
        for s in left:
            weights[level(s)] += s.weight
        chosen = min(weights, key=lambda name: draw(name, weights[name]))
        # A child without siblings is taken without a draw, which comes to the same.
        left = [s for s in left if level(s) == chosen]
    return left[0].number


def test_shards_equal_a_walk_down_the_tree(spark):
    tree = [sharding.Shard(i, f"r{i // 4}", f"k{i // 2}", 1 + i % 3) for i in range(10)]
    heavier = [sharding.Shard(s.number, s.region, s.rack, 9.0 if s.number == 5 else s.weight) for s in tree]
    keys = spark.createDataFrame([(i * 7919 - 10**6,) for i in range(2000)], "doc_id long")
    rows = keys.select("doc_id", sharding.shard_of(F.col("doc_id"), tree).alias("a"), sharding.shard_of(F.col("doc_id"), heavier).alias("b")).collect()
    assert all((r.a, r.b) == (direct_shard(r.doc_id, tree), direct_shard(r.doc_id, heavier)) for r in rows)
    moved = {(r.a, r.b) for r in rows if r.a != r.b}
    # Rows move only into the shard that grew, its rack or its region.
    assert moved and all(b in (4, 5, 6, 7) for _, b in moved)


def test_slots_of_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, None), (2, ""), (3, "é" * 5000)], "doc_id long, text string")
    rows = sharding.place_documents(docs, sharding.even_tree(8)).collect()
    assert sorted(r.size for r in rows) == [1, 1, 2, 2, 10001]
    for shard, count in Counter(r.shard for r in rows).items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(count))
    assert sharding.place_documents(docs.where("doc_id = 9"), sharding.even_tree(8)).count() == 0
