"""The corpus operators on small texts, made up for the tests, with odd rows among them."""

from __future__ import annotations

import os
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quoteyard.llm import byte_pairs, decontaminate, jaccard_join, language, quality_net, quality_rules, repeats, sharding, toxicity, warc

WORDS = "amber birch cedar delta ember fjord grove haven inlet jetty knoll larch maple north ocean pearl quartz ridge".split()
ODD = ["", None, "one", "  \n\t ", "é" * 300, "ab " * 40000]


def prose(seed: int, n: int = 120) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ly", "er", "ing"]) for _ in range(n))


def table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("score", F.lit("of another job"))


def stored(spark, texts, tmp_path):
    table(spark, texts).write.parquet(str(tmp_path / "documents"))
    return spark.read.parquet(str(tmp_path / "documents"))


def test_language(spark):
    rows = [("the tree and the river", "en"), ("der Baum und der Fluss", "de")] * 5 + [(None, "en"), ("tree", None)]
    model = language.train(spark.createDataFrame(rows, "text string, lang string"))
    asked = table(spark, ["the river", "der Fluss", *ODD, "12 !?"])
    found = [r[0].lang for r in asked.orderBy("doc_id").select(language.identify(model, F.col("text"))).collect()]
    assert found[:2] == ["en", "de"]
    assert [found[i] for i in (2, 3, 5, 8)] == ["und"] * 4
    assert language.score_texts(language.train(spark.createDataFrame([], "text string, lang string")), ["a"])[0] == ["und"]


def test_pipeline_drops_texts_of_unknown_languages(spark):
    known = ["the old tree stands by the river and the road", "der alte Baum steht am Fluss und an der Straße"]
    rows = [(i, known[i % 2], ["en", "de"][i % 2]) for i in range(40)]
    rows += [(40, "старое дерево стоит у реки и у дороги", None), (41, "the road by the old river", None), (42, "12 !?", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()} == {*range(40), 41}


def test_shards_grow_only_into_the_new_one(spark):
    tree = sharding.even_tree(8)
    rows = sharding.place_documents(table(spark, [prose(i, 3) for i in range(500)] + ODD), tree).collect()
    assert {r.grown_shard for r in rows if r.grown_shard != r.shard} == {8}
    for shard in range(8):
        own = sorted(r.slot for r in rows if r.shard == shard)
        assert own == list(range(len(own))) and 30 < len(own) < 100


def test_quality_measures(spark):
    texts = ["a b c a b c x", "l 1\nl 1\n\nl 1", *ODD]
    rows = {r.doc_id: r for r in quality_rules.measure(table(spark, texts)).collect()}
    assert (rows[0].n_words, rows[0].word_chars, rows[0].n_repeat_words) == (7, 7, 6)
    assert rows[1].n_dup_lines == 2
    assert rows[2].n_words == rows[3].n_words == rows[5].n_words == 0
    assert rows[7].n_repeat_words == 40000


def test_learned_rules(spark):
    texts = [prose(i) for i in range(60)] + [prose(i).replace(" ", "### ") for i in range(60)]
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(120)], "doc_id long, label int")
    kept = {r.doc_id for r in quality_rules.judge(table(spark, texts), labels).where("kept").collect()}
    assert kept == set(range(60))
    assert quality_rules.judge(table(spark, texts), labels.where("label = 5")).where("kept").count() == 120


def test_quality_net():
    good, bad = [prose(i) for i in range(80)], [prose(i).upper() + "!!" for i in range(80)]
    net = quality_net.fit(good[:60] + bad[:60], np.repeat([1.0, 0.0], 60).astype(np.float32))
    assert min(quality_net.score_text(net, t) for t in good[60:]) > max(quality_net.score_text(net, t) for t in bad[60:])
    assert all(0 <= quality_net.score_text(net, t) <= 1 for t in ODD)


def test_nearest_examples_equal_a_full_search():
    texts = [prose(i, 60) + (" vile rotten" if i % 3 == 0 else "") + (" rotten" if i % 6 == 0 else "") for i in range(400)]
    index = toxicity.build_index(list(range(400)), texts, np.array([int(i % 3 == 0) for i in range(400)]))

    def dense(text):
        terms, weights = toxicity._vector(index, text)
        return np.bincount(terms, weights, minlength=len(index.words))

    examples = np.stack([dense(texts[i]) for i in index.ids])
    assert np.allclose((examples**2).sum(axis=1), 1)
    for text in ["vile", "a rotten and vile thing", "amber", "unheard", prose(999), *texts[:20]]:
        every = np.sort(examples @ dense(text))[::-1][: toxicity.NEIGHBOURS]
        assert np.allclose(toxicity.nearest(index, *toxicity._vector(index, text))[1], every[every > 0])
    assert len(toxicity.build_index([], [], np.empty(0)).ids) == 0


def test_copy_of_a_toxic_example_is_toxic_without_typical_words():
    texts = [prose(i, 60) + (" vile rotten" if i % 4 == 0 and i else "") for i in range(400)]
    index = toxicity.build_index(list(range(400)), texts, np.array([int(i % 4 == 0) for i in range(400)]))
    found, cosines = toxicity.nearest(index, *toxicity._vector(index, texts[0]))
    assert index.ids[found[0]] == 0 and np.isclose(cosines[0], 1)
    assert np.interp(toxicity._vote(index, found, cosines), index.votes, index.rates) > 0.7


def test_archives(spark, tmp_path):
    payloads = [b"x" * 2000, b"x" * 2000, b"small", b"small", b"a\r\n\r\nWARC/1.1\r\nb", b"", bytes(range(256))]
    pages = warc.mark_revisits(spark.createDataFrame(list(enumerate(payloads)), "page_id long, payload binary"), "page_id", F.col("payload"))
    assert [r.page_id for r in pages.where("refers_to = 1").collect()] == [0]
    identity = F.col("page_id").cast("string")
    main = pages.select(warc.record_bytes(F.lit("response"), identity, {}, F.col("payload")).alias("record"))
    request = pages.select(warc.record_bytes(F.lit("request"), F.concat(F.lit("r"), identity), {"WARC-Concurrent-To": identity}, F.lit(b"GET")).alias("record"))
    warc.write_archives(main.union(request), str(tmp_path / "warc"))
    captures = warc.assemble_captures(warc.read_archives(spark, str(tmp_path / "warc"))).collect()
    assert {int(c.record_id): bytes(c.response.payload) for c in captures} == dict(enumerate(payloads))
    assert all(len(c.requests) == 1 and not c.metadata for c in captures)


def test_benchmark_passages():
    item = prose(1, 30)
    index = decontaminate.index_passages([(7, item), (8, "too short"), (9, "")])
    edited = item[:40] + "X" + item[41:90] + item[91:]
    for text in (item, item.upper(), f"{prose(2)} {item} {prose(3)}", edited):
        assert [m["item_id"] for m in decontaminate.find_passages(index, text)] == [7]
    assert not any(list(decontaminate.find_passages(index, t)) for t in [prose(4, 3000), *ODD])


def test_benchmark_quotes_are_found_wherever_they_start():
    item = prose(1, 60)
    index = decontaminate.index_passages([(7, item)])
    size = decontaminate.PASSAGE + decontaminate.STEP - 1
    for start in range(len(item) - size + 1):
        quote = item[start : start + size].strip()
        if len(quote) == size:
            (match,) = decontaminate.find_passages(index, f"{prose(2)} {quote} {prose(3)}")
            assert match["item_id"] == 7 and match["matched_bytes"] >= decontaminate.PASSAGE
    (match,) = decontaminate.find_passages(index, item[:150] + "#" + item[151:])
    assert (match["matched_bytes"], match["item_bytes"], match["edits"]) == (len(item), len(item), 1)


@pytest.mark.parametrize("block_bytes", [jaccard_join.BLOCK_BYTES, 50_000])
def test_similar_documents_equal_all_pairs(spark, block_bytes):
    texts = []
    # A chain of near copies, of which the first and the last are not similar, and a looser cloud around it.
    chain = prose(70, 100).split()
    for i in range(0, 60, 2):
        texts += [" ".join(prose(71, 100).split()[:i] + chain[i:]), " ".join([*chain[:90], *prose(100 + i, 12 + i % 30).split()])]
    for i in range(12):
        words = prose(i, 80).split()
        texts += [" ".join(words), " ".join(words).upper(), " ".join(words[:-6]), " ".join(words[: 40 + i])]
    texts += ODD
    sets = [set(jaccard_join.shingles(t).tolist()) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for a, one in enumerate(sets):
            for b, other in enumerate(sets):
                if one and other and 100 * len(one & other) >= 75 * len(one | other):
                    root[a] = root[b] = min(root[a], root[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.group_similar(table(spark, texts), block_bytes).collect()}
    assert found == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_a_cluster_is_linked_with_its_smallest_set():
    chain, other = np.arange(1, 201, dtype=np.uint64), np.arange(1000, 1100, dtype=np.uint64)
    # Neighbours share 90 of 110 tokens, the ends of the chain none.
    sets = [chain[i : i + 100] for i in range(0, 101, 10)] + [other, other[:90]]
    group = pd.DataFrame({"own": [jaccard_join._name(t) for t in sets], "tokens": [t.tobytes() for t in sets]})
    links = jaccard_join._link_group(group)
    chained, others = group["own"][:11], group["own"][11:]
    assert set(zip(links["a"], links["b"])) == {(a, min(own)) for own in (chained, others) for a in own if a != min(own)}


def test_similar_documents_of_repeated_ids_and_empty_tables(spark):
    rows = [(1, prose(1)), (1, prose(1)), (1, prose(2)), (2, prose(2) + " more"), (3, prose(1) + " more"), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted((r.doc_id, r.component_id) for r in jaccard_join.group_similar(docs).collect()) == [(1, 1)] * 3 + [(2, 1), (3, 1), (4, 4)]
    assert jaccard_join.group_similar(docs.where("doc_id = 9")).count() == 0


@pytest.mark.parametrize("most_phrases", [repeats.MOST_PHRASES, 1])
def test_repeated_passages_equal_a_count_of_all(spark, monkeypatch, most_phrases):
    monkeypatch.setattr(repeats.find_repeats, "__defaults__", (most_phrases,))
    shared = prose(50, 60)
    texts = [prose(1) + shared + prose(2), shared[:250] + prose(3), prose(4), prose(4), shared[100:], *ODD]
    data = [(t or "").encode() for t in texts]
    count: dict[bytes, int] = {}
    for one in data:
        for i in range(len(one) - 199):
            count[one[i : i + 200]] = count.get(one[i : i + 200], 0) + 1
    for row in repeats.remove_repeats(table(spark, texts)).collect():
        one, gone = data[row.doc_id], set()
        for i in range(len(one) - 199):
            if count[one[i : i + 200]] > 1:
                gone.update(range(i, i + 200))
        assert bytes(row.kept) == bytes(b for i, b in enumerate(one) if i not in gone)


def test_tokens_equal_the_library(spark, tmp_path):
    tiktoken = pytest.importorskip("tiktoken")
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(3)
    texts = ["".join(rng.choices(["'", "s", "ll", " ", "\n", "é", "7", "!", " ", "word", "中"], k=12)) for _ in range(200)] + ODD
    encoded = byte_pairs.encode(stored(spark, texts, tmp_path), ranks)
    rows = encoded.select("doc_id", "ids", byte_pairs.decode(F.col("ids"), ranks).alias("data")).collect()
    assert {r.doc_id: r.ids for r in rows} == {i: library.encode_ordinary(t or "") for i, t in enumerate(texts)}
    assert all(bytes(r.data).decode() == (texts[r.doc_id] or "") for r in rows)
