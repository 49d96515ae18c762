"""Each text goes through a Python function once, and each task needs one Python process at a time.

Every further process holds a batch of texts of its own, so a filter that runs a
function again doubles a task's memory along with its work.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from quoteyard.llm import byte_pairs, language, queries, repeats

TEXTS = ["the old tree stands by the river", "der alte Baum steht am Fluss", "", None]


def python_steps(df, capsys) -> list[str]:
    """The Python steps of the physical plan."""
    capsys.readouterr()
    df.explain()
    return re.findall(r"ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas|FlatMapCoGroupsInPandas", capsys.readouterr().out)


def documents(spark):
    return spark.createDataFrame([(i, text, "en") for i, text in enumerate(TEXTS)], "doc_id long, text string, lang string")


def test_filter_on_the_language_scores_texts_once(spark, capsys):
    docs = documents(spark)
    found = docs.select("lang", language.identify(language.train(docs), F.col("text")).alias("found"))
    assert python_steps(found.where("found.lang = lang").groupBy("lang").agg(F.min("found.fit")), capsys) == ["ArrowEvalPython"]


def test_filter_on_what_is_left_cuts_texts_once(spark, capsys):
    docs = documents(spark)
    cut = repeats.remove_repeats(docs, as_text=True)
    assert python_steps(cut.where("trim(kept) != ''"), capsys).count("ArrowEvalPython") == 1
    assert python_steps(corpus_pipeline.without_repeats(spark, docs, ""), capsys).count("ArrowEvalPython") == 1


def test_token_digests_are_made_with_the_ids(spark, capsys, tmp_path):
    documents(spark).write.parquet(str(tmp_path / "documents"))
    docs = spark.read.parquet(str(tmp_path / "documents"))
    checked = queries.encode_and_check(docs, queries.tokenizer_file())
    assert "ArrowEvalPython" not in python_steps(checked, capsys)
    ids = {r.doc_id: r.ids for r in byte_pairs.encode(docs, byte_pairs.read_ranks(queries.tokenizer_file())).collect()}
    for row in checked.collect():
        assert row.ids == ids[row.doc_id] and row.n_tokens == len(row.ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(row.ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256((TEXTS[row.doc_id] or "").encode()).hexdigest()
