"""Byte-level BPE on words that are long, or made to confuse polynomial hashes."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from quoteyard.llm import byte_pairs

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    tiktoken = pytest.importorskip("tiktoken")
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def complementary_words(doublings: int = 11) -> tuple[str, str]:
    """Two different words that every polynomial hash modulo 2**64 takes for equal."""
    one, other = "a", "b"
    for _ in range(doublings):
        one, other = one + other, other + one
    return one, other


def test_words_of_equal_hashes_stay_apart(spark, ranks, library, tmp_path):
    texts = [*complementary_words(), None, ""]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1).write.parquet(str(tmp_path / "documents"))
    encoded = byte_pairs.encode(spark.read.parquet(str(tmp_path / "documents")), ranks)
    rows = {r.doc_id: r for r in encoded.select("doc_id", "ids", byte_pairs.decode(F.col("ids"), ranks).alias("data")).collect()}
    for i, text in enumerate(texts):
        assert rows[i].ids == library.encode_ordinary(text or "")
        assert bytes(rows[i].data).decode() == (text or "")


@pytest.mark.parametrize("letters", ["a", "aabehlnorst", "éß中"])
def test_a_word_of_a_megabyte(ranks, library, letters):
    word = "".join(random.Random(5).choices(letters, k=1 << 19))
    assert byte_pairs.encode_word(word.encode(), ranks) == library.encode_ordinary(word)


def test_short_words_equal_the_library(ranks, library):
    rng = random.Random(6)
    for length in (1, 2, 3, 7, 40, 300):
        for _ in range(100):
            word = "".join(rng.choices("aabehlnorst", k=length))
            assert byte_pairs.encode_word(word.encode(), ranks) == library.encode_ordinary(word)
