"""Bounded samples of labelled texts to train on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F


def labelled_texts(documents: DataFrame, labels: DataFrame, most: int, most_bytes: int) -> list[Row]:
    """At most ``most`` rows of ``doc_id``, ``text`` and ``label``, by id.

    Null and equal texts, and those of more than ``most_bytes``, are left out;
    of equal texts the smallest id stays. Which texts are taken depends on a
    hash of them alone. Only ids and hashes are shuffled: the texts are fetched
    once it is known which.
    """
    usable = documents.where("text is not null").where(F.octet_length("text") <= most_bytes)
    hashed = usable.select("doc_id", F.xxhash64("text").alias("hash"))
    known = hashed.join(labels.where("label is not null").select("doc_id", "label"), "doc_id")
    single = known.groupBy("hash").agg(F.min_by(F.struct("doc_id", "label"), "doc_id").alias("one"))
    chosen = single.orderBy("hash").limit(most).select("one.*")
    found = usable.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").collect()
    return sorted({row.doc_id: row for row in found}.values())
