"""WARC archives: writing records, reading them back, and assembling transactions.

A capture of a page is several records: the request, the response (or a revisit
of an earlier response with the same payload) and metadata, which may lie in
different files. ``WARC-Concurrent-To`` names the record they belong to. Records
are joined through it into one nested row per capture.

Files are written and read by Spark's text source, so any storage that Spark
reaches will do: a record is a "line" whose separator is the blank line that
ends every record and, when reading, the version that starts the next one.
Reading streams through a file and holds one batch of records at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = "WARC/1.1"
END = "\r\n\r\n"
# What stands between two records of any version: the end of one, the start of the next.
BETWEEN = b"\r\n\r\nWARC/1."
# Payloads below this many bytes are stored again rather than referred to.
LEAST_REVISIT = 1000

RECORD_SCHEMA = "record_id string, record_type string, target_uri string, concurrent_to string, refers_to string, payload_digest string, headers map<string,string>, payload binary"


def mark_revisits(captures: DataFrame, key: str, payload: Column) -> DataFrame:
    """Add ``payload_digest`` (hex SHA-1), ``record_type`` and ``refers_to`` to captures.

    Of captures with equal payloads of LEAST_REVISIT bytes or more, the one with
    the largest ``key`` is the ``response``; the others are a ``revisit`` that
    refers to its key. Smaller payloads are all responses.
    """
    digested = captures.withColumns({"payload_digest": F.sha1(payload), "_large": F.octet_length(payload) >= LEAST_REVISIT, "_second": F.xxhash64(payload)})
    same = ["payload_digest", "_second"]
    # Counted in part before the shuffle, so a page stored a million times is no large group.
    kept = digested.where("_large").groupBy(*same).agg(F.max(key).alias("_kept"), F.count(F.lit(1)).alias("_copies"))
    revisits = digested.where("_large").select(key, *same).join(kept.where("_copies > 1"), same).where(F.col(key) != F.col("_kept")).select(key, "_kept")
    return (
        digested.join(revisits, key, "left")
        .withColumn("record_type", F.when(F.col("_kept").isNull(), "response").otherwise("revisit"))
        .withColumnRenamed("_kept", "refers_to")
        .drop("_large", "_second")
    )


def record_bytes(record_type: Column, record_id: Column, headers: dict[str, Column], payload: Column) -> Column:
    """A whole WARC record as a binary column, without the blank line that ends it.

    Headers that are null are left out; line breaks in a value become spaces.
    """
    named = {"WARC-Type": record_type, "WARC-Record-ID": record_id, **headers, "Content-Length": F.octet_length(payload).cast("string")}
    lines = [F.concat(F.lit(f"{name}: "), F.regexp_replace(value, r"[\r\n]+", " ")) for name, value in named.items()]
    head = F.concat_ws("\r\n", F.lit(VERSION), *lines)
    return F.concat(F.concat(head, F.lit(END)).cast("binary"), payload)


def write_archives(records: DataFrame, path: str, record: str = "record") -> None:
    """Write the binary column ``record`` as gzipped WARC files into a new folder."""
    records.select(F.col(record).cast("string").alias("value")).write.option("lineSep", END).option("compression", "gzip").text(path)


def _parse(head: bytes) -> dict[str, str]:
    """Headers of a record by lower-case name; the version line has no colon before its end and is skipped."""
    found: dict[str, str] = {}
    last = None
    for line in head.decode("utf-8", "replace").split("\r\n")[1:]:
        if line[:1] in (" ", "\t") and last:
            found[last] += " " + line.strip()
        elif ":" in line:
            name, _, value = line.partition(":")
            last = name.strip().lower()
            found[last] = value.strip()
    return found


def _length(headers: dict[str, str]) -> int | None:
    value = headers.get("content-length", "")
    return int(value) if value.isascii() and value.isdigit() else None


def _row(data: bytes) -> dict:
    head, _, body = data.partition(b"\r\n\r\n")
    headers = _parse(head)
    length = _length(headers)
    return {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "target_uri": headers.get("warc-target-uri"),
        "concurrent_to": headers.get("warc-concurrent-to"),
        "refers_to": headers.get("warc-refers-to"),
        "payload_digest": headers.get("warc-payload-digest"),
        "headers": headers,
        "payload": body if length is None else body[:length],
    }


def _is_whole(data: bytes) -> bool:
    """False while a payload that itself holds the text between records is not yet complete."""
    # A payload that starts with that text leaves its headers without the blank line after them.
    head, _, body = data.partition(b"\r\n\r\n")
    return (_length(_parse(head)) or 0) <= len(body)


def _records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    file, open_ = None, None
    for batch in batches:
        rows = []
        for path, part in zip(batch["file"], batch["value"], strict=True):
            part = bytes(part)
            if open_ is not None and path == file:
                open_ += BETWEEN + part
            else:
                if open_:
                    rows.append(_row(open_))
                open_ = part
            file = path
            if _is_whole(open_):
                if open_.strip():
                    rows.append(_row(open_))
                open_ = None
        if rows:
            yield pd.DataFrame(rows)
    if open_:
        yield pd.DataFrame([_row(open_)])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of gzipped WARC files, with the columns of RECORD_SCHEMA.

    Headers are keyed by lower-case name. A record cut short by the end of its
    file comes with the payload that is there.
    """
    parts = spark.read.option("lineSep", BETWEEN.decode()).text(path)
    return parts.select(F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary")).mapInPandas(_records, RECORD_SCHEMA)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``record_id`` of its response or revisit, that record as ``response``, and lists ``requests`` and ``metadata``.

    Requests and metadata belong to the response they name as concurrent, in
    either direction. Those that name none that exists are captures of their
    own with a null ``response``. Whatever columns ``records`` has are nested.
    """
    whole = F.struct(*records.columns)
    main = records.where("record_type in ('response', 'revisit', 'resource')").select("record_id", whole.alias("response"))
    named = main.where("response.concurrent_to is not null").select(F.col("response.concurrent_to").alias("_own"), F.col("record_id").alias("_by"))
    others = records.where("record_type in ('request', 'metadata')").select(
        F.col("record_id").alias("_own"), F.col("concurrent_to").alias("_to"), "record_type", whole.alias("_record")
    )
    others = others.join(named.groupBy("_own").agg(F.min("_by").alias("_by")), "_own", "left")
    belongs = F.coalesce("_by", "_to", "_own")
    lists = others.groupBy(belongs.alias("record_id")).agg(
        *[F.collect_list(F.when(F.col("record_type") == kind, F.col("_record"))).alias(name) for kind, name in (("request", "requests"), ("metadata", "metadata"))]
    )
    return main.join(lists, "record_id", "full")


def describe_captures(captures: DataFrame) -> DataFrame:
    """``record_id``, ``record_type``, ``refers_to``, ``payload_bytes`` and ``payload_digest`` of each capture that has a response.

    Takes captures whose records carry ``payload_bytes`` in place of a payload.
    A revisit stores no payload; its length is that of the response it refers to.
    """
    found = captures.where("response is not null").select("response.*")
    originals = found.where("record_type = 'response'").select(F.col("record_id").alias("refers_to"), F.col("payload_bytes").alias("_full"))
    described = found.join(originals, "refers_to", "left").withColumn("payload_bytes", F.coalesce("_full", "payload_bytes"))
    return described.select("record_id", "record_type", "refers_to", "payload_bytes", "payload_digest")


def without_payloads(records: DataFrame) -> DataFrame:
    """Records with ``payload_bytes`` and a bare ``payload_digest`` instead of headers and payload, for jobs that need no contents.

    The digest of a response is computed from its payload, that of other records is the one stated.
    """
    stated = F.substring_index("payload_digest", ":", -1)
    digest = F.when(F.col("record_type") == "response", F.sha1("payload")).otherwise(stated)
    return records.withColumns({"payload_bytes": F.octet_length("payload").cast("long"), "payload_digest": digest}).drop("payload", "headers")
