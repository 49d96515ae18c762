"""Transports of the paged quote API.

A transport turns a DataFrame of page requests
``(run_id, base_date, page_no, num_of_rows)`` into a DataFrame of responses
with the columns of a fetch log: ``requested_at, elapsed_ms, timed_out,
http_status, content_type, body``.

* ``RecordedTransport`` answers from a fetch log of earlier collections with
  an equi-join (used for replays and tests; no server involved). Attempt k of
  a date replays the k-th recorded run of that date.
* ``HttpTransport`` calls the live API from executors with ``mapInPandas``;
  the service key is only sent, never stored in a column or an error.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

REQUEST_COLUMNS = ["run_id", "base_date", "page_no", "num_of_rows"]
RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("base_date", T.DateType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("num_of_rows", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("elapsed_ms", T.IntegerType()),
        T.StructField("timed_out", T.BooleanType()),
        T.StructField("http_status", T.ShortType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)


def as_fetch_log(recorded_answers: DataFrame) -> DataFrame:
    """Recorded passes over the service as the runs of a fetch log, in order of their ids."""
    return recorded_answers.select(
        F.lpad(F.col("recording_id").cast("string"), 20, "0").alias("run_id"),
        "base_date",
        "page_no",
        "num_of_rows",
        F.lit(None).cast("timestamp").alias("requested_at"),
        F.lit(None).cast("int").alias("elapsed_ms"),
        "timed_out",
        "http_status",
        "content_type",
        "body",
    )


class RecordedTransport:
    """Replays the responses of a recorded fetch log.

    Recorded runs of a date and page size are numbered by their first request
    time, then id; attempt ``k`` (1-based) is answered by the k-th of them, so
    a retry sees what the next real collection saw. A page that was never
    recorded at the page size asked for is answered as a timeout.
    """

    def __init__(self, fetch_log: DataFrame, attempt: int = 1):
        self.fetch_log = fetch_log
        self.attempt = attempt

    def recorded_runs(self) -> DataFrame:
        starts = self.fetch_log.groupBy("base_date", "num_of_rows", "run_id").agg(F.min("requested_at").alias("started"))
        w = Window.partitionBy("base_date", "num_of_rows").orderBy("started", "run_id")
        numbered = starts.withColumn("attempt", F.row_number().over(w)).where(F.col("attempt") == self.attempt)
        return numbered.select("base_date", "num_of_rows", F.col("run_id").alias("recorded_run"))

    def fetch(self, requests: DataFrame) -> DataFrame:
        answers = self.fetch_log.select(
            F.col("run_id").alias("recorded_run"), *[c for c in RESPONSE_SCHEMA.fieldNames() if c != "run_id"]
        )
        answered = (
            requests.select(*REQUEST_COLUMNS)
            .join(self.recorded_runs(), ["base_date", "num_of_rows"], "left")
            .join(answers, ["recorded_run", "base_date", "num_of_rows", "page_no"], "left")
        )
        return answered.select(
            *REQUEST_COLUMNS,
            F.coalesce(F.col("requested_at"), F.current_timestamp()).alias("requested_at"),
            F.coalesce(F.col("elapsed_ms"), F.lit(0)).alias("elapsed_ms"),
            F.coalesce(F.col("timed_out"), F.lit(True)).alias("timed_out"),
            "http_status",
            "content_type",
            "body",
        )


class HttpTransport:
    """Calls ``{base_url}/getStockPriceInfo`` for each request row.

    Requests are spread over ``concurrency`` partitions, which caps the load
    on the API. Failures become rows (timeout flag or status), never
    exceptions, so one bad page cannot kill a task.
    """

    def __init__(self, base_url: str, service_key: str, timeout_s: float = 10.0, concurrency: int = 8):
        self.base_url = base_url.rstrip("/")
        self.service_key = service_key
        self.timeout_s = timeout_s
        self.concurrency = concurrency

    def fetch(self, requests: DataFrame) -> DataFrame:
        base_url, key, timeout_s = self.base_url, self.service_key, self.timeout_s

        def call(batches: Iterator) -> Iterator:
            import http.client
            import time
            import urllib.error
            import urllib.parse
            import urllib.request

            import pandas as pd

            for pdf in batches:
                out = []
                for r in pdf.itertuples(index=False):
                    query = urllib.parse.urlencode(
                        {
                            "serviceKey": key,
                            "numOfRows": int(r.num_of_rows),
                            "pageNo": int(r.page_no),
                            "resultType": "json",
                            "basDt": r.base_date.strftime("%Y%m%d"),
                        }
                    )
                    started = time.time()
                    status, ctype, body, timed_out = None, None, None, False
                    try:
                        with urllib.request.urlopen(f"{base_url}/getStockPriceInfo?{query}", timeout=timeout_s) as resp:
                            status, ctype = resp.status, resp.headers.get("Content-Type")
                            body = resp.read().decode("utf-8", errors="replace")
                    except urllib.error.HTTPError as e:
                        status, ctype = e.code, e.headers.get("Content-Type") if e.headers else None
                    except (OSError, http.client.HTTPException):  # no or half an answer
                        status, ctype, timed_out = None, None, True
                    out.append(
                        {
                            "run_id": r.run_id,
                            "base_date": r.base_date,
                            "page_no": int(r.page_no),
                            "num_of_rows": int(r.num_of_rows),
                            "requested_at": dt.datetime.now(dt.timezone.utc),
                            "elapsed_ms": int((time.time() - started) * 1000),
                            "timed_out": timed_out,
                            "http_status": status,
                            "content_type": ctype,
                            "body": body,
                        }
                    )
                yield pd.DataFrame(out, columns=RESPONSE_SCHEMA.fieldNames())

        return requests.select(*REQUEST_COLUMNS).repartition(self.concurrency).mapInPandas(call, RESPONSE_SCHEMA)
