"""Write-audit-publish storage for Staging and the Mart.

Plain Parquet has no transactions, and two overwrites are never atomic, so
the warehouse never rewrites data in place:

* the source tables under ``base_root`` are the initial version of every date;
* a publish appends Staging and Mart rows under
  ``<root>/staging/base_date=D/publish_id=P`` and ``<root>/mart/...`` with a
  fresh ``publish_id`` per attempt, re-reads them for an audit, and then
* appends one small file to ``<root>/publish_log``: a pointer per date
  ``(base_date, seq, publish_id, run_id, ...)``. Writing that file is the
  commit. A pointer with a null publish_id removes the date.

Readers take the pointer with the highest ``seq`` of each date: its version
rows if it has one, the base rows for dates that never had a pointer. Files of
a failed or unaudited attempt are never pointed at, so they stay invisible,
and Staging and Mart of a date switch together.

The pointer table holds one row per published date and attempt, so it grows
with the calendar, not with the data; it is the only side ever broadcast.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteyard import schemas
from quoteyard.sources.tables import read_table, stored_table

LOG_SCHEMA = T.StructType(
    [
        T.StructField("base_date", T.DateType()),
        T.StructField("seq", T.LongType()),
        T.StructField("publish_id", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("requested_base_date", T.DateType()),
        T.StructField("staging_rows", T.LongType()),
        T.StructField("mart_rows", T.LongType()),
        T.StructField("logged_at", T.TimestampType()),
    ]
)

RECEIPT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("base_date", T.DateType()),
        T.StructField("status", T.StringType()),
        T.StructField("error_class", T.StringType()),
        T.StructField("staging_row_count", T.LongType()),
        T.StructField("mart_row_count", T.LongType()),
        T.StructField("seq", T.LongType()),
    ]
)

# Pointer to the base tables' rows of a date (a published date reverted).
BASE_VERSION = "base"

_VERSION_COLS = [T.StructField("publish_id", T.StringType())]
STAGING_VERSION = T.StructType(schemas.STAGING.fields + _VERSION_COLS)
MART_VERSION = T.StructType(schemas.MART.fields + _VERSION_COLS)

STAGING_COLUMNS = [f.name for f in schemas.STAGING.fields]
MART_COLUMNS = [f.name for f in schemas.MART.fields]


def new_publish_id() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def next_seq() -> int:
    """Commit sequence: microseconds since the epoch on the (single) writer."""
    return int(dt.datetime.now(dt.timezone.utc).timestamp() * 1_000_000)


class Warehouse:
    """Staging and Mart as base tables plus published date versions."""

    def __init__(self, spark: SparkSession, root: str, base_root: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_root = base_root

    # ---- paths and raw reads --------------------------------------------------

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _read(self, name: str, schema: T.StructType) -> DataFrame:
        return stored_table(self.spark, self.path(name), schema)

    def base_staging(self) -> DataFrame:
        if self.base_root is None:
            return self.spark.createDataFrame([], schemas.STAGING)
        return read_table(self.spark, self.base_root, "stock_prices")

    def base_mart(self) -> DataFrame:
        if self.base_root is None:
            return self.spark.createDataFrame([], schemas.MART)
        return read_table(self.spark, self.base_root, "published_rankings")

    def log(self) -> DataFrame:
        return self._read("publish_log", LOG_SCHEMA)

    def receipts(self) -> DataFrame:
        return self._read("publish_receipts", RECEIPT_SCHEMA)

    def staging_versions(self) -> DataFrame:
        return self._read("staging", STAGING_VERSION)

    def mart_versions(self) -> DataFrame:
        return self._read("mart", MART_VERSION)

    # ---- reader views ---------------------------------------------------------

    def pointers(self) -> DataFrame:
        """The latest pointer of every date that was ever published or removed."""
        return (
            self.log()
            .groupBy("base_date")
            .agg(F.max_by(F.struct(*[c for c in LOG_SCHEMA.fieldNames() if c != "base_date"]), "seq").alias("p"))
            .select("base_date", "p.*")
        )

    def _current(self, base: DataFrame, versions: DataFrame, columns: list[str]) -> DataFrame:
        ptr = F.broadcast(self.pointers().select("base_date", "publish_id"))
        overridden = ptr.where(F.col("publish_id").isNull() | (F.col("publish_id") != BASE_VERSION))
        kept_base = base.join(overridden.select("base_date"), "base_date", "left_anti")
        visible = versions.join(ptr.where(F.col("publish_id").isNotNull()), ["base_date", "publish_id"], "left_semi")
        return kept_base.select(*columns).unionByName(visible.select(*columns))

    def staging(self) -> DataFrame:
        """Current Staging: every date's visible version."""
        return self._current(self.base_staging(), self.staging_versions(), STAGING_COLUMNS)

    def mart(self) -> DataFrame:
        """Current Mart: every date's visible version."""
        return self._current(self.base_mart(), self.mart_versions(), MART_COLUMNS)

    # ---- writers ----------------------------------------------------------------

    def write_staging_version(self, staging_rows: DataFrame, publish_id: str) -> None:
        """Append one attempt's Staging rows; invisible until a pointer names them.

        Rows are clustered by date before the write, so each date partition
        gets few files; a date too large for one task is split.
        """
        (
            staging_rows.select(*STAGING_COLUMNS)
            .withColumn("publish_id", F.lit(publish_id))
            .hint("rebalance", F.col("base_date"))
            .write.mode("append")
            .partitionBy("base_date", "publish_id")
            .parquet(self.path("staging"))
        )

    def write_mart_version(self, mart_rows: DataFrame, publish_id: str) -> None:
        """Append one attempt's Mart rows (same layout as Staging)."""
        (
            mart_rows.select(*MART_COLUMNS)
            .withColumn("publish_id", F.lit(publish_id))
            .hint("rebalance", F.col("base_date"))
            .write.mode("append")
            .partitionBy("base_date", "publish_id")
            .parquet(self.path("mart"))
        )

    def write_versions(self, staging_rows: DataFrame, mart_rows: DataFrame, publish_id: str) -> None:
        """Append one attempt's Staging and Mart rows."""
        self.write_staging_version(staging_rows, publish_id)
        self.write_mart_version(mart_rows, publish_id)

    def version(self, publish_id: str) -> tuple[DataFrame, DataFrame]:
        """The rows one attempt wrote, read afresh (partition-pruned)."""
        s = self.staging_versions().where(F.col("publish_id") == publish_id)
        m = self.mart_versions().where(F.col("publish_id") == publish_id)
        return s, m

    def commit(self, pointer_rows: DataFrame) -> None:
        """Append pointer rows as one file: the atomic publish step."""
        pointer_rows.select(*LOG_SCHEMA.fieldNames()).coalesce(1).write.mode("append").parquet(self.path("publish_log"))

    def append_receipts(self, receipts: DataFrame) -> None:
        receipts.select(*RECEIPT_SCHEMA.fieldNames()).coalesce(1).write.mode("append").parquet(
            self.path("publish_receipts")
        )
