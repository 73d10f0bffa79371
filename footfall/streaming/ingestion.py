"""Streaming jobs that ingest records from fetched pages and from single-record deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnull,
    lit,
    pmod,
    shiftright,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from footfall.functions.arithmetic import total
from footfall.operators import pages
from footfall.operators.pages import PAGE_KEY
from footfall.operators.prepare import enrich_counts
from footfall.operators.records import merge_versions
from footfall.schemas import DELIVERY, FETCH, RECORD
from footfall.sources.record_table import record_table
from footfall.sources.staging import StagingArea
from footfall.streaming.job import StreamJob, foreach_batch_writer

_FEED_BITS_PER_PART = 5
_OFFSET_BITS_PER_PART = 22
_PAGE_PARTS = 4096


class PagesToStaging(StreamJob):
    """Stages the records of each fetched page. A newer response for a page replaces all of its earlier records.

    The table also stores rejected records and a placeholder row for each empty page, so a page is updated atomically
    and a stale response that arrives out of order is always detected.
    """

    schema = FETCH

    def __init__(self, area: StagingArea):
        super().__init__(area)
        table_schema = self._parse(area.spark.createDataFrame([], FETCH)).schema
        # Feeds and their pages are fetched sequentially, so a micro-batch touches only a few buckets.
        bucket = F.hash(
            shiftright("feed_id", _FEED_BITS_PER_PART),
            shiftright("page_offset", _OFFSET_BITS_PER_PART),
        )
        self._table = area.merge_table(
            "page_records", table_schema, pmod(bucket, _PAGE_PARTS)
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        def merge_batch(fetches: DataFrame, batch: str) -> None:
            self._table.merge(fetches, self._combine, batch)

        return {"page_records": foreach_batch_writer(stream, merge_batch)}

    def result(self) -> DataFrame:
        return pages.accepted(self._table.read())

    def rejected(self) -> DataFrame:
        """Return the malformed records from the latest version of each page."""
        return pages.rejected(self._table.read())

    @staticmethod
    def _parse(responses: DataFrame) -> DataFrame:
        return enrich_counts(pages.parse_pages(responses, RECORD))

    def _combine(self, existing_df: DataFrame, fetches: DataFrame) -> DataFrame:
        staged_ids = existing_df.groupBy(*PAGE_KEY).agg(
            F.max("fetch_id").alias("staged_id")
        )
        responses = pages.latest_pages(fetches).join(staged_ids, PAGE_KEY, "left")
        newer_responses = responses.filter(
            isnull("staged_id") | (col("fetch_id") > col("staged_id"))
        )
        return existing_df.join(newer_responses, PAGE_KEY, "left_anti").unionByName(
            self._parse(newer_responses)
        )


class LatestRecords(StreamJob):
    """Upserts the latest version of each delivered record, along with its ``deliveries`` count."""

    schema = DELIVERY

    _STORED = StructType(
        [*RECORD, DELIVERY["delivery_id"], DELIVERY["received_at"]]
    ).add("deliveries", "long")

    def __init__(self, area: StagingArea):
        super().__init__(area)
        self._table = None

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "latest_records": foreach_batch_writer(
                stream.withColumn("deliveries", lit(1)), self._merge
            )
        }

    def result(self) -> DataFrame:
        return self.area.merge_table("latest_records", self._STORED).read()

    def _merge(self, batch_df: DataFrame, batch: str) -> None:
        self._table = self._table or record_table(
            self.area.path("latest_records"), self._STORED, batch_df
        )
        self._table.merge(
            batch_df,
            lambda *dfs: merge_versions(*dfs, F.sum("deliveries").alias("deliveries")),
            batch,
        )


def stream_pages_to_staging(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream the fetched pages of hourly counts into ``page_records``, and aggregate that table by feed and day."""
    staged_df = PagesToStaging(StagingArea(spark, target)).follow(
        data_dir, "count_pages", "fetch_id"
    )
    return staged_df.groupBy("feed_id", "date_key").agg(
        count("*").alias("row_count"),
        count_distinct("sensor_id").alias("sensors"),
        total("hourly_counts").alias("total_counts"),
    )


def stream_upsert_readings(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream new records and corrections into ``latest_records``, and return the latest version of each record."""
    return LatestRecords(StagingArea(spark, target)).follow(
        data_dir, "reading_updates", "delivery_id"
    )
