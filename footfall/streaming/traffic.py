"""Streaming jobs that incrementally maintain traffic aggregates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from footfall.functions.dates import to_month_index
from footfall.operators.joins import union_all
from footfall.operators.prepare import filter_valid_dates, filter_not_null
from footfall.operators.summaries import top_locations
from footfall.operators.tallies import tally
from footfall.plans.inputs import read_sensors
from footfall.schemas import RECORD, only
from footfall.session import cached
from footfall.sources.record_table import record_table
from footfall.sources.staging import StagingArea
from footfall.streaming.job import StreamJob, foreach_batch_writer


class DailyTotals(StreamJob):
    """Maintains daily traffic totals per sensor, deduplicating records however far apart the duplicates arrive.

    The set of seen IDs grows without bound, so it is kept in a table rather than in the state store. Each micro-batch
    reads only the ID ranges it touches, then appends its new IDs.
    """

    schema = only(RECORD, "record_id", "date_time", "sensor_id", "hourly_counts")

    _TOTALS = "sensor_id long, calendar_date date, readings long, total_counts long, max_count long"

    def __init__(self, area: StagingArea):
        super().__init__(area)
        self._counted = None
        self._totals = area.merge_table(
            "daily_totals", self._TOTALS, to_month_index("calendar_date")
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {"daily_totals": foreach_batch_writer(stream, self._count)}

    def result(self) -> DataFrame:
        return self._totals.read()

    def _count(self, batch_df: DataFrame, batch: str) -> None:
        if self._counted is None:
            self._counted = record_table(
                self.area.path("daily_totals_records"),
                only(RECORD, "record_id"),
                batch_df,
            )
        seen_ids = self._counted.read(self._counted.parts_of(batch_df))
        valid_df = filter_valid_dates(
            filter_not_null(batch_df, "sensor_id", "hourly_counts")
        ).drop("date_time")
        with cached(
            valid_df.distinct().join(seen_ids, "record_id", "left_anti")
        ) as new_df:
            # Merge totals first, so a batch retried after failing between the two writes still sees its records as new.
            self._totals.merge(new_df, self._add_up, batch)
            self._counted.append(new_df, batch)

    @staticmethod
    def _add_up(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        count = col("hourly_counts")
        increments = new_df.withColumns(
            {"readings": lit(1), "total_counts": count, "max_count": count}
        )
        totals = union_all([existing_df, increments])
        return totals.groupBy("sensor_id", "calendar_date").agg(
            F.sum("readings").alias("readings"),
            F.sum("total_counts").alias("total_counts"),
            F.max("max_count").alias("max_count"),
        )


class TopLocations(StreamJob):
    """Ranks the busiest locations per weekday, using stored running totals for each sensor and weekday.

    Unregistered sensors are aggregated too, so a sensor that is registered later is ranked on its full history.
    """

    schema = only(RECORD, "day", "sensor_id", "hourly_counts")

    _KEYS = ["day", "sensor_id"]
    _TALLY = (
        "day string, sensor_id long, row_count long, readings long, total_counts long"
    )
    _RANKING = "day string, sensor_id long, sensor_description string, avg_hourly_counts double, rank int"

    def __init__(self, area: StagingArea, sensors: DataFrame, ranks: int = 10):
        super().__init__(area)
        self._sensors, self._ranks = sensors, ranks
        self._tally = area.merge_table("top_locations_tally", self._TALLY)
        self._ranking = area.merge_table("top_locations", self._RANKING)

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "top_locations": foreach_batch_writer(
                filter_not_null(stream, *self.schema.names), self._rank
            )
        }

    def result(self) -> DataFrame:
        return self._ranking.read()

    def _rank(self, batch_df: DataFrame, batch: str) -> None:
        self._tally.merge(
            tally(batch_df, *self._KEYS),
            lambda *dfs: tally(union_all(dfs), *self._KEYS),
            batch,
        )
        self._ranking.replace(
            top_locations(self._tally.read(), self._sensors, ["day"], self._ranks),
            batch=batch,
        )


def stream_daily_totals(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream the hourly counts into per-sensor ``daily_totals``, handling duplicate and late records."""
    return DailyTotals(StagingArea(spark, target)).follow(
        data_dir, "hourly_readings", "record_id"
    )


def stream_top_locations(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream the hourly counts and maintain the ten busiest locations per weekday in ``top_locations``."""
    job = TopLocations(StagingArea(spark, target), read_sensors(spark, data_dir))
    return job.follow(data_dir, "hourly_readings", "record_id")
