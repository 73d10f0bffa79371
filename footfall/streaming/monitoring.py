"""Streaming jobs that monitor deliveries for traffic surges, sensor outages and late arrivals."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    explode,
    flatten,
    floor,
    hour,
    pmod,
    shiftright,
    size,
    to_date,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from footfall.functions.arithmetic import total
from footfall.functions.dates import from_epoch_hour, to_epoch_hour, leading_date
from footfall.operators.joins import materialize_and_join
from footfall.operators.prepare import filter_not_null, filter_valid_hourly_readings
from footfall.operators.tallies import tally
from footfall.plans.inputs import read_readings
from footfall.schemas import DELIVERY
from footfall.sources.scratch import materialize
from footfall.sources.staging import StagingArea
from footfall.streaming.job import StreamJob, append_writer, foreach_batch_writer


class SurgeAlerts(StreamJob):
    """Appends an alert for each delivery whose count is far above the baseline for its sensor, weekday and hour.

    The baseline is the mean over ``history`` and requires at least ``min_readings`` readings. A count triggers an alert
    if it is at least ``min_count`` and more than ``factor`` times the baseline. Baselines are static, and each
    micro-batch is joined only to the baselines for its own sensors and hours.
    """

    schema = DELIVERY

    _SLOT = ["sensor_id", "day", "time"]
    _ALERTS = (
        "delivery_id long, record_id long, sensor_id long, date_time string, hourly_counts long, "
        "baseline_readings long, baseline_avg double"
    )
    _DELIVERY_BITS_PER_PART = 28
    _ALERT_PARTS = 4096

    def __init__(
        self,
        area: StagingArea,
        history: DataFrame,
        factor: float = 2,
        min_count: int = 50,
        min_readings: int = 3,
    ):
        super().__init__(area)
        self._factor, self._min_count = factor, min_count
        partition_expr = pmod(
            shiftright("delivery_id", self._DELIVERY_BITS_PER_PART), self._ALERT_PARTS
        )
        self._alerts = area.merge_table("surge_alerts", self._ALERTS, partition_expr)
        history_stats = tally(
            filter_not_null(history, *self._SLOT).filter(col("hourly_counts") >= 0),
            *self._SLOT,
        )
        self._baselines = materialize(
            history_stats.filter(col("readings") >= min_readings).select(
                *self._SLOT,
                col("readings").alias("baseline_readings"),
                col("avg_hourly_counts").alias("baseline_avg"),
            )
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "surge_alerts": foreach_batch_writer(
                stream.filter(col("hourly_counts") >= self._min_count), self._alert
            )
        }

    def result(self) -> DataFrame:
        return self._alerts.read()

    def _alert(self, batch_df: DataFrame, batch: str) -> None:
        baselines = materialize_and_join(
            self._baselines,
            batch_df.select(*self._SLOT).distinct(),
            self._SLOT,
            "left_semi",
        )
        joined_df = materialize_and_join(batch_df, baselines, self._SLOT)
        self._alerts.append(
            joined_df.filter(col("hourly_counts") > self._factor * col("baseline_avg")),
            batch,
        )


class ReportingSessions(StreamJob):
    """Groups each sensor's readings into sessions in which consecutive readings are at most ``max_step`` hours apart.

    Each session stores its distinct hours (at most 8,784 a year), so a late row can extend it, fill a gap or merge it
    with the next. Sessions are partitioned by end hour; a micro-batch rereads only the partitions it could affect.
    """

    schema = DELIVERY

    _SESSIONS = "sensor_id long, first_hour long, last_hour long, hours array<long>, deliveries long"
    _HOURS_PER_PART = 8192

    def __init__(self, area: StagingArea, max_step: int = 3):
        super().__init__(area)
        self._max_step = max_step
        partition_expr = floor(col("last_hour") / self._HOURS_PER_PART)
        self._sessions = area.merge_table(
            "reporting_sessions", self._SESSIONS, partition_expr
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        epoch_hour = to_epoch_hour(to_date("hour_start"), hour("hour_start"))
        hours = filter_valid_hourly_readings(stream).select(
            "sensor_id", epoch_hour.alias("first_hour")
        )
        return {"reporting_sessions": foreach_batch_writer(hours, self._extend)}

    def result(self) -> DataFrame:
        return self._sessions.read().select(
            "sensor_id",
            from_epoch_hour(col("first_hour")).alias("session_start"),
            from_epoch_hour(col("last_hour")).alias("session_end"),
            size("hours").cast("long").alias("hours_reported"),
            "deliveries",
        )

    def _extend(self, hours: DataFrame, batch: str) -> None:
        lookback_bounds = explode(
            array(col("first_hour") - self._max_step, "first_hour")
        ).alias("last_hour")
        parts = self._sessions.parts_of(hours.select(lookback_bounds))
        if not parts or batch == self._sessions.last_batch():
            return
        parts |= {part for part in self._sessions.parts() if part > min(parts)}
        new_sessions = (
            hours.groupBy("sensor_id", "first_hour")
            .agg(count("*").alias("deliveries"))
            .withColumns({"last_hour": col("first_hour"), "hours": array("first_hour")})
        )
        self._sessions.replace(
            self._joined_up(self._sessions.read(parts).unionByName(new_sessions)),
            parts,
            batch,
        )

    def _joined_up(self, sessions: DataFrame) -> DataFrame:
        """Merge each sensor's sessions that overlap or are at most ``max_step`` hours apart."""
        sensor_window = Window.partitionBy("sensor_id").orderBy("first_hour")
        prev_max_end = F.max("last_hour").over(
            sensor_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_session = col("first_hour") > prev_max_end + self._max_step
        return (
            sessions.withColumn("is_break", is_new_session)
            .withColumn("session", count_if("is_break").over(sensor_window))
            .groupBy("sensor_id", "session")
            .agg(
                F.min("first_hour").alias("first_hour"),
                F.max("last_hour").alias("last_hour"),
                array_distinct(flatten(collect_list("hours"))).alias("hours"),
                F.sum("deliveries").alias("deliveries"),
            )
        )


class LateArrivals(StreamJob):
    """Counts ``on_time``, ``late`` and ``undated`` deliveries per received date.

    A delivery is late if it is received more than ``grace_days`` calendar days after its event date. Late and undated
    deliveries are also appended to ``late_deliveries``.
    """

    schema = DELIVERY

    _SUMMARY = "received_on date, timeliness string, deliveries long, max_lag_days int, total_counts long"

    def __init__(self, area: StagingArea, grace_days: int = 2):
        super().__init__(area)
        self._grace_days = grace_days
        self._summary = area.merge_table("delivery_timeliness", self._SUMMARY)

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        received_on = to_date("received_at")
        with_lag = stream.withColumn(
            "lag_days", datediff(received_on, leading_date("date_time"))
        )
        labelled = with_lag.withColumn("timeliness", self._timeliness(col("lag_days")))
        summary = labelled.groupBy(received_on.alias("received_on"), "timeliness").agg(
            count("*").alias("deliveries"),
            F.max("lag_days").alias("max_lag_days"),
            total("hourly_counts").alias("total_counts"),
        )
        summary_writer = foreach_batch_writer(
            summary, lambda df, batch: self._summary.replace(df, batch=batch)
        )
        return {
            "delivery_timeliness": summary_writer.outputMode("complete"),
            "late_deliveries": append_writer(
                labelled.filter("timeliness <> 'on_time'"), self.area, "late_deliveries"
            ),
        }

    def result(self) -> DataFrame:
        return self._summary.read()

    def _timeliness(self, lag_days: Column) -> Column:
        return (
            when(lag_days.isNull(), "undated")
            .when(lag_days > self._grace_days, "late")
            .otherwise("on_time")
        )


def stream_surge_alerts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream reading updates and append those far above the full load's baseline to ``surge_alerts``."""
    return _read_updates_stream(
        SurgeAlerts(StagingArea(spark, target), read_readings(spark, data_dir)),
        data_dir,
    )


def stream_reporting_sessions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream reading updates into ``reporting_sessions``, where sensor outages appear as gaps between sessions."""
    return _read_updates_stream(ReportingSessions(StagingArea(spark, target)), data_dir)


def stream_late_arrivals(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream reading updates, summarise their arrival lag, and append late and undated ones to ``late_deliveries``."""
    return _read_updates_stream(LateArrivals(StagingArea(spark, target)), data_dir)


def _read_updates_stream(job: StreamJob, data_dir: str) -> DataFrame:
    return job.follow(data_dir, "reading_updates", "delivery_id")
