"""Hourly time series per sensor: gap detection, constant-run detection and interpolation.

Only valid readings are used: those with a sensor ID, a non-negative count, and a ``date_time`` on the hour. They are
first aggregated to one value per sensor and hour. A series therefore has at most 8,784 rows per year, regardless of
the number of devices or duplicates, and is safe to sort in a single task.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    explode,
    expr,
    lag,
    lead,
    lit,
    posexplode_outer,
    sequence,
    to_date,
    when,
)
from pyspark.sql.window import WindowSpec

from footfall.functions.dates import HOURS_PER_DAY, from_epoch_hour, to_epoch_hour
from footfall.operators.prepare import filter_not_null, filter_valid_hourly_readings

Aggregate = Callable[[Column], Column]


def sensor_days(readings: DataFrame, agg_func: Aggregate) -> DataFrame:
    """Aggregate counts into a 24-element ``hours`` array per ``sensor_id`` and ``calendar_date``.

    Hours without a valid reading are null. The array lets shuffles and joins process one row per day instead of 24.
    """
    valid_readings = filter_valid_hourly_readings(
        readings.filter(col("hourly_counts") >= 0)
    ).select(
        "sensor_id",
        to_date("hour_start").alias("calendar_date"),
        F.hour("hour_start").alias("hour"),
        "hourly_counts",
    )
    hourly_aggs = [
        agg_func(expr(f"CASE hour WHEN {hour} THEN hourly_counts END"))
        for hour in range(HOURS_PER_DAY)
    ]
    return valid_readings.groupBy("sensor_id", "calendar_date").agg(
        array(*hourly_aggs).alias("hours")
    )


def gaps(readings: DataFrame) -> DataFrame:
    """Find each run of consecutive missing hours between two reported hours of a sensor."""
    hour = col("hour")
    next_hour = col("next_hour")
    hourly = _aggregate_hourly(readings, F.max).withColumn(
        "next_hour", lead(hour).over(_sensor_hour_window())
    )
    return hourly.filter(next_hour > hour + 1).select(
        "sensor_id",
        from_epoch_hour(hour + 1).alias("gap_start"),
        from_epoch_hour(next_hour - 1).alias("gap_end"),
        (next_hour - hour - 1).alias("missing_hours"),
    )


def find_constant_runs(readings: DataFrame, min_hours: int = 12) -> DataFrame:
    """Find runs of at least ``min_hours`` consecutive hours in which a sensor's maximum hourly count is constant."""
    hour = col("hour")
    value = col("value")
    window = _sensor_hour_window()

    def is_run_boundary(offset: int) -> Column:
        same_run = (lead(hour, offset).over(window) == hour + offset) & (
            lead(value, offset).over(window) == value
        )
        return ~same_run.eqNullSafe(True)

    flagged = _aggregate_hourly(readings, F.max).withColumns(
        {"opens": is_run_boundary(-1), "ends": is_run_boundary(1)}
    )
    first_hour = when(col("opens"), hour).otherwise(lag(hour).over(window))
    runs = (
        flagged.filter(col("opens") | col("ends"))
        .withColumn("first_hour", first_hour)
        .filter("ends")
    )
    return runs.select(
        "sensor_id",
        from_epoch_hour(col("first_hour")).alias("run_start"),
        from_epoch_hour(hour).alias("run_end"),
        (hour - col("first_hour") + 1).alias("hours"),
        value.alias("stuck_value"),
    ).filter(col("hours") >= min_hours)


def interpolate_gaps(readings: DataFrame, max_gap: int = 6) -> DataFrame:
    """Return each sensor's mean count per hour, linearly interpolating gaps of up to ``max_gap`` hours.

    Interpolated rows are flagged as ``filled`` and include the gap length. Longer gaps are left entirely unfilled.
    """
    hour = col("hour")
    value = col("value")
    window = _sensor_hour_window()
    hourly = _aggregate_hourly(readings, avg).withColumns(
        {
            "gap": lead(hour).over(window) - hour - 1,
            "next_value": lead(value).over(window),
        }
    )
    gap, step = col("gap"), col("step")
    hour_offsets = sequence(lit(0), when(gap <= max_gap, gap).otherwise(0))
    interpolated = (value * (gap + 1 - step) + col("next_value") * step) / (gap + 1)
    return hourly.withColumn("step", explode(hour_offsets)).select(
        "sensor_id",
        from_epoch_hour(hour + step).alias("hour_start"),
        when(step > 0, interpolated).otherwise(value).alias("hourly_counts"),
        (step > 0).alias("filled"),
        when(step > 0, gap.cast("int")).alias("gap_hours"),
    )


def _aggregate_hourly(readings: DataFrame, agg_func: Aggregate) -> DataFrame:
    """Aggregate to one ``value`` per sensor and reported epoch ``hour``, partitioned by sensor."""
    daily = sensor_days(readings, agg_func).repartition("sensor_id")
    hourly = daily.select(
        "sensor_id",
        "calendar_date",
        posexplode_outer("hours").alias("hour_of_day", "value"),
    )
    epoch_hour = to_epoch_hour("calendar_date", col("hour_of_day"))
    return filter_not_null(hourly, "value").select(
        "sensor_id", epoch_hour.alias("hour"), "value"
    )


def _sensor_hour_window() -> WindowSpec:
    return Window.partitionBy("sensor_id").orderBy("hour")
