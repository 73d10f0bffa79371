"""Compute footfall decline and growth for multiple period sets, defined by a table of date ranges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    sequence,
    when,
)

from footfall.functions.arithmetic import percent
from footfall.functions.dates import date_from_key
from footfall.operators.joins import filter_registered_sensors
from footfall.operators.prepare import filter_valid_dates
from footfall.operators.tallies import merged_mean, tally
from footfall.sources.scratch import materialize


def find_invalid_ranges(ranges: DataFrame) -> DataFrame:
    """Return the ranges excluded from comparisons, with the first failed validation check in ``problem``."""
    return (
        _validate_ranges(ranges)
        .filter(isnotnull("problem"))
        .select(*ranges.columns, "problem")
    )


def compare_sets(
    readings: DataFrame, sensors: DataFrame, ranges: DataFrame
) -> DataFrame:
    """Compute each sensor's mean counts before, during and after each period set, and the percentage changes.

    A sensor is included for a set only if it has readings during that set. The readings are scanned once and
    pre-aggregated by sensor and day. Ranges are exploded into distinct days, which turns the range join into an
    equi-join and avoids double-counting overlapping ranges.
    """
    day = col("calendar_date")
    daily = tally(filter_valid_dates(readings), "sensor_id", "calendar_date").drop(
        "avg_hourly_counts"
    )
    daily = materialize(filter_registered_sensors(daily, sensors))
    valid_ranges = _validate_ranges(ranges).filter(isnull("problem"))
    set_bounds = valid_ranges.groupBy("period_set").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )

    during = tally(
        daily.join(_explode_ranges_to_days(valid_ranges, daily), "calendar_date"),
        "period_set",
        "sensor_id",
    ).select(
        "period_set",
        "sensor_id",
        col("row_count").alias("during_rows"),
        col("avg_hourly_counts").alias("during_avg"),
    )
    means = (
        during.join(set_bounds, "period_set")
        .join(daily, "sensor_id")
        .groupBy(*during.columns)
        .agg(
            merged_mean(day < col("start")).alias("before_avg"),
            merged_mean(day > col("end")).alias("after_avg"),
        )
    )
    return means.select(
        "period_set",
        "sensor_id",
        "during_rows",
        "before_avg",
        "during_avg",
        "after_avg",
        percent(col("before_avg") - col("during_avg"), "before_avg").alias(
            "percent_decline"
        ),
        percent(col("after_avg") - col("during_avg"), "during_avg").alias(
            "percent_growth"
        ),
    )


def _explode_ranges_to_days(valid_ranges: DataFrame, daily: DataFrame) -> DataFrame:
    """Return one row per set and day, clipped to the readings' dates so open-ended ranges don't expand to year 9999."""
    start_date = greatest("start", daily.agg(F.min("calendar_date")).scalar())
    end_date = least("end", daily.agg(F.max("calendar_date")).scalar())
    clipped = valid_ranges.select(
        "period_set", start_date.alias("start"), end_date.alias("end")
    )
    days = when(col("start") <= col("end"), sequence("start", "end"))
    return clipped.select("period_set", explode(days).alias("calendar_date")).distinct()


def _validate_ranges(ranges: DataFrame) -> DataFrame:
    validation_error = (
        when(isnull("period_set"), "missing_name")
        .when(isnull("start"), "bad_start")
        .when(isnull("end"), "bad_end")
        .when(col("start") > col("end"), "reversed")
    )
    parsed = ranges.withColumns(
        {"start": date_from_key("start_key"), "end": date_from_key("end_key")}
    )
    return parsed.withColumn("problem", validation_error)
