"""Row-level transformations for the raw readings and sensors. None of them causes a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, isnotnull

from footfall.functions.dates import (
    date_key,
    day_type,
    leading_date,
    parse_hour_timestamp,
)
from footfall.functions.text import clean_location


def enrich_counts(readings: DataFrame) -> DataFrame:
    """Add ``date_key`` (the join key to the date dimension) and ``day_type`` without dropping any rows."""
    return readings.withColumns(
        {"date_key": date_key("date_time"), "day_type": day_type("day")}
    )


def cleanse_sensors(raw_sensors: DataFrame) -> DataFrame:
    """Strip stray leading characters from ``location``. Not idempotent: applying it twice corrupts the values."""
    return raw_sensors.withColumn("location", clean_location("location"))


def filter_valid_dates(readings: DataFrame) -> DataFrame:
    """Keep readings whose ``date_time`` starts with a valid date, and add that date as ``calendar_date``."""
    return filter_not_null(
        with_non_inlined_column(readings, "calendar_date", leading_date("date_time")),
        "calendar_date",
    )


def filter_valid_hourly_readings(readings: DataFrame) -> DataFrame:
    """Keep readings with a ``sensor_id`` and an on-the-hour ``date_time``, and add that hour as ``hour_start``."""
    return filter_not_null(
        with_non_inlined_column(
            readings, "hour_start", parse_hour_timestamp("date_time")
        ),
        "sensor_id",
        "hour_start",
    )


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    for column in columns:
        df = df.filter(isnotnull(column))
    return df


def with_non_inlined_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, but prevent the optimizer from inlining its expression downstream.

    Spark inlines a projected expression into every filter that references it, but cannot do so through a generator.
    """
    return df.withColumn(name, explode(array(expr)))
