"""Data quality checks within and between the hourly counts and the sensor register."""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    dayofmonth,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    to_date,
    when,
    year,
)

from footfall.functions.arithmetic import finite_or_null, total
from footfall.functions.csv_text import DECIMAL_NUMBER
from footfall.functions.dates import (
    day_name,
    leading_date,
    month_name,
    parse_hour_timestamp,
)
from footfall.functions.text import concat_matching_names
from footfall.operators.joins import materialize_and_join
from footfall.operators.prepare import filter_not_null, with_non_inlined_column
from footfall.operators.tallies import tally
from footfall.schemas import RECORD, require_columns
from footfall.session import BROADCAST_ROWS, get_size_limit

_POINT_PATTERN = rf"^\(({DECIMAL_NUMBER}), ({DECIMAL_NUMBER})\)\z"
_POINT_TOLERANCE = 0.000001


@dataclass(frozen=True)
class BoundingBox:
    """A latitude/longitude bounding box in degrees, with inclusive bounds."""

    south: float
    north: float
    west: float
    east: float

    def __post_init__(self):
        if self.south > self.north or self.west > self.east:
            raise ValueError("an area runs from south to north and from west to east")

    def holds(self, latitude: Column, longitude: Column) -> Column:
        return latitude.between(self.south, self.north) & longitude.between(
            self.west, self.east
        )


def with_rejection_reasons(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Add ``reasons``: a comma-separated list of failed validation rules, or an empty string for a valid reading."""
    require_columns(readings.schema, RECORD)
    hour = col("hour_start")
    date = col("calendar_date")
    expected_calendar = {
        "year": year(date),
        "month": month_name(date),
        "mdate": dayofmonth(date),
        "day": day_name(date),
        "time": F.hour(hour),
    }
    has_mismatch = reduce(
        or_, [~col(name).eqNullSafe(value) for name, value in expected_calendar.items()]
    )
    rules = {
        "bad_time": hour.isNull(),
        "calendar_mismatch": hour.isNotNull() & has_mismatch,
        "missing_count": isnull("hourly_counts"),
        "negative_count": col("hourly_counts") < 0,
        "missing_sensor": isnull("sensor_id"),
        "unknown_sensor": col("unlisted"),
    }
    parsed = with_non_inlined_column(
        _with_unlisted_flag(readings, sensors),
        "hour_start",
        parse_hour_timestamp("date_time"),
    )
    parsed = parsed.withColumn("calendar_date", to_date(hour))
    return with_non_inlined_column(
        parsed, "reasons", concat_matching_names(rules)
    ).select(*readings.columns, "reasons")


def _with_unlisted_flag(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Add ``unlisted``, which is true for readings whose non-null sensor ID is not in the register.

    Registered IDs are broadcast if they fit within ``spark.footfall.broadcastRows``. Otherwise, a single-column anti
    join first finds the few unregistered IDs, which is cheaper than shuffling the readings.
    """
    known_ids = sensors.select("sensor_id").distinct()
    if known_ids.count() <= get_size_limit(sensors.sparkSession, BROADCAST_ROWS):
        joined = readings.join(
            broadcast(known_ids.withColumn("unlisted", lit(False))), "sensor_id", "left"
        )
        return joined.withColumn(
            "unlisted", coalesce("unlisted", isnotnull("sensor_id"))
        )
    unknown_ids = (
        filter_not_null(readings, "sensor_id")
        .select("sensor_id")
        .distinct()
        .join(known_ids, "sensor_id", "left_anti")
    )
    return materialize_and_join(
        readings, unknown_ids.withColumn("unlisted", lit(True)), ["sensor_id"], "left"
    )


def check_coordinates(sensors: DataFrame, area: BoundingBox) -> DataFrame:
    """Check the coordinates of each sensor in the cleansed register against ``area`` and its ``location`` string."""
    latitude = col("latitude")
    longitude = col("longitude")
    location = col("location")

    def matches_location(group: int, coordinate: Column) -> Column:
        return (
            F.abs(
                regexp_extract(location, _POINT_PATTERN, group).try_cast("double")
                - coordinate
            )
            <= _POINT_TOLERANCE
        )

    area_status = (
        when(
            finite_or_null(latitude).isNull() | finite_or_null(longitude).isNull(),
            "missing",
        )
        .when(area.holds(latitude, longitude), "inside")
        .when(area.holds(longitude, latitude), "swapped")
        .otherwise("outside")
    )
    location_status = (
        when(location.isNull(), "missing")
        .when(~location.rlike(_POINT_PATTERN), "unreadable")
        .when(matches_location(1, latitude) & matches_location(2, longitude), "matches")
        .otherwise("differs")
    )
    return sensors.select(
        "sensor_id",
        latitude,
        longitude,
        area_status.alias("area_status"),
        location_status.alias("location_status"),
    )


def check_coverage(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Report registration status, date coverage and pre-installation row count for each sensor ID in either table."""
    reading_date = col("calendar_date")
    installed_on = col("installed_on")
    daily = tally(
        readings, "sensor_id", leading_date("date_time").alias("calendar_date")
    )
    register = sensors.select(
        "sensor_id",
        lit(True).alias("in_register"),
        leading_date("installation_date").alias("installed_on"),
    )
    rows_before_installation = total(
        when(reading_date < installed_on, col("row_count"))
    )
    return (
        daily.join(register, "sensor_id", "full")
        .groupBy("sensor_id")
        .agg(
            (count("in_register") > 0).alias("listed"),
            total("row_count").alias("row_count"),
            F.min(reading_date).alias("first_date"),
            F.max(reading_date).alias("last_date"),
            count(reading_date).alias("days_reported"),
            when(count(installed_on) > 0, rows_before_installation).alias(
                "rows_before_installation"
            ),
        )
    )


def find_duplicate_sensor_hours(readings: DataFrame) -> DataFrame:
    """Find duplicate sensor-hours and classify each as ``copy`` (same record ID), ``agreeing`` or ``conflicting``."""
    keys = ["sensor_id", "date_time"]
    keyed_readings = filter_not_null(readings, *keys).select(
        *keys, "record_id", "sensor_name", "hourly_counts"
    )
    # Find the few duplicate keys with a plain count, so the more expensive distinct counts run only on their rows.
    duplicate_keys = (
        keyed_readings.groupBy(*keys).count().filter(col("count") > 1).select(*keys)
    )
    min_count = F.min("hourly_counts")
    max_count = F.max("hourly_counts")
    non_null_rows = count("hourly_counts")
    counts_match = (non_null_rows == 0) | (
        (non_null_rows == count("*")) & (min_count == max_count)
    )
    kind = (
        when(count_distinct("record_id") == 1, "copy")
        .when(counts_match, "agreeing")
        .otherwise("conflicting")
    )
    return (
        materialize_and_join(keyed_readings, duplicate_keys, keys, "left_semi")
        .groupBy(*keys)
        .agg(
            count("*").alias("row_count"),
            count_distinct("record_id").alias("records"),
            count_distinct("sensor_name").alias("devices"),
            min_count.alias("min_count"),
            max_count.alias("max_count"),
            kind.alias("kind"),
        )
    )
