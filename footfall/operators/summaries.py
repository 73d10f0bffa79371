"""Average traffic per location: overall, ranked by weekday or month, and as hourly patterns.

``counts`` holds raw hourly counts or ``tally`` output that retains the grouping columns. ``sensors`` is the cleansed
register, with one row per sensor. Grouping keys are not normalized: strings match exactly and null is its own group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, try_divide, when

from footfall.functions.arithmetic import percent
from footfall.operators.joins import with_location
from footfall.operators.ordering import filter_top_ranks, with_dense_rank
from footfall.operators.prepare import filter_not_null
from footfall.operators.tallies import merged_measures, tally
from footfall.sources.scratch import materialize


def average_by(counts: DataFrame, *keys: str) -> DataFrame:
    """Compute ``avg_hourly_counts`` grouped by ``keys``."""
    return tally(counts, *keys).select(*keys, "avg_hourly_counts")


def average_by_location(
    counts: DataFrame, sensors: DataFrame, condition: Column | str | None = None
) -> DataFrame:
    """Compute each location's mean, optionally filtering rows by ``condition`` (a Column or SQL expression)."""
    filtered = counts if condition is None else counts.filter(condition)
    return with_location(average_by(filtered, "sensor_id"), sensors)


def rank_locations(counts: DataFrame, sensors: DataFrame, period_col: str) -> DataFrame:
    """Compute each location's mean and dense rank per ``period_col`` value. Unregistered sensors are not ranked."""
    averages = with_location(average_by(counts, period_col, "sensor_id"), sensors)
    return with_dense_rank(
        averages, [period_col], "avg_hourly_counts", group_rows=sensors.count()
    )


def top_locations(
    counts: DataFrame, sensors: DataFrame, group_cols: Sequence[str], max_rank: int
) -> DataFrame:
    """Return the locations ranked up to ``max_rank`` in each group, including ties. Null group keys are excluded."""
    averages = filter_not_null(
        average_by(counts, *group_cols, "sensor_id"), *group_cols, "avg_hourly_counts"
    )
    location_averages = with_location(averages, sensors, ["sensor_description"])
    return filter_top_ranks(
        location_averages, group_cols, "avg_hourly_counts", max_rank
    ).select(
        *group_cols, "sensor_id", "sensor_description", "avg_hourly_counts", "rank"
    )


def hourly_pattern(counts: DataFrame, sensors: DataFrame, group_col: str) -> DataFrame:
    """Compute each location's mean by ``group_col`` and hour of day."""
    return with_location(average_by(counts, "sensor_id", group_col, "time"), sensors)


def find_peak_hours(counts: DataFrame, sensors: DataFrame) -> DataFrame:
    """Find the hour with the highest mean for each location and day of week, including ties."""
    averages = filter_not_null(
        average_by(counts, "sensor_id", "day", "time"),
        "day",
        "time",
        "avg_hourly_counts",
    )
    peaks = filter_top_ranks(
        averages, ["sensor_id", "day"], "avg_hourly_counts", ranks=1
    )
    return with_location(peaks.drop("rank"), sensors)


def compare_day_types(enriched: DataFrame, sensors: DataFrame) -> DataFrame:
    """Compare each location's weekday and weekend means per hour, given hourly counts with a ``day_type`` column."""

    def mean_for(day_type: str) -> Column:
        return avg(when(col("day_type") == day_type, col("hourly_counts")))

    means = (
        filter_not_null(enriched, "day", "time", "hourly_counts")
        .groupBy("sensor_id", "time")
        .agg(
            mean_for("Weekday").alias("weekday_avg"),
            mean_for("Weekend").alias("weekend_avg"),
        )
    )
    return with_location(means, sensors, ["sensor_description"]).select(
        "sensor_id",
        "time",
        "sensor_description",
        "weekday_avg",
        "weekend_avg",
        (col("weekend_avg") - col("weekday_avg")).alias("difference"),
        try_divide("weekend_avg", "weekday_avg").alias("weekend_ratio"),
    )


def compute_direction_shares(counts: DataFrame, sensors: DataFrame) -> DataFrame:
    """Compute sensor count, traffic and share of registered sensors' traffic per direction pair, including nulls."""
    directions = (
        sensors.join(tally(counts, "sensor_id"), "sensor_id", "left")
        .groupBy("direction_1", "direction_2")
        .agg(count("*").alias("sensors"), *merged_measures())
        .drop("row_count")
    )
    directions = materialize(directions)
    total_traffic = directions.agg(F.sum("total_counts")).scalar()
    return directions.withColumn("traffic_pct", percent("total_counts", total_traffic))
