"""Spatial traffic analysis: grid cell aggregates, neighbour comparisons and sensor group aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, count, floor, inline, min_by, struct

from footfall.functions.arithmetic import correlation
from footfall.operators.joins import materialize_and_join
from footfall.operators.prepare import filter_not_null
from footfall.operators.proximity import (
    get_sensor_positions,
    nearest,
    find_pairs_within_radius,
)
from footfall.operators.series import sensor_days
from footfall.operators.summaries import average_by
from footfall.operators.tallies import merged_mean, tally
from footfall.sources.scratch import materialize


def aggregate_traffic_by_grid_cell(
    readings: DataFrame, sensors: DataFrame, cells_per_degree: int = 100
) -> DataFrame:
    """Aggregate traffic by grid cell and hour of day, including the busiest sensor. Ties go to the lowest ID."""
    valid_readings = filter_not_null(readings, "hourly_counts").filter(
        col("time").between(0, 23)
    )
    cells = get_sensor_positions(sensors).select(
        "sensor_id",
        floor(col("latitude") * cells_per_degree).cast("int").alias("cell_y"),
        floor(col("longitude") * cells_per_degree).cast("int").alias("cell_x"),
    )
    return (
        tally(valid_readings, "sensor_id", "time")
        .join(cells, "sensor_id")
        .groupBy("cell_y", "cell_x", "time")
        .agg(
            count("*").alias("sensors"),
            F.sum("readings").alias("readings"),
            merged_mean().alias("avg_hourly_counts"),
            min_by("sensor_id", struct(-col("avg_hourly_counts"), "sensor_id")).alias(
                "busiest_sensor_id"
            ),
        )
    )


def compare_nearest_neighbours(
    readings: DataFrame,
    sensors: DataFrame,
    num_neighbours: int = 3,
    radius_m: float = 500,
) -> DataFrame:
    """Return each sensor's nearest neighbours within the radius, with the mean traffic of both sensors."""
    means = materialize(average_by(readings, "sensor_id"))
    pairs = nearest(sensors, num_neighbours, radius_m)
    return (
        pairs.join(means.toDF("sensor_id", "sensor_avg"), "sensor_id", "left")
        .join(means.toDF("neighbour_id", "neighbour_avg"), "neighbour_id", "left")
        .select(*pairs.columns, "sensor_avg", "neighbour_avg")
    )


def correlate_neighbours(
    readings: DataFrame, sensors: DataFrame, radius_m: float = 200, min_hours: int = 48
) -> DataFrame:
    """Correlate the hourly counts of each sensor pair within the radius that shares at least ``min_hours`` hours.

    The join key includes both grid cell and date. Sensors with no reporting day in common are therefore never paired,
    and a dense cell is spread across tasks by date, which limits skew.
    """
    daily = materialize(
        sensor_days(readings, F.max).join(get_sensor_positions(sensors), "sensor_id")
    )
    daily_pairs = find_pairs_within_radius(
        daily, daily, radius_m, same=["calendar_date"]
    ).filter("a.sensor_id < b.sensor_id")
    hourly_pairs = daily_pairs.select(
        col("a.sensor_id").alias("sensor_a"),
        col("b.sensor_id").alias("sensor_b"),
        "distance_m",
        inline(arrays_zip("a.hours", "b.hours")).alias("count_a", "count_b"),
    )
    return (
        filter_not_null(hourly_pairs, "count_a", "count_b")
        .groupBy("sensor_a", "sensor_b", "distance_m")
        .agg(
            count("*").alias("shared_hours"),
            correlation("count_a", "count_b").alias("correlation"),
        )
        .filter(col("shared_hours") >= min_hours)
    )


def with_group_traffic(
    members: DataFrame, readings: DataFrame, group: str, size: str, mean: str
) -> DataFrame:
    """Add the sensor count and mean hourly count per ``group`` to ``members``, as the columns ``size`` and ``mean``."""
    members = materialize(members)
    group_stats = (
        members.join(tally(readings, "sensor_id"), "sensor_id", "left")
        .groupBy(group)
        .agg(count("*").alias(size), merged_mean().alias(mean))
    )
    return materialize_and_join(members, group_stats, [group]).select(
        *members.columns, size, mean
    )
