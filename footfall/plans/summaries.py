"""Traffic summaries by location: rankings, hourly patterns and peak hours."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession

from footfall.operators import summaries
from footfall.operators.joins import union_labelled
from footfall.operators.prepare import enrich_counts
from footfall.plans.inputs import read_readings, read_sensors
from footfall.sources.staging import StagingArea

ALL_AND_NIGHT = {"all": None, "night": "time >= 22 or time <= 5"}


def rank_locations_by_day(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rank all locations by mean hourly traffic for each day of the week, and stage ``top_n_locations_by_day``."""
    return _stage_ranking(spark, data_dir, target, "day")


def rank_locations_by_month(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rank all locations by mean hourly traffic for each month name, and stage ``top_n_locations_by_month``."""
    return _stage_ranking(spark, data_dir, target, "month")


def top_n_locations(spark: SparkSession, data_dir: str, ranks: int = 10) -> DataFrame:
    """Return the busiest locations for each day of the week and each month name, including ties."""
    readings = read_readings(spark, data_dir)
    counts = readings.unpivot(
        ["sensor_id", "hourly_counts"], ["day", "month"], "period_type", "period"
    )
    return summaries.top_locations(
        counts, read_sensors(spark, data_dir), ["period_type", "period"], ranks
    )


def hourly_pattern_by_day(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stage each location's mean traffic per day of the week and hour as ``avg_hourly_counts_by_day_time``."""
    pattern = summaries.hourly_pattern(
        read_readings(spark, data_dir), read_sensors(spark, data_dir), "day"
    )
    return StagingArea(spark, target).write(
        "avg_hourly_counts_by_day_time", pattern, "replace"
    )


def hourly_pattern_by_day_type(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stage each location's mean traffic per day type and hour as ``avg_hourly_counts_weekday_weekend``."""
    enriched = enrich_counts(read_readings(spark, data_dir))
    pattern = summaries.hourly_pattern(
        enriched, read_sensors(spark, data_dir), "day_type"
    )
    return StagingArea(spark, target).write(
        "avg_hourly_counts_weekday_weekend", pattern, "replace"
    )


def filtered_location_average(
    spark: SparkSession,
    data_dir: str,
    filters: Mapping[str, Column | str | None] = ALL_AND_NIGHT,
) -> DataFrame:
    """Compute each location's mean traffic for each named filter. A ``None`` filter selects all rows."""
    readings = read_readings(spark, data_dir)
    sensors = read_sensors(spark, data_dir)
    averages = {
        name: summaries.average_by_location(readings, sensors, condition)
        for name, condition in filters.items()
    }
    return union_labelled("filter_name", averages).orderBy("filter_name", "sensor_id")


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each location's peak hour for each day of the week."""
    return summaries.find_peak_hours(
        read_readings(spark, data_dir), read_sensors(spark, data_dir)
    )


def weekday_vs_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each location's weekday and weekend traffic by hour of day."""
    enriched = enrich_counts(read_readings(spark, data_dir))
    return summaries.compare_day_types(enriched, read_sensors(spark, data_dir))


def traffic_by_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of traffic for each pair of walking directions, including sensors with no directions."""
    return summaries.compute_direction_shares(
        read_readings(spark, data_dir), read_sensors(spark, data_dir)
    )


def _stage_ranking(
    spark: SparkSession, data_dir: str, target: str | None, period: str
) -> DataFrame:
    ranking = summaries.rank_locations(
        read_readings(spark, data_dir), read_sensors(spark, data_dir), period
    )
    staged = StagingArea(spark, target).write(
        f"top_n_locations_by_{period}", ranking, "replace"
    )
    return staged.orderBy(period, "rank", "sensor_id")
