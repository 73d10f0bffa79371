"""Traffic trends by day, month and year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from footfall.functions.dates import date_key
from footfall.functions.periods import LOCKDOWNS, DateRanges, Ranges
from footfall.operators import trends
from footfall.operators.prepare import filter_valid_dates
from footfall.operators.tallies import tally
from footfall.plans.inputs import read_readings, read_sensors
from footfall.sources.scratch import materialize
from footfall.sources.staging import StagingArea


def date_dimension(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    ranges: Ranges = LOCKDOWNS,
) -> DataFrame:
    """Stage ``date_dimension`` for the readings' date range, and return it with daily row counts and total traffic."""
    lockdowns = DateRanges(ranges)
    daily_totals = materialize(
        tally(filter_valid_dates(read_readings(spark, data_dir)), "calendar_date")
    )
    dimension = StagingArea(spark, target).write(
        "date_dimension",
        trends.build_date_dimension(daily_totals, lockdowns),
        "replace",
    )
    measures = ["row_count", "total_counts"]
    traffic = daily_totals.select(
        date_key(col("calendar_date").cast("string")).alias("date_key"), *measures
    )
    return dimension.join(traffic, "date_key", "left").fillna(0, measures)


def rolling_12_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's traffic over a rolling window of twelve calendar months ending in each month."""
    return trends.compute_rolling_traffic(read_readings(spark, data_dir), months=12)


def approx_rolling_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct sensors and sensor-days in each rolling twelve-month window."""
    return trends.estimate_rolling_coverage(read_readings(spark, data_dir), months=12)


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sensor's monthly traffic with the same month a year earlier, and compute year-to-date totals."""
    return trends.compare_with_prior_year(read_readings(spark, data_dir))


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up network traffic by date, month, quarter and year, with a grand total, for drill-down analysis."""
    return trends.rollup_by_calendar(read_readings(spark, data_dir))


def monthly_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each location's change in rank between consecutive calendar months."""
    return trends.compute_rank_changes(
        read_readings(spark, data_dir), read_sensors(spark, data_dir)
    )


def network_traffic_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly network-wide traffic index that is not distorted by added or removed sensors."""
    return trends.traffic_index(read_readings(spark, data_dir))
