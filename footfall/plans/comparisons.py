"""Jobs that compare traffic between periods, primarily around the lockdowns.

``ranges`` is a list of inclusive ``(start date, end date)`` pairs. An empty list or a reversed range is rejected.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from footfall.functions.periods import (
    AFTER,
    BEFORE,
    DURING,
    LOCKDOWNS,
    DateRanges,
    Ranges,
)
from footfall.operators import comparisons, period_sets
from footfall.operators.comparisons import DECLINE, GROWTH, Comparison
from footfall.operators.summaries import average_by_location
from footfall.plans.inputs import read_readings, read_sensors
from footfall.sources.landed import read_landed
from footfall.sources.staging import StagingArea


def lockdown_decline(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    ranges: Ranges = LOCKDOWNS,
) -> DataFrame:
    """Find where traffic fell most during the lockdowns, and stage ``hourly_counts_decline_lockdown``."""
    counts = comparisons.in_periods(
        read_readings(spark, data_dir), DateRanges(ranges), [BEFORE, DURING]
    )
    decline = comparisons.decline(counts, read_sensors(spark, data_dir))
    staged = StagingArea(spark, target).write(
        "hourly_counts_decline_lockdown", decline, "replace"
    )
    return DECLINE.largest_first(staged)


def growth_after_lockdown(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    ranges: Ranges = LOCKDOWNS,
) -> DataFrame:
    """Find where traffic grew most after the lockdowns, and stage ``hourly_counts_growth_after_lockdown``."""
    counts = comparisons.in_periods(
        read_readings(spark, data_dir), DateRanges(ranges), [DURING, AFTER]
    )
    growth = comparisons.growth(counts, read_sensors(spark, data_dir))
    staged = StagingArea(spark, target).write(
        "hourly_counts_growth_after_lockdown", growth, "replace"
    )
    return GROWTH.largest_first(staged)


def compare_location_averages(
    spark: SparkSession, data_dir: str, year: int = 2022, baseline_year: int = 2019
) -> DataFrame:
    """Compare each location's mean traffic in ``year`` against ``baseline_year``, largest increase first."""
    readings = read_readings(spark, data_dir)
    sensors = read_sensors(spark, data_dir)
    comparison = Comparison(
        first=f"avg_{year}",
        second=f"avg_{baseline_year}",
        baseline=f"avg_{baseline_year}",
    )
    compared = comparisons.compare_averages(
        average_by_location(readings, sensors, col("year") == year),
        average_by_location(readings, sensors, col("year") == baseline_year),
        comparison,
    )
    return comparison.largest_first(compared)


def period_averages(
    spark: SparkSession, data_dir: str, ranges: Ranges = LOCKDOWNS
) -> DataFrame:
    """Compute each location's mean traffic and reading count before, during, between and after the lockdowns.

    Unlike the comparison jobs, this includes locations that have readings in only some of the periods.
    """
    return comparisons.per_period(
        read_readings(spark, data_dir),
        read_sensors(spark, data_dir),
        DateRanges(ranges),
    )


def top_lockdown_movers(
    spark: SparkSession, data_dir: str, ranges: Ranges = LOCKDOWNS, places: int = 5
) -> DataFrame:
    """Report the locations with the largest lockdown decline and those with the largest growth afterwards."""
    readings = read_readings(spark, data_dir)
    sensors = read_sensors(spark, data_dir)
    return comparisons.top_movers(readings, sensors, DateRanges(ranges), places)


def decline_per_lockdown(
    spark: SparkSession, data_dir: str, ranges: Ranges = LOCKDOWNS
) -> DataFrame:
    """Compute the traffic decline per location for each individual lockdown."""
    readings = read_readings(spark, data_dir)
    sensors = read_sensors(spark, data_dir)
    return comparisons.decline_per_range(readings, sensors, DateRanges(ranges))


def lockdown_recovery(
    spark: SparkSession, data_dir: str, ranges: Ranges = LOCKDOWNS
) -> DataFrame:
    """Compute each location's recovery relative to its pre-lockdown traffic, and the first month it reached 90%."""
    return comparisons.recovery(
        read_readings(spark, data_dir),
        read_sensors(spark, data_dir),
        DateRanges(ranges),
    )


def lockdown_pattern_shift(
    spark: SparkSession, data_dir: str, ranges: Ranges = LOCKDOWNS
) -> DataFrame:
    """Compare hourly traffic profiles before, during and after the lockdowns for a fixed set of locations."""
    return comparisons.pattern_shift(
        read_readings(spark, data_dir),
        read_sensors(spark, data_dir),
        DateRanges(ranges),
    )


def compare_period_sets(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compute each location's decline and growth for every named period set in ``period_ranges``.

    Invalid ranges are staged in ``invalid_period_ranges`` with their rejection reason.
    """
    ranges = read_landed(spark, data_dir, "period_ranges")
    StagingArea(spark, target).write(
        "invalid_period_ranges", period_sets.find_invalid_ranges(ranges), "replace"
    )
    return period_sets.compare_sets(
        read_readings(spark, data_dir), read_sensors(spark, data_dir), ranges
    )
