"""Traffic trends over time: the date dimension, rolling and year-over-year metrics, and the network index.

Dates are derived from ``date_time``, never from the source's calendar columns. Window functions run over monthly
aggregates, so each sensor contributes one row per month regardless of its number of readings.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    explode,
    inline,
    isnotnull,
    lit,
    quarter,
    sequence,
    struct,
    substring,
    trunc,
    try_divide,
    weekofyear,
    when,
    year,
    zeroifnull,
)
from pyspark.sql.window import WindowSpec

from footfall.functions.arithmetic import percent
from footfall.functions.dates import (
    date_key,
    day_name,
    day_type,
    month_name,
    to_month_index,
)
from footfall.functions.literals import lookup_by_dense_key
from footfall.functions.periods import DateRanges
from footfall.functions.sketches import (
    estimate_distinct_count,
    build_hll_sketch,
    fingerprint,
    sketch_merge_salt,
)
from footfall.operators.joins import filter_registered_sensors
from footfall.operators.ordering import with_dense_rank
from footfall.operators.prepare import filter_valid_dates, filter_not_null
from footfall.operators.tallies import merged_mean, merged_measures, tally
from footfall.sources.scratch import materialize


def build_date_dimension(dates: DataFrame, ranges: DateRanges) -> DataFrame:
    """Build the date dimension, with one row per day from the earliest to the latest ``calendar_date`` in ``dates``."""
    day = col("calendar_date")
    date_range = dates.agg(sequence(F.min(day), F.max(day)).alias("days"))
    return date_range.select(explode("days").alias("calendar_date")).select(
        date_key(day.cast("string")).alias("date_key"),
        day,
        year(day).alias("year"),
        quarter(day).alias("quarter"),
        weekofyear(day).alias("iso_week"),
        month_name(day).alias("month_name"),
        day_name(day).alias("day_name"),
        day_type(day_name(day)).alias("day_type"),
        ranges.period(day.cast("string")).alias("period"),
    )


def aggregate_monthly(readings: DataFrame) -> DataFrame:
    """Aggregate by ``sensor_id`` and ``month_start``, excluding readings without a valid date, sensor ID or count."""
    return tally(_with_month_start(readings), "sensor_id", "month_start")


def compute_rolling_traffic(readings: DataFrame, months: int = 12) -> DataFrame:
    """For each sensor and month with readings, aggregate traffic over the ``months`` calendar months ending in it."""
    window = _sensor_month_window().rangeBetween(1 - months, 0)
    rolling_totals = aggregate_monthly(readings).select(
        "sensor_id",
        "month_start",
        count("*").over(window).cast("int").alias("months_present"),
        F.sum("readings").over(window).alias("readings"),
        F.sum("total_counts").over(window).alias("total_counts"),
    )
    return rolling_totals.withColumn(
        "avg_hourly_counts", try_divide("total_counts", "readings")
    )


def compare_with_prior_year(readings: DataFrame) -> DataFrame:
    """Compute the year-over-year change in each sensor's monthly mean, along with its year-to-date total."""
    ytd_window = Window.partitionBy("sensor_id", year("month_start")).orderBy(
        "month_start"
    )
    compared = aggregate_monthly(readings).withColumn(
        "prior_year_avg", _lag_months("avg_hourly_counts", 12)
    )
    return compared.select(
        "sensor_id",
        "month_start",
        "avg_hourly_counts",
        "prior_year_avg",
        percent(
            col("avg_hourly_counts") - col("prior_year_avg"), "prior_year_avg"
        ).alias("percent_change"),
        F.sum("total_counts").over(ytd_window).alias("ytd_counts"),
    )


def compute_rank_changes(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Compute each location's dense rank per calendar month and its month-over-month rank change."""
    means = filter_registered_sensors(aggregate_monthly(readings), sensors).select(
        "month_start", "sensor_id", "avg_hourly_counts"
    )
    return (
        with_dense_rank(
            means, ["month_start"], "avg_hourly_counts", group_rows=sensors.count()
        )
        .withColumn("previous_rank", _lag_months("rank", 1))
        .withColumn("places_gained", col("previous_rank") - col("rank"))
    )


def rollup_by_calendar(readings: DataFrame) -> DataFrame:
    """Roll up network traffic and exact distinct sensor counts by date, month, quarter and year, with a grand total."""
    iso_date = col("calendar_date").cast("string")
    coarse_to_fine = {
        "year": substring(iso_date, 1, 4),
        "quarter": concat_ws(
            "-Q", substring(iso_date, 1, 4), quarter("calendar_date").cast("string")
        ),
        "month": substring(iso_date, 1, 7),
        "date": iso_date,
    }
    daily = tally(
        filter_valid_dates(filter_not_null(readings, "hourly_counts")),
        "sensor_id",
        "calendar_date",
    )
    rolled_up = (
        daily.withColumns(coarse_to_fine)
        .rollup(*coarse_to_fine)
        .agg(count_distinct("sensor_id").alias("sensors"), *merged_measures())
    )
    fine_to_coarse = list(reversed(coarse_to_fine))
    return rolled_up.select(
        coalesce(
            *[when(isnotnull(level), level) for level in fine_to_coarse], lit("all")
        ).alias("level"),
        coalesce(*fine_to_coarse, lit("all")).alias("period"),
        "readings",
        "sensors",
        "total_counts",
        "avg_hourly_counts",
    )


def estimate_rolling_coverage(readings: DataFrame, months: int = 12) -> DataFrame:
    """Estimate distinct sensors and sensor-days over the ``months`` calendar months ending in each month.

    Each reading is added only to its own month's HLL sketches. Each window is a union of these fixed-size sketches.
    """
    monthly = (
        _with_month_start(readings)
        .groupBy("month_start", sketch_merge_salt())
        .agg(
            count("*").alias("readings"),
            build_hll_sketch("sensor_id").alias("sensors"),
            build_hll_sketch(fingerprint("sensor_id", "calendar_date")).alias(
                "sensor_days"
            ),
        )
    )
    return (
        monthly.withColumn("age", explode(sequence(lit(0), lit(months - 1))))
        .groupBy(add_months("month_start", "age").alias("month_start"))
        .agg(
            F.min("age").alias("youngest"),
            F.sum("readings").alias("readings"),
            estimate_distinct_count("sensors").alias("approx_sensors"),
            estimate_distinct_count("sensor_days").alias("approx_sensor_days"),
        )
        .filter(col("youngest") == 0)
        .drop("youngest")
    )


def traffic_index(readings: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute a monthly traffic index, normalized to a mean of 100, that controls for sensors being added or removed.

    Counts are modelled as a sensor level times a month factor, and the two are fitted alternately. Each sensor is
    materialized as one row with an array of monthly aggregates, so an iteration scans those rows and shuffles only
    monthly sums. Only the factors, one per calendar month, are collected to the driver between iterations.
    """
    month_stats = struct(
        to_month_index("month_start").alias("month"),
        "month_start",
        "readings",
        "total_counts",
    )
    sensor_stats = materialize(
        aggregate_monthly(readings.filter(col("hourly_counts") >= 0))
        .groupBy("sensor_id")
        .agg(
            F.sum("total_counts").alias("sensor_total"),
            collect_list(month_stats).alias("cells"),
        )
    )
    factors: dict[int, float] = {}
    for _ in range(iterations):
        factors = _refit_month_factors(sensor_stats, factors)

    mean_factor = sum(factors.values()) / len(factors) if factors else 1.0
    return (
        sensor_stats.select(inline("cells"))
        .groupBy("month_start")
        .agg(count("*").alias("sensors"), merged_mean().alias("raw_avg"))
        .withColumn(
            "traffic_index",
            percent(
                _lookup_month_factor(to_month_index("month_start"), factors),
                lit(mean_factor),
            ),
        )
    )


def _refit_month_factors(
    sensor_stats: DataFrame, factors: dict[int, float]
) -> dict[int, float]:
    exposure = aggregate(
        "cells",
        lit(0.0),
        lambda acc, cell: acc
        + cell["readings"] * _lookup_month_factor(cell["month"], factors),
    )
    levels = sensor_stats.select(
        zeroifnull(try_divide("sensor_total", exposure)).alias("level"), "cells"
    )
    factor = zeroifnull(
        try_divide(F.sum("total_counts"), F.sum(col("readings") * col("level")))
    )
    return dict(
        levels.select("level", inline("cells")).groupBy("month").agg(factor).collect()
    )


def _lookup_month_factor(month_index: Column, factors: dict[int, float]) -> Column:
    """Look up the factor for a month index, or return 1 if no factors have been fitted yet."""
    return lookup_by_dense_key(factors, month_index) if factors else lit(1.0)


def _with_month_start(readings: DataFrame) -> DataFrame:
    valid_readings = filter_valid_dates(
        filter_not_null(readings, "sensor_id", "hourly_counts")
    )
    return valid_readings.withColumn("month_start", trunc("calendar_date", "month"))


def _sensor_month_window() -> WindowSpec:
    return Window.partitionBy("sensor_id").orderBy(to_month_index("month_start"))


def _lag_months(column: str, months: int) -> Column:
    """Return the sensor's value exactly ``months`` calendar months earlier, or null if that month has no row."""
    return F.max(column).over(_sensor_month_window().rangeBetween(-months, -months))
