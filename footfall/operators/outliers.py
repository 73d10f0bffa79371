"""Per-sensor outlier detection using the interquartile range (IQR) and median absolute deviation (MAD)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, percentile_approx, when

from footfall.functions.dates import day_type
from footfall.operators.joins import skew_safe_join, materialize_and_join
from footfall.operators.ordering import (
    estimate_cardinality,
    exact_quantiles,
    count_value_frequencies,
    with_median,
)
from footfall.operators.prepare import filter_not_null
from footfall.operators.repeats import distinct_records
from footfall.sources.scratch import materialize

_QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def compute_box_plots(readings_df: DataFrame, iqr_multiplier: float = 1.5) -> DataFrame:
    """Compute each sensor's exact quartiles, with fences ``iqr_multiplier`` IQRs below Q1 and above Q3."""
    valid_df = filter_not_null(readings_df, "sensor_id", "hourly_counts")
    quartiles_df = exact_quantiles(
        count_value_frequencies(valid_df, ["sensor_id"], "hourly_counts"),
        ["sensor_id"],
        "hourly_counts",
        _QUARTILES,
        group_rows=estimate_cardinality(readings_df, "hourly_counts"),
    )
    margin = iqr_multiplier * (col("q3") - col("q1"))
    return quartiles_df.withColumns(
        {"lower_fence": col("q1") - margin, "upper_fence": col("q3") + margin}
    )


def find_iqr_outliers(readings_df: DataFrame, box_plots_df: DataFrame) -> DataFrame:
    """Return the readings strictly outside their sensor's fences, with ``side`` set to low or high.

    ``box_plots_df`` must be materialized.
    """
    count = col("hourly_counts")
    side = when(count < col("lower_fence"), "low").when(
        count > col("upper_fence"), "high"
    )
    return filter_not_null(
        skew_safe_join(readings_df, box_plots_df, ["sensor_id"]).select(
            *readings_df.columns, side.alias("side")
        ),
        "side",
    )


def with_outlier_counts(box_plots_df: DataFrame, outliers_df: DataFrame) -> DataFrame:
    """Add ``low_outliers`` and ``high_outliers`` counts to each box plot."""
    cols_by_side = {side: f"{side}_outliers" for side in ("low", "high")}
    counts_df = outliers_df.groupBy("sensor_id").agg(
        *[
            count_if(col("side") == side).alias(name)
            for side, name in cols_by_side.items()
        ]
    )
    return box_plots_df.join(counts_df, "sensor_id", "left").fillna(
        0, list(cols_by_side.values())
    )


def approximate_box_plots(readings_df: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Compute each sensor's minimum, maximum, and approximate quartiles and 99th percentile.

    The relative rank error is at most ``1 / accuracy``.
    """
    quantiles = _QUARTILES | {"p99": 0.99}
    estimates = percentile_approx("hourly_counts", list(quantiles.values()), accuracy)
    return (
        filter_not_null(readings_df, "sensor_id", "hourly_counts")
        .groupBy("sensor_id")
        .agg(
            F.count("*").alias("readings"),
            F.min("hourly_counts").alias("min_count"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
            F.max("hourly_counts").alias("max_count"),
        )
    )


def find_hourly_outliers(
    readings_df: DataFrame, threshold: float = 8, min_records: int = 10
) -> DataFrame:
    """Return the records more than ``threshold`` MADs from the median for their sensor, day type and hour.

    Medians are robust to the spikes being detected. The MAD is floored at 1 so that small changes in a low-traffic,
    low-variance hour are not flagged. Groups with fewer than ``min_records`` records are skipped.
    """
    group_keys = ["sensor_id", "day_type", "time"]
    count = col("hourly_counts")
    valid_df = filter_not_null(readings_df, "sensor_id", "day", "time", "hourly_counts")
    records_df = valid_df.select(
        "record_id", "sensor_id", day_type("day").alias("day_type"), "time", count
    )
    frequencies_df = materialize(
        count_value_frequencies(
            distinct_records(records_df, among=readings_df), group_keys, "hourly_counts"
        ),
        compact=True,
    )
    group_rows = estimate_cardinality(frequencies_df, "hourly_counts")

    medians_df = with_median(frequencies_df, group_keys, "hourly_counts", group_rows)
    deviations_df = medians_df.withColumn("deviation", F.abs(count - col("median")))
    group_stats_df = exact_quantiles(
        deviations_df, [*group_keys, "median"], "deviation", {"mad": 0.5}, group_rows
    )
    group_stats_df = group_stats_df.filter(col("readings") >= min_records).drop(
        "readings"
    )

    score = (count - col("median")) / greatest("mad", lit(1.0))
    scored_df = materialize_and_join(records_df, group_stats_df, group_keys).select(
        *records_df.columns, "median", "mad", score.alias("score")
    )
    return scored_df.filter(F.abs("score") > threshold).distinct()
