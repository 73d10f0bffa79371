"""Modelling jobs: location clustering, forecasting, imputation and lockdown counterfactuals."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import dayofmonth, hour

from footfall.functions.periods import LOCKDOWNS, DateRanges, Ranges
from footfall.operators import clustering, estimation
from footfall.plans.inputs import read_readings, read_sensors
from footfall.sources.staging import StagingArea


def cluster_hourly_patterns(
    spark: SparkSession, data_dir: str, target: str | None = None, clusters: int = 4
) -> DataFrame:
    """Cluster locations by their weekday and weekend traffic profiles, and stage ``cluster_profiles``."""
    daily_profiles = clustering.build_daily_profiles(
        read_readings(spark, data_dir), read_sensors(spark, data_dir)
    )
    clustered = clustering.with_cluster(daily_profiles, clusters)
    centroids = StagingArea(spark, target).write(
        "cluster_profiles", clustering.compute_mean_profiles(clustered), "replace"
    )
    return clustering.describe_cluster_members(clustered, centroids)


def forecast_hourly_counts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cut_off: date = date(2022, 7, 1),
) -> DataFrame:
    """Forecast counts on or after ``cut_off`` from earlier readings, and stage ``forecast_errors``."""
    forecasts = estimation.forecast(read_readings(spark, data_dir), cut_off)
    errors = estimation.mean_absolute_errors(
        forecasts, "actual_count", "predicted_count"
    )
    StagingArea(spark, target).write("forecast_errors", errors, "replace")
    return forecasts


def impute_faulty_counts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Impute null and negative counts, and stage ``imputation_errors`` measured on a holdout set of valid records.

    A record is held out if its day of month plus hour is divisible by 20, which samples about 5% across all hours.
    """
    is_holdout = (dayofmonth("hour_start") + hour("hour_start")) % 20 == 0
    estimates = estimation.impute(read_readings(spark, data_dir), is_holdout)
    errors = estimation.mean_absolute_errors(
        estimates.filter("role = 'holdout'"), "hourly_counts", "estimated_count"
    )
    StagingArea(spark, target).write("imputation_errors", errors, "replace")
    return estimates


def lockdown_counterfactual(
    spark: SparkSession, data_dir: str, ranges: Ranges = LOCKDOWNS
) -> DataFrame:
    """Estimate each location's lockdown traffic loss against a baseline of its prior seasonality and trend."""
    return estimation.estimate_counterfactual(
        read_readings(spark, data_dir),
        read_sensors(spark, data_dir),
        DateRanges(ranges),
    )
