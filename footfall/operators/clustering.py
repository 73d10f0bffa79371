"""Cluster locations by their daily traffic profile, such as commuting or nightlife patterns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    lit,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from footfall.functions.dates import HOURS_PER_DAY, day_type
from footfall.operators.joins import filter_registered_sensors
from footfall.operators.kmeans import fit_centroids, nearest_centroid
from footfall.operators.ordering import (
    estimate_cardinality,
    exact_quantiles,
    count_value_frequencies,
)
from footfall.operators.prepare import filter_not_null
from footfall.sources.scratch import materialize

_NUM_HOUR_SLOTS = 2 * HOURS_PER_DAY


def build_daily_profiles(readings_df: DataFrame, sensors_df: DataFrame) -> DataFrame:
    """Build each location's ``profile``: median counts for 24 weekday and 24 weekend hours, normalized to sum to 1.

    Locations that are missing any of the 48 hours, or whose medians are all zero, are excluded.
    """
    valid_df = filter_not_null(readings_df, "sensor_id", "day").filter(
        col("time").between(0, 23) & (col("hourly_counts") >= 0)
    )
    slot = col("time") + when(day_type("day") == "Weekend", HOURS_PER_DAY).otherwise(0)
    keys = ["sensor_id", "slot"]
    frequencies_df = count_value_frequencies(
        valid_df.withColumn("slot", slot), keys, "hourly_counts"
    )
    group_rows = estimate_cardinality(readings_df, "hourly_counts")
    medians_df = exact_quantiles(
        frequencies_df, keys, "hourly_counts", {"median": 0.5}, group_rows
    )
    profiles_df = medians_df.groupBy("sensor_id").agg(
        sort_array(collect_list(struct("slot", "median"))).alias("slots"),
        F.sum("median").alias("summed"),
    )
    complete_df = filter_registered_sensors(
        profiles_df.filter((size("slots") == _NUM_HOUR_SLOTS) & (col("summed") > 0)),
        sensors_df,
    )
    normalized_profile = transform(
        "slots.median", lambda median: median / col("summed")
    )
    return complete_df.select("sensor_id", normalized_profile.alias("profile"))


def with_cluster(profiles_df: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Add a 0-based k-means ``cluster`` label.

    There are fewer than ``num_clusters`` clusters only if there are fewer distinct profiles.
    """
    profiles_df = materialize(profiles_df)
    centroids = fit_centroids(
        profiles_df.select("sensor_id", "profile").toDF("id", "point"),
        num_clusters,
        _NUM_HOUR_SLOTS,
    )
    return profiles_df.withColumn(
        "cluster", nearest_centroid(col("profile"), centroids)
    )


def compute_mean_profiles(clustered_df: DataFrame) -> DataFrame:
    """Return the number of ``sensors`` and the ``mean_profile`` of each cluster."""
    shares_df = clustered_df.select(
        "cluster", posexplode("profile").alias("slot", "share")
    )
    means_df = shares_df.groupBy("cluster", "slot").agg(
        count("*").alias("sensors"), avg("share").alias("share")
    )
    mean_profile = sort_array(collect_list(struct("slot", "share")))["share"]
    return means_df.groupBy("cluster", "sensors").agg(
        mean_profile.alias("mean_profile")
    )


def describe_cluster_members(clustered_df: DataFrame, means_df: DataFrame) -> DataFrame:
    """Return each location's weekend share, cluster and Euclidean distance from the cluster's mean profile."""
    squared_diffs = zip_with(
        "profile", "mean_profile", lambda share, mean: (share - mean) ** 2
    )
    return clustered_df.join(broadcast(means_df), "cluster").select(
        "sensor_id",
        _array_sum(F.slice("profile", HOURS_PER_DAY + 1, HOURS_PER_DAY)).alias(
            "weekend_share"
        ),
        "cluster",
        sqrt(_array_sum(squared_diffs)).alias("distance"),
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
