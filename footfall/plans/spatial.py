"""Spatial traffic analysis: grid cells, nearest neighbours, precincts and sensor replacement chains."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import spatial_traffic
from footfall.operators.chains import resolve_final_successors
from footfall.operators.precincts import assign_precincts
from footfall.plans.inputs import read_readings, read_sensors


def map_grid_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by 0.01-degree grid cell and hour of day, including each cell's busiest location."""
    return spatial_traffic.aggregate_traffic_by_grid_cell(
        read_readings(spark, data_dir), read_sensors(spark, data_dir)
    )


def nearest_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each location's traffic with that of its three nearest neighbours within 500 metres."""
    return spatial_traffic.compare_nearest_neighbours(
        read_readings(spark, data_dir), read_sensors(spark, data_dir)
    )


def neighbour_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the hourly counts of sensor pairs within 200 metres, to detect faulty or redundant sensors."""
    return spatial_traffic.correlate_neighbours(
        read_readings(spark, data_dir), read_sensors(spark, data_dir)
    )


def sensor_precincts(
    spark: SparkSession, data_dir: str, walk_m: float = 200.0
) -> DataFrame:
    """Cluster sensors into precincts and compute each precinct's mean traffic.

    A precinct is a connected component of the graph that links sensors at most ``walk_m`` metres apart.
    """
    assignments = assign_precincts(read_sensors(spark, data_dir), walk_m)
    return spatial_traffic.with_group_traffic(
        assignments,
        read_readings(spark, data_dir),
        group="precinct_id",
        size="precinct_sensors",
        mean="precinct_avg",
    )


def replacement_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each sensor's final successor from the replacement notes, and compute each chain's mean traffic.

    A sensor whose chain leads into a cycle has no final successor, so all its columns except ``sensor_id`` are null.
    """
    sensors = read_sensors(spark, data_dir)
    chains = spatial_traffic.with_group_traffic(
        resolve_final_successors(sensors),
        read_readings(spark, data_dir),
        group="final_sensor_id",
        size="chain_sensors",
        mean="chain_avg",
    )
    return sensors.select("sensor_id").join(chains, "sensor_id", "left")
