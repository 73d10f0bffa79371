"""Readers for the two inputs shared by most jobs: hourly counts and sensor locations."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.prepare import cleanse_sensors, enrich_counts
from footfall.sources.landed import read_landed

FACT_TABLE = "pedestrian_per_hour"
SENSOR_TABLE = "sensor"


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full load of raw hourly counts."""
    return read_landed(spark, data_dir, "hourly_readings")


def read_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sensor table and cleanse its locations."""
    return cleanse_sensors(read_landed(spark, data_dir, "sensor_locations"))


def prepared_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Return the enriched counts and cleansed sensors, keyed by staging table name."""
    return {
        FACT_TABLE: enrich_counts(read_readings(spark, data_dir)),
        SENSOR_TABLE: read_sensors(spark, data_dir),
    }
