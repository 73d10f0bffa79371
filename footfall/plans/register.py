"""Change history of the sensor register, built from its monthly snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from footfall.operators import register
from footfall.operators.prepare import cleanse_sensors
from footfall.plans.inputs import read_readings
from footfall.sources.landed import read_landed
from footfall.sources.staging import StagingArea


def detect_sensor_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sensors that were added, dropped or changed between consecutive register snapshots."""
    return register.detect_snapshot_changes(
        read_landed(spark, data_dir, "sensor_snapshots")
    )


def sensor_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge new snapshots into the SCD Type 2 table ``sensor_history``, and return all sensor versions.

    A new table is initialised from all snapshots except the latest. Locations are stored raw so that later snapshots
    can be compared with them, and are cleansed on read. Each batch ID lists all snapshot dates merged so far.
    """
    snapshots = read_landed(spark, data_dir, "sensor_snapshots")
    pulled_on = col("pulled_on")
    landed_dates = {
        str(day) for (day,) in snapshots.select(pulled_on).distinct().collect()
    }
    history = StagingArea(spark, target).merge_table(
        "sensor_history", register.versions(snapshots).schema
    )
    if landed_dates and not history.parts():
        initial_dates = sorted(landed_dates)[:-1]
        history.replace(
            register.versions(snapshots.filter(pulled_on < max(landed_dates))),
            batch=" ".join(initial_dates),
        )
    merged_dates = set((history.last_batch() or "").split())
    if new_dates := landed_dates - merged_dates:
        snapshots_to_merge = snapshots.filter(pulled_on >= min(new_dates))
        history.merge(
            snapshots_to_merge,
            register.merge_pulls,
            " ".join(sorted(merged_dates | landed_dates)),
        )
    return cleanse_sensors(history.read())


def traffic_by_status_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly traffic by sensor status as of each reading's date."""
    return register.aggregate_traffic_by_status(
        read_readings(spark, data_dir), read_landed(spark, data_dir, "sensor_snapshots")
    )
