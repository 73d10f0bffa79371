"""Data quality checks: validation rules, outliers, duplicates, reporting gaps and stuck counters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from footfall.operators import outliers, series, validation
from footfall.operators.validation import BoundingBox
from footfall.plans.inputs import read_readings, read_sensors
from footfall.sources.landed import check_landed
from footfall.sources.scratch import materialize
from footfall.sources.staging import StagingArea, reduce_output_partitions

NETWORK_AREA = BoundingBox(south=-46, north=-40, west=152, east=160)


def validate_readings(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Split the hourly counts into ``sound_readings`` and ``quarantined_readings``, and list the invalid records.

    Only a schema mismatch fails the job; invalid rows never do.
    """
    check_landed(spark, data_dir, "hourly_readings")
    validated = validation.with_rejection_reasons(
        read_readings(spark, data_dir), read_sensors(spark, data_dir)
    )
    valid = validated.filter("reasons = ''").drop("reasons")
    invalid = reduce_output_partitions(validated.filter("reasons <> ''"))
    staged = StagingArea(spark, target).replace_all(
        {"sound_readings": valid, "quarantined_readings": invalid}
    )
    return (
        staged["quarantined_readings"]
        .groupBy("record_id", "sensor_id", "reasons")
        .agg(count("*").alias("copies"))
    )


def check_sensor_coordinates(
    spark: SparkSession, data_dir: str, area: BoundingBox = NETWORK_AREA
) -> DataFrame:
    """Check that each sensor is inside the bounding box and that its location string matches its coordinates."""
    return validation.check_coordinates(read_sensors(spark, data_dir), area)


def check_sensor_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile readings with the sensor register.

    Reports unregistered sensors, sensors with no readings, and readings dated before installation.
    """
    return validation.check_coverage(
        read_readings(spark, data_dir), read_sensors(spark, data_dir)
    )


def repeated_sensor_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate sensor-hours and classify each as ``copy``, ``agreeing`` or ``conflicting``."""
    return validation.find_duplicate_sensor_hours(read_readings(spark, data_dir))


def box_plot_outliers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return exact box plot statistics per sensor, and stage the IQR outliers as ``outlying_readings``."""
    readings = read_readings(spark, data_dir)
    box_plots = materialize(outliers.compute_box_plots(readings))
    iqr_outliers = reduce_output_partitions(
        outliers.find_iqr_outliers(readings, box_plots)
    )
    staged = StagingArea(spark, target).write(
        "outlying_readings", iqr_outliers, "replace"
    )
    return outliers.with_outlier_counts(box_plots, staged)


def approx_box_plots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's quartiles and 99th percentile in one pass, to screen a very large load for outliers."""
    return outliers.approximate_box_plots(read_readings(spark, data_dir))


def seasonal_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag readings that deviate strongly from the median for their sensor, hour and day type."""
    return outliers.find_hourly_outliers(read_readings(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the intervals in which a sensor reported no usable count, since averages skip them silently."""
    return series.gaps(read_readings(spark, data_dir))


def stuck_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of twelve or more hours with a constant count, which suggest a failed or stuck device."""
    return series.find_constant_runs(read_readings(spark, data_dir))


def fill_short_gaps(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stage ``hourly_series`` with gaps of up to six hours interpolated, and return the interpolated rows."""
    interpolated = series.interpolate_gaps(read_readings(spark, data_dir))
    staged = StagingArea(spark, target).write("hourly_series", interpolated, "replace")
    return staged.filter("filled").select(
        "sensor_id",
        "hour_start",
        "gap_hours",
        col("hourly_counts").alias("filled_count"),
    )
