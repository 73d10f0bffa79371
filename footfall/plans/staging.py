"""Stage the fact and sensor tables and query them with SQL."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, left, lit, when

from footfall.functions.arithmetic import total
from footfall.operators.joins import union_all
from footfall.operators.prepare import enrich_counts
from footfall.plans.inputs import (
    FACT_TABLE,
    SENSOR_TABLE,
    prepared_tables,
    read_readings,
    read_sensors,
)
from footfall.schemas import RECORD
from footfall.session import run_concurrently
from footfall.sources.landed import read_landed
from footfall.sources.scratch import materialize
from footfall.sources.staging import StagingArea, TableExistsError, WriteMode

TRAFFIC_BY_STATUS = """
SELECT status, day_type, count(*) AS sensors, sum(row_count) AS row_count,
       try_divide(sum(total_counts), sum(readings)) AS avg_hourly_counts
FROM (SELECT sensor_id, day_type, count(*) AS row_count, count(hourly_counts) AS readings,
             sum(double(hourly_counts)) AS total_counts
      FROM pedestrian_per_hour
      WHERE date_key BETWEEN :first_day AND :last_day
        AND (month_key BETWEEN left(:first_day, 6) AND left(:last_day, 6) OR month_key IS NULL)
      GROUP BY sensor_id, day_type)
JOIN sensor USING (sensor_id)
GROUP BY status, day_type
"""

FIRST_HALF_OF_2022 = {"first_day": "20220101", "last_day": "20220630"}


def stage_hourly_counts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Overwrite ``pedestrian_per_hour`` with all hourly counts, enriched with date key and day type, and return it.

    Partition a large table by ``date_key`` to enable partition pruning on date filters.
    """
    enriched = enrich_counts(read_readings(spark, data_dir))
    return StagingArea(spark, target).write(
        FACT_TABLE, enriched, "replace", partition_by
    )


def stage_sensors(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite ``sensor`` with the register after cleansing its location strings, and return it."""
    return StagingArea(spark, target).write(
        SENSOR_TABLE, read_sensors(spark, data_dir), "replace"
    )


def query_staged_tables(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    sql: str = TRAFFIC_BY_STATUS,
    parameters: dict[str, Any] | list = FIRST_HALF_OF_2022,
) -> DataFrame:
    """Stage ``pedestrian_per_hour`` and ``sensor``, then run a parameterised SQL query against them.

    The fact table is partitioned by ``month_key``: the first six characters of ``date_key`` if they are digits, else
    null. Filtering on it enables partition pruning.
    """
    area = StagingArea(spark, target)
    tables = prepared_tables(spark, data_dir)
    month_key = left("date_key", lit(6))
    facts = tables[FACT_TABLE].withColumn(
        "month_key", when(month_key.try_cast("int") >= 100_000, month_key)
    )
    writes = [
        (FACT_TABLE, facts, "replace", ["month_key"]),
        (SENSOR_TABLE, tables[SENSOR_TABLE], "replace"),
    ]
    run_concurrently(spark, lambda args: area.write(*args), writes)
    return area.sql(sql, parameters)


def stage_append(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stage the full load as ``all_readings``, append the incremental updates, and return monthly totals."""
    area = StagingArea(spark, target)
    area.write("all_readings", read_readings(spark, data_dir), "replace")
    staged = area.write(
        "all_readings",
        read_landed(spark, data_dir, "reading_updates").select(*RECORD.names),
        "append",
    )
    return staged.groupBy("year", "month").agg(
        count("*").alias("row_count"),
        count_distinct("record_id").alias("distinct_records"),
        total("hourly_counts").alias("total_counts"),
    )


def stage_fail_if_exists(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Check overwrite protection: create a table, write to it again in ``fail`` mode, then in ``replace`` mode.

    Returns the outcome of each of the three writes, with statistics for ``protection_check`` just after that write.
    """
    area = StagingArea(spark, target)
    readings = read_readings(spark, data_dir)
    updates = read_landed(spark, data_dir, "reading_updates")
    writes: list[tuple[DataFrame, WriteMode]] = [
        (readings, "fail"),
        (updates, "fail"),
        (updates, "replace"),
    ]
    return union_all(
        _try_write(area, "protection_check", df, mode).select(
            lit(write_no).alias("write_no"), "*"
        )
        for write_no, (df, mode) in enumerate(writes, 1)
    )


def _try_write(
    area: StagingArea, table: str, rows: DataFrame, mode: WriteMode
) -> DataFrame:
    try:
        area.write(table, rows, mode)
        outcome = "written"
    except TableExistsError:
        outcome = "refused"
    staged = area.read(table)
    return materialize(
        staged.agg(
            lit(mode).alias("mode"),
            lit(outcome).alias("outcome"),
            lit(len(staged.columns)).alias("column_count"),
            count("*").alias("row_count"),
            total("hourly_counts").alias("total_counts"),
        )
    )
