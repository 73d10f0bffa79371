"""Incremental updates of staged tables from later deliveries, avoiding a full reload."""

from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, shiftright, try_divide, zeroifnull

from footfall.operators import records
from footfall.operators.joins import union_all
from footfall.operators.prepare import enrich_counts
from footfall.operators.repeats import distinct_records
from footfall.plans.inputs import FACT_TABLE, read_readings
from footfall.schemas import DELIVERY, RECORD, only
from footfall.sources.journal import Journal
from footfall.sources.landed import read_landed
from footfall.sources.record_table import record_table
from footfall.sources.running_tally import RunningTally
from footfall.sources.scratch import materialize
from footfall.sources.staging import StagingArea


def append_new_records(staging: StagingArea, deliveries: DataFrame) -> DataFrame:
    """Append the latest version of each record above the watermark to the fact table and return those rows as stored.

    The watermark is the highest record id loaded so far. It is stored in the table's directory, so replacing the table
    resets it, and it advances only after an append completes. A rerun after a failure therefore starts from the old
    watermark and adds only the records that the interrupted append did not write.
    """
    watermark_journal = Journal(staging.path(FACT_TABLE) / "_marks")
    staged = staging.read(FACT_TABLE)
    if watermark_journal.latest() is None:
        watermark_journal.append({"record_id": _get_max_record_id(staged)})
    watermark = watermark_journal.latest()["record_id"]
    above_watermark = lit(True) if watermark is None else col("record_id") > watermark

    new_records = records.current_versions(deliveries.filter(above_watermark)).join(
        staged.filter(above_watermark), "record_id", "left_anti"
    )
    appended = staging.write(
        FACT_TABLE, enrich_counts(new_records.select(*RECORD.names)), "append"
    ).filter(above_watermark)
    if (max_record_id := _get_max_record_id(appended)) is not None:
        watermark_journal.append({"record_id": max_record_id})
    return appended


class HourlyPattern:
    """An incrementally maintained aggregate of current records by sensor, weekday and hour.

    Each batch retracts the previous versions of its records from the aggregate and adds the latest ones. Previous
    versions are looked up in the full load, which must not change, and in a table of the records delivered since.
    A batch reads only the affected id ranges from both.
    """

    _RECORD = ["record_id", "sensor_id", "day", "time", "hourly_counts"]
    _DELIVERY = only(DELIVERY, *_RECORD, "received_at", "delivery_id")
    _SENSOR_BITS_PER_PART = 12
    _TALLY_PARTS = 4096

    def __init__(self, staging: StagingArea, full_load: DataFrame):
        self._full_load = full_load.select(*self._RECORD)
        self._delivered = record_table(
            staging.path("hourly_pattern_deliveries"), self._DELIVERY, full_load
        )
        partition_expr = pmod(
            shiftright(zeroifnull("sensor_id"), self._SENSOR_BITS_PER_PART),
            self._TALLY_PARTS,
        )
        self._tally = RunningTally(
            staging,
            "hourly_pattern",
            "sensor_id long, day string, time int",
            partition_expr,
        )

    def apply(self, deliveries: DataFrame) -> None:
        """Apply a batch of deliveries idempotently.

        The aggregate is fully recomputed only for the first batch and after an interrupted batch.
        """
        self._tally.catch_up(
            self._delivered.last_batch() or "full load", self._current_records
        )
        deliveries = deliveries.select(*self._DELIVERY.names)
        loaded = self._full_load.filter(records.in_id_ranges(deliveries))
        existing = union_all(
            [loaded, self._delivered.read(self._delivered.parts_of(deliveries))]
        )
        changes = materialize(
            records.signed_changes(existing, deliveries), compact=True
        )
        if not changes.isEmpty():
            version = uuid4().hex
            self._tally.change(changes, version)
            self._delivered.merge(
                records.new_versions(changes),
                records.with_replaced,
                version,
                in_place=True,
            )

    def read(self) -> DataFrame:
        totals = self._tally.read().withColumnRenamed("row_count", "records")
        return totals.withColumn(
            "avg_hourly_counts", try_divide("total_counts", "readings")
        )

    def _current_records(self) -> DataFrame:
        loaded = distinct_records(self._full_load)
        delivered = self._delivered.read().select(*self._RECORD)
        return (
            records.with_replaced(loaded, delivered)
            if self._delivered.parts()
            else loaded
        )


def incremental_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append the records published since the last load to the staged fact table and return them.

    If the target has no fact table, it is first initialized from the full load.
    """
    staging = StagingArea(spark, target)
    if not staging.holds(FACT_TABLE):
        staging.write(
            FACT_TABLE, enrich_counts(read_readings(spark, data_dir)), "replace"
        )
    return append_new_records(staging, read_landed(spark, data_dir, "reading_updates"))


def audit_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the changes in later deliveries and flag those that an incremental load would miss."""
    return records.audit_deliveries(
        read_readings(spark, data_dir), read_landed(spark, data_dir, "reading_updates")
    )


def upsert_readings(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert new, late-arriving and corrected records into ``current_readings`` and return the table.

    The table is initialized from the full load. Each run rewrites only the partitions with changed records.
    """
    staging = StagingArea(spark, target)
    readings = read_readings(spark, data_dir)
    table = record_table(staging.path("current_readings"), DELIVERY, readings)
    if table.last_batch() is None and not table.parts():
        table.replace(
            records.loaded_versions(readings), batch="full load", source=readings
        )
    deliveries = read_landed(spark, data_dir, "reading_updates")
    changes = records.signed_changes(table.read(table.parts_of(deliveries)), deliveries)
    table.merge(
        materialize(records.new_versions(changes), compact=True),
        records.with_replaced,
        in_place=True,
    )
    return table.read().select(*RECORD.names, "delivery_id")


def maintain_hourly_pattern(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    second_batch_from: date = date(2022, 12, 1),
) -> DataFrame:
    """Apply two batches of deliveries to the aggregate by sensor, weekday and hour, and return it.

    The aggregate is built from the full load once; later runs on the same target only apply their deliveries.
    """
    pattern = HourlyPattern(StagingArea(spark, target), read_readings(spark, data_dir))
    for deliveries in records.split_by_receipt(
        read_landed(spark, data_dir, "reading_updates"), second_batch_from
    ):
        pattern.apply(deliveries)
    return pattern.read()


def _get_max_record_id(readings: DataFrame) -> int | None:
    return readings.agg(F.max("record_id")).first()[0]
