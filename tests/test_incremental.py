"""Test that incremental loads and merges are independent of batching, idempotent and recoverable after a failure."""

from datetime import date

import pytest

from footfall.operators import register
from footfall.operators.prepare import enrich_counts
from footfall.plans.incremental import (
    HourlyPattern,
    append_new_records,
    incremental_load,
    maintain_hourly_pattern,
    upsert_readings,
)
from footfall.plans.incremental_sql import MAINTAIN_HOURLY_PATTERN, UPSERT_READINGS
from footfall.plans.inputs import FACT_TABLE, read_readings
from footfall.plans.register import sensor_history
from footfall.schemas import DELIVERY, RECORD, SNAPSHOT
from footfall.sources.landed import read_landed
from tests.building import (
    make_delivery,
    make_df,
    make_reading,
    sensor,
    collect_tuples,
    write_landed,
)
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.stopping import stopped_before_recording


def record(record_id: int, count: int = 1, sensor_id: int = 1) -> dict:
    return make_reading(sensor_id, "2022-11-07T08", count, record_id=record_id)


def make_deliveries_df(spark, *records: dict, first_id: int = 0):
    rows = [
        make_delivery(delivery_id, "2022-11-08T00:00", row)
        for delivery_id, row in enumerate(records, first_id)
    ]
    return make_df(spark, rows, DELIVERY)


def read_staged_counts(area) -> list[tuple]:
    return sorted(collect_tuples(area.read(FACT_TABLE), "record_id", "hourly_counts"))


@pytest.fixture
def loaded_area(spark, area):
    area.write(
        FACT_TABLE,
        enrich_counts(make_df(spark, [record(10), record(10), record(20)], RECORD)),
    )
    return area


def test_appends_only_records_above_high_water_mark_exactly_once(spark, loaded_area):
    deliveries_df = make_deliveries_df(
        spark, record(15), record(20, 7), record(30, 7), record(30, 8)
    )
    assert collect_tuples(
        append_new_records(loaded_area, deliveries_df), "record_id", "hourly_counts"
    ) == [(30, 8)]
    assert append_new_records(
        loaded_area, deliveries_df.union(make_deliveries_df(spark, record(25)))
    ).isEmpty()
    assert read_staged_counts(loaded_area) == [(10, 1), (10, 1), (20, 1), (30, 8)]


def test_append_recovers_from_failure_before_commit(spark, loaded_area):
    with stopped_before_recording("_marks/0000000002"):
        append_new_records(loaded_area, make_deliveries_df(spark, record(40)))
    append_new_records(loaded_area, make_deliveries_df(spark, record(30), record(40)))
    assert read_staged_counts(loaded_area) == [
        (10, 1),
        (10, 1),
        (20, 1),
        (30, 1),
        (40, 1),
    ]


def test_upsert_deduplicates_allows_null_timestamps_and_strings_and_rejects_null_ids(
    spark, tmp_path
):
    null_name = make_delivery(1, "2022-11-08T00:00", record(10, 2), sensor_name=None)
    undated = [record(10, 3) | {"delivery_id": 2}, record(20, 3) | {"delivery_id": 3}]
    existing = [record(10), record(10), record(20), record(30), record(30)]
    data_dir = write_landed(
        tmp_path,
        hourly_readings=existing,
        reading_updates=[null_name, null_name, *undated],
    )
    current = collect_tuples(
        upsert_readings(spark, data_dir),
        "record_id",
        "sensor_name",
        "hourly_counts",
        "delivery_id",
    )
    assert_same_rows(
        current, [(10, None, 2, 1), (20, "Dev1", 3, 3), (30, "Dev1", 1, None)]
    )
    with pytest.raises(ValueError):
        upsert_readings(
            spark,
            write_landed(
                tmp_path / "without_id",
                reading_updates=[null_name | {"record_id": None}],
            ),
        )


def test_correction_moves_record_to_new_group_and_drops_empty_group(spark, area):
    pattern = HourlyPattern(area, make_df(spark, [record(1, 5), record(1, 5)], RECORD))
    pattern.apply(make_deliveries_df(spark, record(1, 9, sensor_id=2), first_id=5))
    pattern.apply(make_deliveries_df(spark, record(1, 7, sensor_id=3), first_id=4))
    assert collect_tuples(pattern.read()) == [(2, "Monday", 8, 1, 1, 9, 9.0)]


def test_hourly_pattern_matches_full_rebuild_after_failure_and_replayed_batches(
    spark, odd_dir, area
):
    updates_df = read_landed(spark, odd_dir, "reading_updates")
    later_df = updates_df.filter("delivery_id >= 100")
    earlier_df = updates_df.filter("delivery_id < 100")
    pattern = HourlyPattern(area, read_readings(spark, odd_dir))
    with stopped_before_recording("hourly_pattern_deliveries"):
        pattern.apply(later_df)
    for batch_df in (earlier_df, later_df, earlier_df):
        pattern.apply(batch_df)
    assert_matches_sql(pattern.read(), MAINTAIN_HOURLY_PATTERN, odd_dir)


@pytest.mark.parametrize(
    "job, table, columns, expected",
    [
        (
            incremental_load,
            FACT_TABLE,
            ["record_id", "hourly_counts"],
            [(10, 1), (20, 2), (30, 4)],
        ),
        (
            upsert_readings,
            "current_readings",
            ["record_id", "hourly_counts"],
            [(10, 8), (20, 2), (30, 4)],
        ),
        (
            maintain_hourly_pattern,
            "hourly_pattern",
            ["row_count", "total_counts"],
            [(3, 14)],
        ),
    ],
)
def test_runs_on_same_target_preserve_earlier_deliveries(
    spark, area, tmp_path, job, table, columns, expected
):
    november = [
        make_delivery(1, "2022-11-08T00:00", record(20, 2)),
        make_delivery(2, "2022-11-08T00:00", record(10, 8)),
    ]
    december = [make_delivery(3, "2022-12-08T00:00", record(30, 4))]
    for run, deliveries in enumerate([november, december, december]):
        data_dir = write_landed(
            tmp_path / f"run_{run}",
            hourly_readings=[record(10)],
            reading_updates=deliveries,
        )
        job(spark, data_dir, str(area.root))
    assert sorted(collect_tuples(area.read(table), *columns)) == expected


def test_upserting_new_records_does_not_rewrite_existing_files(
    spark, sample_dir, area, tmp_path
):
    readings_df = read_readings(spark, sample_dir)
    updates_df = read_landed(spark, sample_dir, "reading_updates")
    readings_df.write.parquet(str(tmp_path / "hourly_readings.parquet"))
    inserts_df = updates_df.filter(
        updates_df.record_id > readings_df.agg({"record_id": "max"}).first()[0]
    )
    files_per_run = []
    for batch_df in (inserts_df.limit(0), inserts_df, inserts_df.limit(0)):
        batch_df.write.parquet(str(tmp_path / "reading_updates.parquet"), mode="append")
        files_per_run.append(
            set(upsert_readings(spark, str(tmp_path), str(area.root)).inputFiles())
        )
    assert files_per_run[0] < files_per_run[1] == files_per_run[2]


def test_sensor_history_persists_without_earlier_source_snapshots(
    spark, area, tmp_path
):
    for run, (month, status) in enumerate([(1, "A"), (2, "I"), (2, "I")]):
        snapshot = [sensor(1, status=status, pulled_on=date(2020, month, 15))]
        history_df = sensor_history(
            spark,
            write_landed(tmp_path / f"run_{run}", sensor_snapshots=snapshot),
            str(area.root),
        )
    assert sorted(collect_tuples(history_df, "version_no", "status", "valid_to")) == [
        (1, "A", date(2020, 2, 15)),
        (2, "I", None),
    ]


def test_snapshot_merge_closes_and_opens_scd2_versions_idempotently(spark):
    months = [date(2020, month, 15) for month in range(1, 5)]
    snapshots = [
        sensor(1, status=status, pulled_on=month)
        for month, status in zip(months, "AAIA")
    ]
    history_df = register.versions(make_df(spark, snapshots[:3], SNAPSHOT))
    for snapshot in (snapshots[3], snapshots[3], snapshots[1]):
        history_df = register.merge_pulls(
            history_df, make_df(spark, [snapshot], SNAPSHOT)
        )
    assert sorted(
        collect_tuples(history_df, "version_no", "valid_from", "valid_to", "status")
    ) == [
        (1, months[0], months[2], "A"),
        (2, months[2], months[3], "I"),
        (3, months[3], None, "A"),
    ]
