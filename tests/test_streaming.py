"""Verify that streaming results are unaffected by arrival order or mid-batch failures."""

import shutil
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import rand

from footfall.jobs import JOBS
from footfall.plans.inputs import read_readings, read_sensors
from footfall.plans.loading_sql import LOAD_COUNT_PAGES
from footfall.schemas import DELIVERY, FETCH
from footfall.sources.landed import read_landed
from footfall.streaming.ingestion import LatestRecords, PagesToStaging
from footfall.streaming.ingestion_sql import STREAM_UPSERT_READINGS
from footfall.streaming.monitoring import (
    LateArrivals,
    ReportingSessions,
    stream_late_arrivals,
    stream_surge_alerts,
)
from footfall.streaming.monitoring_sql import (
    STREAM_LATE_ARRIVALS,
    STREAM_REPORTING_SESSIONS,
    STREAM_SURGE_ALERTS,
)
from footfall.streaming.traffic import DailyTotals, TopLocations, stream_daily_totals
from footfall.streaming.traffic_sql import STREAM_DAILY_TOTALS, STREAM_TOP_LOCATIONS
from tests.building import make_delivery, fetch, make_df, make_reading, collect_tuples
from tests.comparing import assert_matches_sql
from tests.stopping import stopped_before_recording
from tests.test_jobs_against_sql import get_reference_sql

# (job class, input table, last table written in each batch, reference SQL for the final result)
STREAMS = [
    (PagesToStaging, "count_pages", "page_records", LOAD_COUNT_PAGES),
    (LatestRecords, "reading_updates", "latest_records", STREAM_UPSERT_READINGS),
    (DailyTotals, "hourly_readings", "daily_totals_records", STREAM_DAILY_TOTALS),
    (TopLocations, "hourly_readings", "top_locations", STREAM_TOP_LOCATIONS),
    (
        ReportingSessions,
        "reading_updates",
        "reporting_sessions",
        STREAM_REPORTING_SESSIONS,
    ),
    (LateArrivals, "reading_updates", "delivery_timeliness", STREAM_LATE_ARRIVALS),
]

STREAMED_TABLES = {
    "stream_pages_to_staging": "count_pages",
    "stream_upsert_readings": "reading_updates",
    "stream_daily_totals": "hourly_readings",
    "stream_top_locations": "hourly_readings",
    "stream_surge_alerts": "reading_updates",
    "stream_reporting_sessions": "reading_updates",
    "stream_late_arrivals": "reading_updates",
}


def delete_last_commit(tmp_path) -> None:
    """Simulate a failure after the last batch was written but before Spark committed it to the checkpoint."""
    for commits_dir in tmp_path.glob("staging/_checkpoints/*/commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for filename in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / filename).unlink(missing_ok=True)


@pytest.mark.parametrize(
    "job_type, table, written_last, statement",
    STREAMS,
    ids=[job[0].__name__ for job in STREAMS],
)
def test_stream_handles_out_of_order_data_and_restarts(
    spark, odd_dir, area, tmp_path, job_type, table, written_last, statement
):
    def make_job():
        return (
            job_type(area, read_sensors(spark, odd_dir))
            if job_type is TopLocations
            else job_type(area)
        )

    input_dir = str(tmp_path / "inbox")
    df = read_landed(spark, odd_dir, table).withColumn("is_early", rand(seed=5) < 0.5)
    df.filter("is_early").write.parquet(input_dir)
    make_job().catch_up(input_dir)
    df.filter("NOT is_early").write.parquet(input_dir, mode="append")
    with stopped_before_recording(f"{written_last}/journal"):
        make_job().catch_up(input_dir)
    make_job().catch_up(input_dir)
    delete_last_commit(tmp_path)
    make_job().catch_up(input_dir)
    assert_matches_sql(
        make_job().result().drop("date_key", "day_type"), statement, odd_dir
    )


@pytest.mark.parametrize("job, table", STREAMED_TABLES.items())
def test_rerun_reads_newly_landed_files(spark, odd_dir, area, tmp_path, job, table):
    arrow_table = pq.read_table(f"{odd_dir}/{table}.parquet")
    table_dir_name = f"{table}.parquet"
    landing_dir = shutil.copytree(
        odd_dir, tmp_path / "landed", ignore=shutil.ignore_patterns(table_dir_name)
    )
    (landing_dir / table_dir_name).mkdir()
    for run in (0, 1):
        pq.write_table(
            arrow_table[run::2], landing_dir / table_dir_name / f"part-{run}.parquet"
        )
        result_df = JOBS[job](spark, str(landing_dir), str(area.root))
    assert_matches_sql(result_df, get_reference_sql(job), odd_dir)
    assert not list(tmp_path.glob("staging/_replay/**/*.parquet"))


def test_rerun_reads_rows_added_to_single_file_source(spark, odd_dir, area, tmp_path):
    arrow_table = pq.read_table(f"{odd_dir}/reading_updates.parquet")
    for snapshot in (arrow_table[::2], arrow_table):
        pq.write_table(snapshot, tmp_path / "reading_updates.parquet")
        result_df = JOBS["stream_upsert_readings"](spark, str(tmp_path), str(area.root))
    assert_matches_sql(result_df, STREAM_UPSERT_READINGS, odd_dir)


def test_overwritten_source_raises_instead_of_double_counting(
    spark, odd_dir, area, tmp_path
):
    def overwrite_and_stream() -> None:
        read_readings(spark, odd_dir).write.parquet(
            str(tmp_path / "hourly_readings.parquet"), mode="overwrite"
        )
        stream_daily_totals(spark, str(tmp_path), str(area.root))

    overwrite_and_stream()
    with pytest.raises(RuntimeError, match="was replaced"):
        overwrite_and_stream()


def test_replayed_batch_does_not_duplicate_alerts(spark, odd_dir, area, tmp_path):
    assert not stream_surge_alerts(spark, odd_dir, str(area.root)).isEmpty()
    delete_last_commit(tmp_path)
    assert_matches_sql(
        stream_surge_alerts(spark, odd_dir, str(area.root)),
        STREAM_SURGE_ALERTS,
        odd_dir,
    )


def test_interrupted_replay_resumes(spark, odd_dir, area):
    with stopped_before_recording("daily_totals/journal/0000000002"):
        stream_daily_totals(spark, odd_dir, str(area.root))
    assert_matches_sql(
        stream_daily_totals(spark, odd_dir, str(area.root)),
        STREAM_DAILY_TOTALS,
        odd_dir,
    )


def test_late_and_undated_deliveries_are_quarantined(spark, odd_dir, area):
    summary_df = stream_late_arrivals(spark, odd_dir, str(area.root))
    expected_counts_df = (
        summary_df.filter("timeliness <> 'on_time'")
        .groupBy("timeliness")
        .sum("deliveries")
    )
    quarantined_counts_df = area.sql(
        "SELECT timeliness, count(*) FROM late_deliveries GROUP BY timeliness"
    )
    assert (
        sorted(collect_tuples(quarantined_counts_df))
        == sorted(collect_tuples(expected_counts_df))
        != []
    )


def test_empty_response_replaces_page_and_stale_response_is_ignored(
    spark, area, tmp_path
):
    # Synthetic pages, one of which contains a malformed record.
    batches = [
        [fetch(1, 0, "record_id\n1\n"), fetch(2, 2, "record_id\n2\n2,2\n")],
        [fetch(9, 0, "record_id\n")],
        [fetch(5, 0, "record_id\n3\n")],
    ]
    job = PagesToStaging(area)
    input_dir = str(tmp_path / "inbox")
    for batch in batches:
        make_df(spark, batch, FETCH).write.parquet(input_dir, mode="append")
        job.catch_up(input_dir)
    assert collect_tuples(job.result(), "record_id") == [(2,)]
    assert collect_tuples(job.rejected(), "page_offset", "record") == [(2, "2,2")]


def test_late_reading_merges_two_sessions_in_running_stream(spark, area, tmp_path):
    job = ReportingSessions(area)
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (query,) = job.start(str(input_dir))
    try:
        for hours, expected_sessions in [((1, 7, 7, 11), 3), ((4,), 2)]:
            rows = [
                make_delivery(
                    1,
                    "2023-01-01T00:00",
                    make_reading(1, datetime(2022, 11, 1, hour), None),
                )
                for hour in hours
            ]
            make_df(spark, rows, DELIVERY).write.parquet(str(input_dir), mode="append")
            query.processAllAvailable()
            assert job.result().count() == expected_sessions
    finally:
        query.stop()
    assert min(collect_tuples(job.result())) == (
        1,
        datetime(2022, 11, 1, 1),
        datetime(2022, 11, 1, 7),
        3,
        4,
    )


def test_ranking_is_empty_when_sensor_table_is_empty(spark, odd_dir, empty_dir, area):
    job = TopLocations(area, read_sensors(spark, empty_dir))
    assert job.replay(
        read_readings(spark, odd_dir), "record_id", deliveries=2
    ).isEmpty()
