"""Verify the query plan properties that keep jobs fast on large and skewed tables."""

import re
import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from footfall.jobs import JOBS
from footfall.operators.associations import correlations
from footfall.operators.joins import materialize_and_join
from footfall.operators.ordering import with_running_totals
from footfall.operators.summaries import rank_locations
from footfall.plans.inputs import read_readings, read_sensors
from footfall.plans.profiles import write_report
from footfall.session import BROADCAST_ROWS, ROWS_PER_TASK

SINGLE_SCAN_COLUMNS = {
    "top_n_locations": "month day sensor_id hourly_counts",
    "peak_hours": "day time sensor_id hourly_counts",
    "weekday_vs_weekend": "day time sensor_id hourly_counts",
    "top_lockdown_movers": "date_time sensor_id hourly_counts",
    "decline_per_lockdown": "date_time sensor_id hourly_counts",
    "lockdown_recovery": "date_time sensor_id hourly_counts",
    "lockdown_pattern_shift": "date_time day time sensor_id hourly_counts",
    "rolling_12_months": "date_time sensor_id hourly_counts",
    "calendar_rollup": "date_time sensor_id hourly_counts",
    "monthly_rank_changes": "date_time sensor_id hourly_counts",
    "stuck_counters": "date_time sensor_id hourly_counts",
    "check_sensor_coverage": "date_time sensor_id",
    "traffic_by_status_as_of": "date_time sensor_id hourly_counts",
    "map_grid_traffic": "time sensor_id hourly_counts",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def find_fact_scans(plan: str) -> list[str]:
    return [node for node in plan.split("\n\n") if "hourly_readings.parquet" in node]


@pytest.mark.parametrize("job, columns", SINGLE_SCAN_COLUMNS.items())
def test_scans_facts_once_prunes_columns_and_aggregates_before_shuffle(
    spark, sample_dir, plan_of, job, columns
):
    plan = plan_of(JOBS[job](spark, sample_dir))
    (scan,) = find_fact_scans(plan)
    assert re.findall(r"[<,](\w+):", scan.split("ReadSchema")[1]) == columns.split()
    assert plan.index(") HashAggregate") < plan.index(") Exchange")
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_date_filters_are_pushed_down_to_parquet_scan(spark, sample_dir, plan_of):
    (scan,) = find_fact_scans(plan_of(JOBS["lockdown_recovery"](spark, sample_dir)))
    assert (
        "Or(LessThan(date_time,2020-03-31),GreaterThanOrEqual(date_time,2021-10-22))"
        in scan
    )


@pytest.mark.parametrize(
    "job", ["peak_hours", "top_n_locations", "compare_period_sets", "map_grid_traffic"]
)
def test_unbounded_tables_respect_broadcast_threshold(
    spark, sample_dir, configure, plan_of, job
):
    configure({"spark.sql.autoBroadcastJoinThreshold": 1})
    assert "Broadcast" not in plan_of(JOBS[job](spark, sample_dir))


def test_dendrogram_scans_once_without_per_row_bit_filters(spark, sample_dir, plan_of):
    plan = plan_of(JOBS["profile_missing_dendrogram"](spark, sample_dir))
    assert len(find_fact_scans(plan)) == 1
    assert not re.search("Condition.*getbit", plan)


def with_scan_counter(df):
    """Return an instrumented DataFrame and a function reporting how many times it has been scanned."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)
    row_count = df.count()

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), lambda: rows_read.value / row_count


def test_full_report_scans_input_five_times(spark, sample_dir, area):
    readings_df, get_scan_count = with_scan_counter(read_readings(spark, sample_dir))
    write_report(readings_df, area)
    assert get_scan_count() == 5


def test_correlations_scan_input_twice(spark, sample_dir, monkeypatch):
    readings_df, get_scan_count = with_scan_counter(read_readings(spark, sample_dir))
    monkeypatch.setattr("footfall.plans.profiles.read_readings", lambda *_: readings_df)
    assert len(JOBS["profile_correlations"](spark, sample_dir).collect()) == 15
    assert get_scan_count() == 2


def test_validation_scans_once_per_table_plus_once_for_large_sensor_table(
    spark, odd_dir, configure, monkeypatch
):
    readings_df, get_scan_count = with_scan_counter(read_readings(spark, odd_dir))
    monkeypatch.setattr("footfall.plans.quality.read_readings", lambda *_: readings_df)
    invalid_rows = JOBS["validate_readings"](spark, odd_dir).collect()
    assert get_scan_count() == 2 and any(
        "unknown_sensor" in row.reasons for row in invalid_rows
    )
    configure({BROADCAST_ROWS: 0})
    assert set(JOBS["validate_readings"](spark, odd_dir).collect()) == set(invalid_rows)
    assert get_scan_count() == 2 + 3


def test_staged_query_prunes_month_partitions_and_aggregates_before_join(
    spark, sample_dir, configure, plan_of
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        }
    )
    plan = plan_of(JOBS["query_staged_tables"](spark, sample_dir))
    assert re.search(
        r"PartitionFilters: .*month_key#\d+ >= 202201.*month_key#\d+ <= 202206", plan
    )
    assert (
        plan.index(") HashAggregate")
        < plan.index(") Exchange")
        < plan.index(") SortMergeJoin")
    )


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, plan_of):
    assert re.search(
        r"dense_rank\(.*\), 10, Partial",
        plan_of(JOBS["top_n_locations"](spark, sample_dir)),
    )


def test_large_ranking_splits_each_weekday_across_window_partitions(
    spark, sample_dir, configure, plan_of
):
    configure({ROWS_PER_TASK: 5})
    plan = plan_of(
        rank_locations(
            read_readings(spark, sample_dir), read_sensors(spark, sample_dir), "day"
        )
    )
    windows = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan)
    assert windows and all("slice" in window for window in windows)


def test_running_totals_are_planned_quickly_with_many_shuffle_partitions(
    spark, configure, plan_of
):
    configure({"spark.sql.shuffle.partitions": 5000, ROWS_PER_TASK: 10})
    df = spark.range(50_000).selectExpr(
        "string(id % 7) AS key", "id AS value", "1 AS weight"
    )
    totals_df = with_running_totals(df, ["key"], "value", ["weight"], group_rows=10**12)
    start = time.monotonic()
    assert "slice" in plan_of(totals_df)
    assert time.monotonic() - start < 60


def test_small_lookup_is_broadcast_without_shuffle(spark, plan_of):
    plan = plan_of(materialize_and_join(spark.range(10**9), spark.range(1000), ["id"]))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_large_lookup_uses_skew_join_for_hot_key(spark, configure, plan_of):
    configure(
        {
            BROADCAST_ROWS: 999,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        }
    )
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) key", "xxhash64(id) load"
    )
    joined_df = (
        materialize_and_join(df, df.groupBy("key").count(), ["key"])
        .groupBy("key")
        .agg(F.max("load"), count("*"))
    )
    assert sum(match_count for *_, match_count in joined_df.collect()) == 90_000
    assert "skew=true" in plan_of(joined_df)


def test_large_rank_table_uses_skew_join_for_hot_key(spark, configure, plan_of):
    configure(
        {
            BROADCAST_ROWS: 999,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        }
    )
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS x", "pmod(hash(id), 900) AS y"
    )
    result_df = correlations(df, ["x", "y"])
    assert result_df.collect()[0].pair_rows == 90_000
    assert "skew=true" in plan_of(result_df)
