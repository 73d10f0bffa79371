"""Test rankings and comparisons on small datasets with hand-calculated expected results."""

import pytest
from footfall.operators.joins import natural_join, union_all
from footfall.plans.comparisons import (
    compare_period_sets,
    growth_after_lockdown,
    lockdown_decline,
)
from footfall.plans.summaries import filtered_location_average, rank_locations_by_day
from tests.building import make_reading, sensor, collect_tuples, write_landed


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    counts = [
        (1, "2020-03-30T08", 100),
        (1, "2020-03-31T08", 20),
        (1, "2020-06-01T08", 300),
        (1, "2021-07-17T08", 50),
        (1, "2021-10-21T23", 5),
        (1, "2021-10-22T00", 75),
        (2, "2020-03-30T08", 200),
        (2, "2021-07-01T08", 0),
        (2, "2021-10-22T00", 10),
        (3, "2020-03-30T08", 40),
        (3, "2020-03-30T09", None),
        (3, "2020-04-05T08", 50),
        (3, "2021-10-22T00", 25),
        (4, "2021-10-22T00", 5),
        (5, "2020-03-30T08", None),
        (5, "2020-04-01T08", 8),
        (99, "2020-03-30T08", 999),
    ]
    return write_landed(
        tmp_path_factory.mktemp("landed"),
        hourly_readings=[make_reading(*row) for row in counts],
        sensor_locations=[
            sensor(1),
            sensor(2),
            sensor(3, latitude=None),
            sensor(4),
            sensor(5),
            sensor(6),
        ],
    )


def test_ties_share_rank_nulls_rank_last_and_unknown_sensors_are_excluded(
    spark, data_dir, area
):
    ranking_df = rank_locations_by_day(spark, data_dir, str(area.root))
    monday_rows = collect_tuples(
        ranking_df.filter("day = 'Monday'"), "sensor_id", "avg_hourly_counts", "rank"
    )
    assert monday_rows == [(1, 200, 1), (2, 200, 1), (3, 40, 2), (5, None, 3)]
    assert area.read("top_n_locations_by_day").count() == ranking_df.count()


def test_percent_growth_is_null_for_zero_baseline(spark, data_dir):
    growth_rows = collect_tuples(
        growth_after_lockdown(spark, data_dir),
        "sensor_id",
        "growth_avg_hourly_counts",
        "percent_growth",
    )
    assert growth_rows == [(1, 50, 200), (2, 10, None), (3, -25, -50)]


def test_lockdown_decline_uses_custom_date_ranges(spark, data_dir):
    decline_df = lockdown_decline(
        spark, data_dir, ranges=[("2020-06-01", "2020-06-01")]
    )
    assert collect_tuples(decline_df, "sensor_id", "declined_avg_hourly_counts") == [
        (1, 60 - 300)
    ]


def test_reversed_date_range_is_rejected_before_staging(spark, data_dir, area):
    with pytest.raises(ValueError, match="ends before it starts"):
        growth_after_lockdown(
            spark, data_dir, str(area.root), ranges=[("2020-06-02", "2020-06-01")]
        )
    assert area.tables() == []


def test_location_average_applies_custom_filter(spark, data_dir):
    averages_df = filtered_location_average(
        spark, data_dir, {"busy": "hourly_counts >= 100"}
    )
    assert collect_tuples(
        averages_df, "filter_name", "sensor_id", "avg_hourly_counts"
    ) == [("busy", 1, 200), ("busy", 2, 200)]


def test_natural_join_rejects_inputs_without_common_columns(spark):
    with pytest.raises(ValueError):
        natural_join(spark.range(2), spark.range(2).toDF("other"))


def test_union_aligns_columns_by_name_and_keeps_duplicates(spark):
    first_df = spark.createDataFrame([(1, 2)], "a int, b int")
    second_df = spark.createDataFrame([(3, 1)], "c int, a int")
    assert collect_tuples(union_all([first_df, second_df, first_df])) == [
        (1, 2, None),
        (1, None, 3),
        (1, 2, None),
    ]


def test_invalid_period_ranges_are_reported_with_reason(spark, odd_dir, area):
    compare_period_sets(spark, odd_dir, str(area.root))
    problems = dict(
        collect_tuples(area.read("invalid_period_ranges"), "range_id", "problem")
    )
    assert problems == {
        7: "reversed",
        8: "bad_start",
        9: "bad_start",
        10: "bad_end",
        11: "missing_name",
    }
