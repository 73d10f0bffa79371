"""Small test cases with hand-computed results that verify the jobs independently of their SQL."""

from datetime import date

import pytest

from footfall.jobs import JOBS
from footfall.operators.profiling import TableProfile
from footfall.plans.profiles import write_report
from tests.building import (
    make_delivery,
    fetch,
    make_reading,
    sensor,
    collect_tuples,
    write_landed,
)
from tests.comparing import assert_same_rows

MONDAY = "2022-01-03T08"
JANUARY, FEBRUARY, MARCH = (date(2020, month, 15) for month in (1, 2, 3))


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: JOBS[job](
        spark, write_landed(tmp_path / job, **tables)
    )


def test_page_schema_inference_widens_types_and_counts_mismatched_pages(run):
    # Synthetic pages: the first is refetched, and the last contains a record with too many fields.
    pages = [
        fetch(1, 0, "a,b\nx,x\n"),
        fetch(2, 0, 'a,b\n1,\n"-2",\n'),
        fetch(3, 2, "c,a\n 7,1.5\n1,2,3\n"),
    ]
    assert sorted(collect_tuples(run("infer_page_schemas", count_pages=pages))) == [
        ("count_pages", "a", 2, 3, "double", 1),
        ("count_pages", "b", 1, 0, "empty", 0),
        ("count_pages", "c", 1, 1, "string", 0),
    ]


def test_histogram_bins_include_lower_edge_and_last_bin_includes_upper_edge(run):
    bins_df = run(
        "profile_histograms",
        hourly_readings=[
            make_reading(1, MONDAY, count) for count in (0, 1, 2, 98, 100, None)
        ],
    )
    non_empty_df = bins_df.filter(
        "row_count > 0 AND column_name IN ('hourly_counts', 'time')"
    )
    assert sorted(
        collect_tuples(
            non_empty_df, "column_name", "bin", "bin_low", "bin_high", "row_count"
        )
    ) == [
        ("hourly_counts", 1, 0.0, 2.0, 2),
        ("hourly_counts", 2, 2.0, 4.0, 1),
        ("hourly_counts", 50, 98.0, 100.0, 2),
        ("time", 1, 8.0, 8.0, 6),
    ]


def test_dendrogram_merge_height_uses_single_linkage(run):
    null_overrides = [
        {"year": None},
        {"year": None, "month": None},
        {"year": None, "month": None, "mdate": None},
    ]
    pairs_df = run(
        "profile_missing_dendrogram",
        hourly_readings=[
            make_reading(1, MONDAY, 1, **fields) for fields in null_overrides
        ],
    )
    year_pairs_df = pairs_df.filter(
        "column_x = 'year' AND column_y IN ('month', 'mdate', 'day')"
    )
    assert sorted(
        collect_tuples(
            year_pairs_df, "column_y", "differing_rows", "both_missing", "merge_height"
        )
    ) == [
        ("day", 3, 0, 1),
        ("mdate", 2, 1, 1),
        ("month", 1, 2, 1),
    ]


def test_drift_ignores_new_dates_but_detects_format_and_spelling_changes(run):
    baseline = [make_reading(1, MONDAY, 5) for _ in range(4)]
    overrides = [{"date_time": "07/11/2022 08:00"}] * 2 + [
        {"month": "Nov"},
        {"year": None},
    ]
    updates = [
        make_delivery(
            1, "2022-11-08T00:00", make_reading(1, "2022-11-07T08", 5, **fields)
        )
        for fields in overrides
    ]
    drift_df = run("profile_drift", hourly_readings=baseline, reading_updates=updates)
    assert drift_df.count() == 10
    assert sorted(
        collect_tuples(
            drift_df.filter("distance > 0"),
            "column_name",
            "distance",
            "new_pct",
            "missing_pct_after",
        )
    ) == [
        ("date_time", 0.5, 50.0, 0.0),
        ("month", 0.25, 25.0, 0.0),
        ("year", 0.25, 25.0, 25.0),
    ]


def test_rank_correlation_uses_pairwise_complete_rows(spark, area):
    rows = [(1, 1.0), (2, 1.0), (3, None), (10, 4.0), (None, 2.0), (5, float("nan"))]
    report = write_report(spark.createDataFrame(rows, "value int, number double"), area)
    assert_same_rows(
        collect_tuples(report["correlations"]),
        [("number", "value", 3, 17 / 292**0.5, 3**0.5 / 2)],
    )
    assert sorted(collect_tuples(report["interactions"], "bin_x", "bin_y")) == [
        (1, 1),
        (1, 3),
        (20, 20),
    ]


def test_report_handles_table_without_numeric_columns(spark, area):
    report = write_report(
        spark.createDataFrame([("a",), ("a",), (None,)], "name string"), area
    )
    assert collect_tuples(
        report["overview"], "row_count", "missing_cells", "duplicate_rows"
    ) == [(3, 1, 1)]
    assert report["histograms"].isEmpty() and "correlations" not in report


def test_seasonal_outlier_requires_over_eight_mads_and_ten_rows_per_group(run):
    counts = (
        [(1, count) for count in (4, 18, 18, 20, 20, 20, 20, 22, 22, 37)]
        + [(2, 1)] * 8
        + [(2, 999)]
    )
    outliers_df = run(
        "seasonal_outliers",
        hourly_readings=[
            make_reading(sensor_id, MONDAY, count) for sensor_id, count in counts
        ],
    )
    assert collect_tuples(outliers_df.drop("record_id")) == [
        (1, "Weekday", 8, 37, 20.0, 2.0, 8.5)
    ]


def test_recovery_requires_24_rows_at_90_percent_of_baseline_and_ignores_later_drops(
    run,
):
    months = [
        ("2021-10-21", 500, 30),
        ("2021-11-01", 100, 23),
        ("2021-12-01", 90, 24),
        ("2022-01-01", 0, 53),
    ]
    rows = [
        make_reading(1, f"{day}T08", count)
        for day, count, num_rows in months
        for _ in range(num_rows)
    ]
    rows += [
        make_reading(1, "2020-03-30T08", 100),
        make_reading(2, "2020-03-30T08", 0),
        make_reading(2, MONDAY, 5),
    ]
    recovery_df = run(
        "lockdown_recovery",
        hourly_readings=rows,
        sensor_locations=[sensor(1), sensor(2)],
    )
    assert_same_rows(
        collect_tuples(recovery_df), [(1, 100.0, 44.6, 44.6, date(2021, 12, 1))]
    )


def test_sensor_changes_detect_re_added_sensors_and_are_case_sensitive(run):
    snapshots = [sensor(1, pulled_on=day) for day in (JANUARY, FEBRUARY, FEBRUARY)]
    snapshots += [sensor(1, status="a", note="Moved", pulled_on=MARCH)]
    snapshots += [sensor(2, pulled_on=day) for day in (JANUARY, MARCH)]
    assert sorted(
        collect_tuples(run("detect_sensor_changes", sensor_snapshots=snapshots))
    ) == [
        (1, MARCH, FEBRUARY, "changed", "status,note"),
        (2, FEBRUARY, JANUARY, "dropped", None),
        (2, MARCH, FEBRUARY, "added", None),
    ]


def test_status_is_effective_from_snapshot_date(run):
    snapshots = [sensor(1, pulled_on=JANUARY)] * 2 + [
        sensor(1, status="I", pulled_on=FEBRUARY)
    ]
    counts_by_day = {
        "2020-01-14": 1,
        "2020-01-15": 2,
        "2020-02-14": 4,
        "2020-02-15": 8,
        "2020-02-29": 16,
    }
    rows = [make_reading(1, f"{day}T08", count) for day, count in counts_by_day.items()]
    assert sorted(
        collect_tuples(
            run(
                "traffic_by_status_as_of",
                hourly_readings=rows,
                sensor_snapshots=snapshots,
            )
        )
    ) == [
        (date(2020, 1, 1), False, None, 1, 1, 1.0),
        (date(2020, 1, 1), True, "A", 1, 1, 2.0),
        (date(2020, 2, 1), True, "A", 1, 1, 4.0),
        (date(2020, 2, 1), True, "I", 2, 1, 12.0),
    ]


def test_rolling_12_months_uses_calendar_months_and_row_weighted_mean(run):
    counts = [("2020-01", 10), ("2020-01", 10), ("2020-12", 40), ("2021-01", 0)]
    rolling_df = run(
        "rolling_12_months",
        hourly_readings=[
            make_reading(1, f"{month}-05T08", count) for month, count in counts
        ],
    )
    assert sorted(collect_tuples(rolling_df)) == [
        (1, date(2020, 1, 1), 1, 2, 20, 10.0),
        (1, date(2020, 12, 1), 2, 3, 60, 20.0),
        (1, date(2021, 1, 1), 2, 2, 40, 20.0),
    ]


def test_new_high_traffic_sensor_increases_raw_mean_but_not_index(run):
    counts = [(1, "2020-01", 100), (1, "2020-02", 100), (2, "2020-02", 200)]
    rows = [
        make_reading(sensor_id, f"{month}-05T08", count)
        for sensor_id, month, count in counts
    ]
    index_rows = sorted(
        collect_tuples(
            run("network_traffic_index", hourly_readings=rows),
            "sensors",
            "raw_avg",
            "traffic_index",
        )
    )
    assert index_rows == [
        (1, 100.0, pytest.approx(100, abs=0.01)),
        (2, 150.0, pytest.approx(100, abs=0.01)),
    ]


def test_dendrogram_counts_duplicate_rows_and_non_finite_values_and_handles_empty_table(
    spark,
):
    rows = [
        (None, float("nan"), ""),
        (None, float("nan"), ""),
        (1, float("inf"), "x"),
        (None, None, None),
    ]
    df = spark.createDataFrame(rows, "a long, b double, c string")
    pairs = sorted(collect_tuples(TableProfile(df).missing_dendrogram()))
    assert pairs == [("a", "b", 1, 3, 1), ("a", "c", 2, 1, 2), ("b", "c", 3, 1, 2)]
    assert sorted(collect_tuples(TableProfile(df.limit(0)).missing_dendrogram())) == [
        (x, y, 0, 0, 0) for x, y, *_ in pairs
    ]
