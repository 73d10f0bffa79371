"""Tests for the output tables of the data quality jobs and for profiling tables with arbitrary schemas."""

import math
from datetime import date, datetime
from decimal import Decimal

import pytest

from footfall.operators.associations import (
    compute_categorical_associations,
    correlations,
)
from footfall.operators.profiling import TableProfile
from footfall.plans.inputs import read_readings
from footfall.plans.profiles import write_report
from footfall.plans.quality import (
    box_plot_outliers,
    fill_short_gaps,
    stuck_counters,
    validate_readings,
)
from footfall.schemas import SchemaError
from tests.building import make_reading, collect_tuples, write_landed
from tests.comparing import assert_same_rows


def test_valid_and_quarantined_rows_reconcile_with_input(spark, odd_dir, area):
    validate_readings(spark, odd_dir, str(area.root))
    valid = collect_tuples(area.read("sound_readings"))
    quarantined = collect_tuples(area.read("quarantined_readings").drop("reasons"))
    assert valid and quarantined
    assert_same_rows(valid + quarantined, collect_tuples(read_readings(spark, odd_dir)))


def test_validation_reports_missing_columns_and_type_mismatches(
    spark, odd_dir, tmp_path
):
    readings_df = read_readings(spark, odd_dir).drop("day")
    readings_df.withColumn("time", readings_df.time.cast("string")).write.parquet(
        str(tmp_path / "hourly_readings.parquet")
    )
    with pytest.raises(SchemaError, match="day is missing; time is string, not int"):
        validate_readings(spark, str(tmp_path))


def test_count_equal_to_iqr_fence_is_not_an_outlier(spark, area, tmp_path):
    counts = [-21, -20, 10, 10, 20, 30, 30, 60, 61]
    data_dir = write_landed(
        tmp_path / "landed",
        hourly_readings=[make_reading(1, "2022-01-01", count) for count in counts],
    )
    assert collect_tuples(box_plot_outliers(spark, data_dir, str(area.root))) == [
        (1, 9, 10, 20, 30, -20, 60, 1, 1)
    ]
    assert sorted(
        collect_tuples(area.read("outlying_readings"), "hourly_counts", "side")
    ) == [(-21, "low"), (61, "high")]


def test_hourly_series_contains_observed_and_interpolated_hours(spark, area, tmp_path):
    counts = [(0, 4), (0, 8), (1, -1), (3, 12), (11, 0)]
    rows = [
        make_reading(1, datetime(2020, 10, 4, hour), count) for hour, count in counts
    ]
    fill_short_gaps(
        spark, write_landed(tmp_path / "landed", hourly_readings=rows), str(area.root)
    )
    series_df = area.read("hourly_series").selectExpr(
        "hour(hour_start)", "hourly_counts", "filled"
    )
    assert sorted(collect_tuples(series_df)) == [
        (0, 6, False),
        (1, 8, True),
        (2, 10, True),
        (3, 12, False),
        (11, 0, False),
    ]


def test_stuck_counter_run_spans_year_boundary_but_breaks_at_missing_hour(
    spark, tmp_path
):
    hours = [datetime(2021, 12, 31, hour) for hour in range(6, 24) if hour != 17]
    hours += [datetime(2022, 1, 1, hour) for hour in range(6)]
    data_dir = write_landed(
        tmp_path, hourly_readings=[make_reading(1, hour, 0) for hour in hours]
    )
    assert collect_tuples(stuck_counters(spark, data_dir)) == [
        (1, datetime(2021, 12, 31, 18), datetime(2022, 1, 1, 5), 12, 0)
    ]


def test_profile_report_supports_mixed_column_types(spark, area):
    rows = [
        (1, 1.0, Decimal("2.5"), date(2020, 1, 1), True),
        (2, math.nan, Decimal("2.5"), None, True),
        (3, 9.0, None, date(2020, 1, 1), False),
    ]
    df = spark.createDataFrame(
        rows,
        "value short, row_count float, price decimal(4, 1), `sold on` date, ok boolean",
    )
    report = write_report(df, area)
    assert sorted(
        collect_tuples(
            report["columns"], "column_name", "kind", "missing_count", "distinct_count"
        )
    ) == [
        ("ok", "categorical", 0, 2),
        ("price", "numeric", 1, 1),
        ("row_count", "numeric", 1, 2),
        ("sold on", "categorical", 1, 1),
        ("value", "numeric", 0, 3),
    ]
    assert max(collect_tuples(report["correlations"])) == (
        "row_count",
        "value",
        2,
        1.0,
        1.0,
    )
    assert area.tables() == sorted(report)


def test_duplicate_detection_respects_column_positions_and_boundaries(spark):
    rows = [
        ("a", None),
        (None, "a"),
        ("ab", ""),
        ("a", "b"),
        ("", "ab"),
        (None, None),
        (None, None),
    ]
    overview_df = TableProfile(
        spark.createDataFrame(rows, "x string, y string")
    ).overview()
    assert collect_tuples(
        overview_df, "row_count", "missing_cells", "duplicate_rows"
    ) == [(7, 6, 1)]


def test_spearman_detects_nonlinear_monotonic_relationship(spark):
    df = spark.range(1, 20).selectExpr("id AS x", "-exp(id) AS y")
    [(pearson, spearman)] = collect_tuples(
        correlations(df, ["x", "y"]), "pearson", "spearman"
    )
    assert -0.7 < pearson < 0 and spearman == pytest.approx(-1)


def test_cramers_v_is_zero_for_independent_and_one_for_dependent_columns(spark):
    df = spark.range(210).selectExpr(
        "string(id % 3) a", "string(id % 7) b", "string(id % 3 + 5) c"
    )
    scores = {
        (x, y): v
        for x, y, v in collect_tuples(
            compute_categorical_associations(df, "abc"),
            "column_x",
            "column_y",
            "cramers_v",
        )
    }
    assert scores == {("a", "b"): 0, ("b", "c"): 0, ("a", "c"): pytest.approx(1)}
