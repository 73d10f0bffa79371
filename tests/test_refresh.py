"""End-to-end tests for refresh restarts, reruns and the CLI."""

import sqlite3
from pathlib import Path

import pytest

from footfall.cli import main
from footfall.jobs import JOBS
from footfall.plans import comparisons_sql, staging_sql, summaries_sql
from footfall.plans.refresh import LandedSource, RefreshRun
from tests.building import sensor
from tests.comparing import assert_matches_sql
from tests.stopping import stopped_before_recording

TABLES = {
    "pedestrian_per_hour": staging_sql.STAGE_HOURLY_COUNTS,
    "sensor": staging_sql.STAGE_SENSORS,
    "top_n_locations_by_day": summaries_sql.RANK_LOCATIONS_BY_DAY,
    "top_n_locations_by_month": summaries_sql.RANK_LOCATIONS_BY_MONTH,
    "hourly_counts_decline_lockdown": comparisons_sql.LOCKDOWN_DECLINE,
    "hourly_counts_growth_after_lockdown": comparisons_sql.GROWTH_AFTER_LOCKDOWN,
    "avg_hourly_counts_by_day_time": summaries_sql.HOURLY_PATTERN_BY_DAY,
    "avg_hourly_counts_weekday_weekend": summaries_sql.HOURLY_PATTERN_BY_DAY_TYPE,
}


def list_data_files(area) -> set[Path]:
    root = Path(str(area.root))
    return {file.relative_to(root) for file in root.rglob("*.parquet")}


def test_restart_reruns_only_incomplete_tasks_and_produces_expected_tables(
    odd_dir, area
):
    def make_refresh_run() -> RefreshRun:
        sources = LandedSource(odd_dir, "hourly_readings"), LandedSource(
            odd_dir, "sensor_locations"
        )
        return RefreshRun(area, *sources, run_id="march")

    with stopped_before_recording("march/top_n_locations_by_month"):
        make_refresh_run().run()
    assert len(make_refresh_run().finished_tasks()) == 11
    Path(str(area.path("sensor") / "_SUCCESS")).unlink()
    files_before = list_data_files(area)

    make_refresh_run().run()
    rewritten_tables = {"sensor", "top_n_locations_by_month"}
    assert {file.parts[0] for file in files_before ^ list_data_files(area)} == {
        *rewritten_tables,
        "_replaced",
    }
    assert {
        Path(folder).name.split("-")[0] for folder in area.unused_folders()
    } == rewritten_tables
    assert len(make_refresh_run().finished_tasks()) == 12
    for table, statement in TABLES.items():
        assert_matches_sql(area.read(table), f"SELECT * FROM ({statement})", odd_dir)
    assert all(
        {"overview", "columns", "histograms", "interactions", "missing_patterns"}
        <= set(report.tables())
        and {"pearson", "spearman"} <= set(report.read("correlations").columns)
        for report in map(area.inner, ["counts_report", "sensors_report"])
    )


def test_cli_lists_and_runs_jobs(sample_dir, area, capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )
    main(["run", "stage_sensors", "--data", sample_dir, "--target", str(area.root)])
    assert "sensor_description" in capsys.readouterr().out
    assert area.tables() == ["sensor"]
    with pytest.raises(SystemExit, match="takes no target"):
        main(["run", "peak_hours", "--data", sample_dir, "--target", str(area.root)])
