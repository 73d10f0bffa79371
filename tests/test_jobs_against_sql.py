"""Check every job that has an exact SQL equivalent against it on sample, edge-case and empty data."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from footfall.jobs import JOBS
from footfall.session import POINTS_PER_CELL, ROWS_PER_TASK, run_concurrently
from tests.comparing import assert_matches_sql

SIZE_DEPENDENT_JOBS = [
    "rank_locations_by_day",
    "monthly_rank_changes",
    "box_plot_outliers",
    "seasonal_outliers",
    "profile_correlations",
    "nearest_sensors",
    "neighbour_correlation",
    "sensor_precincts",
]


def get_reference_sql(job: str) -> str | None:
    module_name = f"{JOBS[job].__module__}_sql"
    return (
        getattr(import_module(module_name), job.upper(), None)
        if find_spec(module_name)
        else None
    )


@pytest.mark.parametrize("job", [job for job in JOBS if get_reference_sql(job)])
def test_job_matches_reference_sql(spark, job, sample_dir, odd_dir, empty_dir):
    def check_dataset(data_dir: str) -> None:
        try:
            assert_matches_sql(
                JOBS[job](spark, data_dir), get_reference_sql(job), data_dir
            )
        except Exception as error:
            error.add_note(f"on the tables in {data_dir}")
            raise

    run_concurrently(spark, check_dataset, [sample_dir, odd_dir, empty_dir])


@pytest.mark.parametrize("job", SIZE_DEPENDENT_JOBS)
def test_splitting_large_groups_preserves_results(spark, job, odd_dir, configure):
    configure(
        {
            ROWS_PER_TASK: 5,
            POINTS_PER_CELL: 1,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    assert_matches_sql(JOBS[job](spark, odd_dir), get_reference_sql(job), odd_dir)


@pytest.mark.parametrize("job", [job for job in JOBS if not get_reference_sql(job)])
def test_job_without_reference_sql_preserves_schema_on_empty_input(
    spark, job, odd_dir, empty_dir
):
    edge_case_result, empty_result = run_concurrently(
        spark, lambda data_dir: JOBS[job](spark, data_dir), [odd_dir, empty_dir]
    )
    assert empty_result.dtypes == edge_case_result.dtypes
    assert len(edge_case_result.collect()) >= max(len(empty_result.collect()), 1)
