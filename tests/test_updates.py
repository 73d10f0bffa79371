"""Test staged table updates from deliveries, sensor snapshots, full reloads and new source rows, including restarts."""

from pathlib import Path

import pytest

from footfall.cli import main
from footfall.operators.prepare import cleanse_sensors, enrich_counts
from footfall.plans.inputs import FACT_TABLE, SENSOR_TABLE
from footfall.schemas import RECORD, SENSOR
from tests.building import (
    make_csv_page,
    make_delivery,
    make_df,
    make_reading,
    sensor,
    collect_tuples,
)

MONDAY = "2020-01-06T08"
TUESDAY = "2020-01-07T08"
LOCKDOWN_MONDAY = "2020-04-06T08"
LOADED_READINGS = [
    make_reading(1, MONDAY, 40, record_id=1),
    make_reading(1, LOCKDOWN_MONDAY, 10, record_id=2),
    make_reading(2, TUESDAY, 7, record_id=3),
    make_reading(3, MONDAY, 99, record_id=4),
]


@pytest.fixture
def staged(spark, area):
    """Stage readings for three sensors and a sensor table containing only two of them."""
    area.write(FACT_TABLE, enrich_counts(make_df(spark, LOADED_READINGS, RECORD)))
    area.write(
        SENSOR_TABLE, cleanse_sensors(make_df(spark, [sensor(1), sensor(2)], SENSOR))
    )
    return area


def read_daily_ranking(area) -> list[tuple]:
    return sorted(
        collect_tuples(
            area.read("top_n_locations_by_day"),
            "day",
            "rank",
            "sensor_id",
            "avg_hourly_counts",
        )
    )


def make_paged_source(
    rows: list[dict], request_log_dir: Path, failing_offset: int | None = None
):
    """Return a fake paginated source that records every requested offset."""
    header, *lines = make_csv_page(rows, RECORD.names).splitlines()

    def fetch_page(limit: int, offset: int) -> str:
        (request_log_dir / str(offset)).touch()
        if offset == failing_offset:
            raise ConnectionError("refused")
        return (
            "\n".join([header, *lines[offset : offset + limit]]).replace(
                "BROKEN", "too,many"
            )
            + "\n"
        )

    request_log_dir.mkdir()
    return fetch_page


def test_cli_resumes_from_staged_offset_and_lists_replaced_folders(
    staged, tmp_path, capsys
):
    (tmp_path / "counts?$limit=2&$offset=4").write_text(
        make_csv_page([make_reading(1, MONDAY, 5)], RECORD.names)
    )
    target_args = ["--target", str(staged.root)]
    main(
        [
            "resume",
            f"file://{tmp_path}/counts",
            *target_args,
            "--page-size",
            "2",
            "--connections",
            "1",
        ]
    )
    main(["unused", *target_args])
    resume_output, unused_output = capsys.readouterr().out.splitlines()
    assert (
        resume_output == "1 records added from offset 4"
        and f"_replaced/{FACT_TABLE}" in unused_output
    )
    assert staged.read(FACT_TABLE).count() == 5
