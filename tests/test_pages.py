"""Tests for downloading and parsing CSV pages. The malformed page bodies are synthetic."""

from urllib.error import HTTPError

import pytest
from footfall.plans.loading import load_pages
from footfall.schemas import FETCH, SENSOR, only
from tests.building import make_csv_page, fetch, make_df, sensor, collect_tuples

NOTES_SCHEMA = only(SENSOR, "sensor_id", "note")


def make_numbers_endpoint(total: int, failures_by_offset: dict[int, int] | None = None):
    """Return a fake paginated endpoint over ``range(total)`` that fails the given number of times per offset."""
    failures_by_offset = dict(failures_by_offset or {})

    def fetch_page(limit: int, offset: int) -> str:
        if failures_by_offset.get(offset, 0) > 0:
            failures_by_offset[offset] -= 1
            raise (
                TimeoutError("no answer")
                if failures_by_offset[offset] % 2
                else HTTPError("", 503, "busy", None, None)
            )
        return "sensor_id,note\n" + "".join(
            f'{n},"line\n{n}"\n' for n in range(offset, min(offset + limit, total))
        )

    return fetch_page


def test_every_record_is_either_accepted_or_rejected(spark, area):
    body = '\nnote,extra,sensor_id,note\r\n"a,\n""b""",x,12.0,second\n\nshort\n6" pole,,oops,\n,,3,"open\n4,,,\n'
    fetch_log = [
        fetch(1, 0, "sensor_id\n99\n"),
        fetch(2, 0, body),
        fetch(3, 0, "Busy", http_status=503),
        fetch(4, 2, None),
    ]
    loaded_df = load_pages(make_df(spark, fetch_log, FETCH), NOTES_SCHEMA, area, "raw")
    assert sorted(collect_tuples(loaded_df, "record_no", "sensor_id", "note")) == [
        (1, 12, 'a,\n"b"'),
        (3, None, '6" pole'),
    ]
    assert sorted(collect_tuples(area.read("raw_rejected"))) == [
        (1, 0, 2, 2, "field_count", "short"),
        (1, 0, 2, 4, "open_quote", ',,3,"open\n4,,,\n'),
    ]


def test_sensor_records_round_trip_through_csv_pages(spark, area):
    sensors = [
        sensor(1, note='a\r\n"b", \\c\t '),
        sensor(2**63 - 1, None, None, sensor_description=" Zoë "),
    ]
    fetch_log_df = make_df(
        spark, [fetch(1, 0, make_csv_page(sensors, sorted(SENSOR.names)))], FETCH
    )
    loaded_df = (
        load_pages(fetch_log_df, SENSOR, area, "raw")
        .orderBy("record_no")
        .select(*SENSOR.names)
    )
    assert [row.asDict() for row in loaded_df.collect()] == sensors
