"""Edge-case tables for a small sensor network. All data, including the malformed text, is synthetic."""

import csv
import math
import random
from datetime import date, datetime, timedelta

from footfall.schemas import RECORD, SENSOR
from tests.building import (
    STRAY_CHARACTERS,
    make_csv_page,
    make_delivery,
    fetch,
    make_reading,
    sensor,
)

BIG_ID = 2**53 + 1

# Start dates of windows around lockdown boundaries, a daylight saving transition, a year boundary and a leap day.
_FIRST_DAYS = "2019-10-05 2019-12-30 2020-02-28 2020-03-29 2020-10-03 2021-07-15 2021-10-20 2022-06-29".split()

_EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "2020",
    "2020-04-01",
    "2020-4-1T08:00:00.000",
    "2020-02-30T08:00:00.000",
    "2020-05-12T24:00:00.000",
    "2020-05-12T08:30:00.000",
    "2020-05-12T08:00:00.000\n",
    "2020-05-12T08:00:00.000Z",
    "2020-05-12 08:00",
    "2020-06-15T08:00:00.000",
    "2021-10-21é",
    " 2020-05-12T08:00:00.000",
    "12/05/2020 08:00",
    "2022-06-30x",
]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    sensors = _sensors()
    readings = _make_readings(rng)
    return {
        "hourly_readings": readings,
        "sensor_locations": sensors,
        "reading_updates": _make_updates(rng, readings),
        "sensor_snapshots": _make_snapshots(rng, sensors),
        "count_pages": _make_pages(
            rng.sample(readings, 400), RECORD.names, page_limit=50
        ),
        "sensor_pages": _make_pages(
            [*sensors, sensors[0], sensor(None)], SENSOR.names, page_limit=3
        ),
        "period_ranges": _make_ranges(),
    }


def _sensors() -> list[dict]:
    return [
        sensor(1, -42.5, 155.5, note="Replaced by sensor 2"),
        sensor(
            2,
            -42.5012,
            155.5,
            note="Lens cleaned.\nReplaced by sensor 003, then Replaced by sensor 1",
        ),
        sensor(
            3,
            -42.5026,
            155.5003,
            status="R",
            installation_date="2020-03-30T00:00:00.000",
        ),
        sensor(
            4,
            -42.5,
            155.5,
            status="a ",
            direction_1=None,
            direction_2=None,
            note="Replaced by sensor 77",
        ),
        sensor(
            5,
            None,
            None,
            location=None,
            status=None,
            sensor_description=None,
            note="Replaced by sensor 5",
        ),
        sensor(
            6, 155.5, -42.5, installation_date="unknown", note="Replaced by sensor 7"
        ),
        sensor(7, math.nan, math.inf, location="(1)", note="Replaced by sensor 8"),
        sensor(
            8,
            0.0,
            0.0,
            location="(0.0, 0.0)",
            note="Replaced by sensor 7",
            direction_2=None,
        ),
        sensor(
            9,
            -0.0,
            0.0,
            sensor_description=' Café "Zoë", back\\slash\t\U0001f6b6 ',
            note="x" * 40_000,
        ),
        sensor(
            10,
            12.0,
            179.9995,
            location=f"{STRAY_CHARACTERS}(12, 179.9995)\n",
            note="replaced by sensor 1",
        ),
        sensor(
            11,
            12.0,
            -179.9996,
            location="\U0001f6b6bcde(12.0000005, -179.9996)",
            sensor_name="",
        ),
        sensor(
            12,
            89.9995,
            10.0,
            location=f"{STRAY_CHARACTERS}(89.9, 10.0)",
            note="Replaced by sensor " + "9" * 25,
        ),
        sensor(13, 89.9996, -170.0, installation_date=None, note="a\r\nb\rc"),
        sensor(
            -14,
            -46.0,
            160.0,
            sensor_description="#1",
            note=f"Replaced by sensor {BIG_ID}",
        ),
        sensor(
            BIG_ID,
            -42.5041,
            155.5,
            direction_1="East",
            direction_2="West",
            note="Replaced by sensor 1",
        ),
    ]


def _make_readings(rng: random.Random) -> list[dict]:
    count_generators = {
        1: lambda hour: 10 * hour.hour + rng.randrange(5),
        2: lambda hour: rng.choice([40 + hour.hour] * 30 + [9000, -1, None]),
        3: lambda hour: 255 if hour.day % 2 else rng.randrange(90),
        4: lambda hour: 0,
        5: lambda hour: None,
        8: lambda hour: 0,
        99: lambda hour: 700,
        BIG_ID: lambda hour: rng.randrange(3),
    }
    hours = [
        datetime.fromisoformat(day) + timedelta(hours=offset)
        for day in _FIRST_DAYS
        for offset in range(80)
    ]
    rows = [
        make_reading(sensor_id, hour, generate_count(hour))
        for hour in hours
        for sensor_id, generate_count in count_generators.items()
        if rng.random() < (0.93 if sensor_id < 5 else 0.2)
    ]
    rows += [
        make_reading(1, hours[0], 7, date_time=text) for text in _EDGE_CASE_TIMESTAMPS
    ]
    rows += [
        make_reading(2, hours[5], 7, day=day, month="oct", time=24)
        for day in ("sunday", "Sunday ", "SUN", "")
    ]
    for column in RECORD.names[1:]:
        rows += [
            make_reading(rng.choice([1, 2, 3]), rng.choice(hours), 12) | {column: None}
            for _ in range(4)
        ]
    rows += [
        make_reading(6, hours[0], count, sensor_name=name)
        for count, name in [(5, "a"), (5, "A"), (5, None)]
    ]
    rows += [make_reading(6, hours[1], count) for count in (None, None)] + [
        make_reading(6, hours[2], n) for n in (None, 1)
    ]
    rows.append(dict.fromkeys(RECORD.names) | {"record_id": 1})
    rows += rng.sample(rows, 40) + [rows[3]] * 200
    rng.shuffle(rows)
    return rows


def _make_updates(rng: random.Random, readings: list[dict]) -> list[dict]:
    existing = rng.sample(readings, 30)
    late_arriving = [
        record | {"record_id": record["record_id"] + 1} for record in existing[:5]
    ]
    hours = [
        datetime(2022, 11, 28) + timedelta(hours=rng.randrange(120)) for _ in range(70)
    ]
    new = [
        make_reading(rng.choice([1, 2, None]), hour, rng.randrange(900))
        for hour in hours
    ]
    timestamp_edge_cases = [
        make_reading(1, hours[0], 3, date_time=text) for text in _EDGE_CASE_TIMESTAMPS
    ]
    overrides = [
        {},
        {},
        {"hourly_counts": None},
        {"hourly_counts": 5000},
        {"sensor_id": 3},
    ]
    arrival_times = [
        "2022-11-29T09:00",
        "2022-11-30T23:59",
        "2022-12-01T00:00",
        "2022-12-04T12:00",
    ]
    records = rng.choices(existing + late_arriving + new + timestamp_edge_cases, k=260)
    return [
        make_delivery(
            delivery_id, rng.choice(arrival_times), record, **rng.choice(overrides)
        )
        for delivery_id, record in enumerate(records)
    ]


def _make_snapshots(rng: random.Random, sensors: list[dict]) -> list[dict]:
    overrides = [{}] * 5 + [
        {"status": "I"},
        {"status": None},
        {"latitude": None, "note": ""},
    ]
    overrides += [
        {"location": "12345(1, 2)"},
        {"location": "abcde(1, 2)"},
        dict.fromkeys(SENSOR.names[1:]),
    ]
    snapshot_dates = [
        date(2019, 12, 31),
        date(2020, 2, 15),
        date(2020, 3, 30),
        date(2021, 7, 15),
        date(2022, 1, 15),
    ]
    rows = [
        row | rng.choice(overrides) | {"pulled_on": day}
        for day in snapshot_dates
        for row in sensors
        if rng.random() < 0.8
    ]
    return rows + rng.sample(rows, 10)


def _make_pages(records: list[dict], columns: list[str], page_limit: int) -> list[dict]:
    layouts = [
        (columns, {}),
        (sorted(columns), {"lineterminator": "\r\n"}),
        ([*columns, "export_batch"], {"quoting": csv.QUOTE_ALL}),
        (
            [name for name in columns if name != "sensor_name"],
            {"quoting": csv.QUOTE_ALL, "lineterminator": "\r\n"},
        ),
    ]
    pages = []
    for page_index, offset in enumerate(range(0, len(records) + 1, page_limit)):
        header, dialect = layouts[page_index % len(layouts)]
        pages.append(
            (
                1,
                offset,
                200,
                make_csv_page(records[offset : offset + page_limit], header, **dialect),
            )
        )

    raw_numbers = [
        "12.0",
        "12.5",
        "fault",
        " 7",
        "+7",
        "1e3",
        "-0",
        "007",
        "9" * 19,
        "2147483648",
        "",
    ]
    cast_edge_cases = [
        records[1] | dict.fromkeys(["sensor_id", "time", "latitude"], text)
        for text in raw_numbers
    ]
    full_page = make_csv_page(records[:page_limit], columns)
    valid_line = ",".join(["1"] * len(columns))
    pages += [
        (1, 0, 503, "Service Unavailable"),
        (2, 0, 200, "stale\n1\n"),
        (2, 0, 200, full_page),
        (2, page_limit, None, None),
        (2, 2 * page_limit, 200, make_csv_page(cast_edge_cases, columns)),
        (
            2,
            1,
            200,
            f'\n{",".join(columns)}\n1,2\n\n{valid_line},extra\r\n\r\n{valid_line}\n{valid_line[:-1]}"never closed\n{valid_line}',
        ),
        (3, 0, 200, None),
        (3, -page_limit, 200, ""),
        (4, 0, 429, "Too Many Requests"),
    ]
    return [
        fetch(
            fetch_id,
            offset,
            body,
            feed_id=feed_id,
            http_status=status,
            page_limit=page_limit,
        )
        for fetch_id, (feed_id, offset, status, body) in enumerate(pages)
    ]


def _make_ranges() -> list[dict]:
    ranges = [
        ("works", "20200229", "20200330"),
        ("works", "20200229", "20200330"),
        ("works", "20200330", "20200331"),
        ("works", "20210716", "20210716"),
        ("Works ", "20190101", "20191231"),
        ("everything", "20100101", "99991231"),
        ("quiet", "20190601", "20190602"),
        ("draft", "20201201", "20201012"),
        ("draft", "20200230", "20200401"),
        ("draft", "2020-01-01", "20200401"),
        ("draft", "20200101", None),
        (None, "20200101", "20201231"),
    ]
    return [
        {"range_id": range_id, "period_set": name, "start_key": start, "end_key": end}
        for range_id, (name, start, end) in enumerate(ranges)
    ]
