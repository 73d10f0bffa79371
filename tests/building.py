"""Helpers for building test rows and small landed tables."""

import csv
import io
from collections.abc import Iterable, Sequence
from datetime import datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.schemas import LANDED_TABLES

STRAY_CHARACTERS = "\n,  \n"
EDGE_CASE_TEXTS = [
    'a "b", c',
    "back\\slash\\",
    '\\"',
    " padded ",
    "line\nfeed",
    "cr\r, \r\n",
    "#1",
    "Zoë \U0001f6b6",
]

_record_ids = count(3_000_000_000, 100)


def make_reading(
    sensor_id: int | None,
    timestamp: str | datetime,
    hourly_counts: int | None,
    **overrides,
) -> dict:
    """Build a record with a unique ID and calendar columns derived from ``timestamp``, unless overridden."""
    event_time = (
        datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    )
    return {
        "record_id": next(_record_ids),
        "date_time": event_time.isoformat(timespec="milliseconds"),
        "year": event_time.year,
        "month": event_time.strftime("%B"),
        "mdate": event_time.day,
        "day": event_time.strftime("%A"),
        "time": event_time.hour,
        "sensor_id": sensor_id,
        "sensor_name": f"Dev{sensor_id}",
        "hourly_counts": hourly_counts,
    } | overrides


def sensor(
    sensor_id: int,
    latitude: float | None = -42.5,
    longitude: float | None = 155.5,
    **overrides,
) -> dict:
    """Build a raw row of the sensor table."""
    return {
        "sensor_id": sensor_id,
        "sensor_description": f"Site {sensor_id}",
        "sensor_name": f"Dev{sensor_id}",
        "installation_date": "2018-01-01T00:00:00.000",
        "status": "A",
        "note": None,
        "direction_1": "South",
        "direction_2": "North",
        "latitude": latitude,
        "longitude": longitude,
        "location": f"{STRAY_CHARACTERS}({latitude}, {longitude})",
    } | overrides


def make_delivery(
    delivery_id: int, received_at: str, record: dict, **overrides
) -> dict:
    return (
        {"delivery_id": delivery_id, "received_at": datetime.fromisoformat(received_at)}
        | record
        | overrides
    )


def fetch(fetch_id: int, page_offset: int, body: str | None, **overrides) -> dict:
    return {
        "fetch_id": fetch_id,
        "feed_id": 1,
        "page_offset": page_offset,
        "page_limit": 2,
        "fetched_at": datetime(2022, 11, 15),
        "http_status": 200,
        "body": body,
    } | overrides


def make_csv_page(rows: Iterable[dict], columns: Sequence[str], **dialect) -> str:
    buffer = io.StringIO()
    writer = csv.DictWriter(
        buffer, columns, extrasaction="ignore", **{"lineterminator": "\n", **dialect}
    )
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue()


def make_df(spark: SparkSession, rows: Iterable[dict], schema: StructType) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as plain tuples in row order, optionally selecting only ``columns``."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def write_landed(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all landed tables to ``data_dir``. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in LANDED_TABLES.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def _to_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
