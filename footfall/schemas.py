"""Schemas of the landed tables. All timestamps are timezone-naive local times."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


RECORD = StructType(
    _fields(
        record_id=LongType(),
        date_time=StringType(),
        year=IntegerType(),
        month=StringType(),
        mdate=IntegerType(),
        day=StringType(),
        time=IntegerType(),
        sensor_id=LongType(),
        sensor_name=StringType(),
        hourly_counts=LongType(),
    )
)

SENSOR = StructType(
    _fields(
        sensor_id=LongType(),
        sensor_description=StringType(),
        sensor_name=StringType(),
        installation_date=StringType(),
        status=StringType(),
        note=StringType(),
        direction_1=StringType(),
        direction_2=StringType(),
        latitude=DoubleType(),
        longitude=DoubleType(),
        location=StringType(),
    )
)

DELIVERY = StructType(
    _fields(delivery_id=LongType(), received_at=TimestampNTZType()) + RECORD.fields
)

SNAPSHOT = StructType(
    SENSOR.fields[:1] + _fields(pulled_on=DateType()) + SENSOR.fields[1:]
)

FETCH = StructType(
    _fields(
        fetch_id=LongType(),
        feed_id=LongType(),
        page_offset=LongType(),
        page_limit=IntegerType(),
        fetched_at=TimestampNTZType(),
        http_status=IntegerType(),
        body=StringType(),
    )
)

PERIOD_RANGE = StructType(
    _fields(
        range_id=LongType(),
        period_set=StringType(),
        start_key=StringType(),
        end_key=StringType(),
    )
)

LANDED_TABLES = {
    "hourly_readings": RECORD,
    "sensor_locations": SENSOR,
    "reading_updates": DELIVERY,
    "sensor_snapshots": SNAPSHOT,
    "count_pages": FETCH,
    "sensor_pages": FETCH,
    "period_ranges": PERIOD_RANGE,
}


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong data type."""


def require_columns(actual: StructType, required: StructType) -> None:
    """Raise a ``SchemaError`` listing any ``required`` columns that are missing or mistyped in ``actual``."""
    errors = []
    for field in required:
        if field.name not in actual.names:
            errors.append(f"{field.name} is missing")
        elif actual[field.name].dataType != field.dataType:
            actual_type = actual[field.name].dataType.simpleString()
            errors.append(
                f"{field.name} is {actual_type}, not {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaError("; ".join(errors))


def only(schema: StructType, *columns: str) -> StructType:
    """Return a schema containing only the given columns."""
    return StructType([schema[column] for column in columns])
