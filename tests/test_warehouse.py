"""Tests for the JDBC and SQLite warehouses. JDBC tests use Derby, which ships with Spark and runs in-process."""

import math
import sqlite3
from contextlib import closing
from uuid import uuid4

import pytest
from pyspark.sql.functions import col, current_date, raise_error, when
from footfall.schemas import SENSOR, SchemaError
from footfall.sources.jdbc_warehouse import JdbcWarehouse
from footfall.sources.sqlite_warehouse import SqliteWarehouse
from tests.building import EDGE_CASE_TEXTS, make_df, sensor, collect_tuples


@pytest.fixture
def derby(spark, tmp_path) -> JdbcWarehouse:
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return JdbcWarehouse(
        spark, f"jdbc:derby:memory:{tmp_path}/{uuid4().hex};create=true", connections=3
    )


@pytest.fixture
def sqlite(spark, tmp_path) -> SqliteWarehouse:
    return SqliteWarehouse(spark, str(tmp_path / "warehouse.db"))


@pytest.fixture(params=["derby", "sqlite"])
def warehouse(request):
    return request.getfixturevalue(request.param)


def numbers(warehouse) -> list[int]:
    return sorted(number for (number,) in collect_tuples(warehouse.read("numbers")))


def test_round_trip_preserves_nulls_large_ids_and_long_text(spark, warehouse):
    rows = [
        sensor(2**62 + n, note=text)
        for n, text in enumerate([*EDGE_CASE_TEXTS, None, "", "007", "x" * 50_000])
    ]
    warehouse.write(
        "sensor", make_df(spark, [*rows, sensor(1, latitude=math.nan)], SENSOR)
    )
    stored_df = warehouse.read("sensor")
    missing_latitude_row, *other_rows = stored_df.orderBy("sensor_id").collect()
    assert [row.asDict() for row in other_rows] == rows
    assert (missing_latitude_row.latitude, stored_df.schema.simpleString()) == (
        None,
        SENSOR.simpleString(),
    )
    assert stored_df.rdd.getNumPartitions() > 1


def test_write_modes(spark, warehouse):
    warehouse.write("numbers", spark.range(2), "append")
    with pytest.raises(Exception, match="already exists"):
        warehouse.write("numbers", spark.range(9))
    warehouse.write("numbers", spark.range(3), "append")
    assert numbers(warehouse) == [0, 0, 1, 1, 2]
    warehouse.write("numbers", spark.range(0), "replace")
    assert numbers(warehouse) == []


def test_jdbc_query_runs_native_sql(spark, derby):
    derby.write("numbers", spark.range(5))
    assert collect_tuples(derby.query('SELECT SUM("id") total FROM numbers')) == [(10,)]


def test_jdbc_detects_duplicate_task_commits(spark, derby, monkeypatch):
    original_fill = derby._fill
    duplicate_counts = [1, 0, 1, 1]
    monkeypatch.setattr(
        derby,
        "_fill",
        lambda name, df: original_fill(
            name, df.union(df.limit(duplicate_counts.pop(0)))
        ),
    )
    derby.write("numbers", spark.range(3))
    assert numbers(derby) == [0, 1, 2]
    with pytest.raises(RuntimeError, match="holds 4 rows instead of 3"):
        derby.write("numbers", spark.range(3), "append")
    assert numbers(derby) == [0, 1, 2]


def test_jdbc_replace_preserves_table_on_failure_and_can_read_from_target(spark, derby):
    derby.write("numbers", spark.range(4))
    with pytest.raises(Exception, match="on purpose"):
        derby.write(
            "numbers",
            spark.range(2).select(raise_error("on purpose").cast("long").alias("id")),
            "replace",
        )
    derby.write("numbers", derby.read("numbers").filter("id > 1"), "replace")
    assert numbers(derby) == [2, 3]
    assert collect_tuples(
        derby.query("SELECT tablename FROM sys.systables WHERE tabletype = 'T'")
    ) == [("NUMBERS",)]


def test_sqlite_discards_rows_from_lost_task_attempts(spark, sqlite, monkeypatch):
    original_load = sqlite._load

    def load_after_lost_attempts(df, staging_table):
        original_load(df, staging_table).collect()
        return original_load(df, staging_table)

    monkeypatch.setattr(sqlite, "_load", load_after_lost_attempts)
    sqlite.write("numbers", spark.range(120_000))
    assert numbers(sqlite) == list(range(120_000))


def test_failed_sqlite_write_leaves_database_unchanged(spark, sqlite, tmp_path):
    sqlite.write("numbers", spark.range(2))
    with pytest.raises(SchemaError):
        sqlite.write("numbers", spark.range(1).select(current_date()), "replace")
    with pytest.raises(Exception, match="on purpose"):
        failing_col = when(col("id") < 15_000, col("id")).otherwise(
            raise_error("on purpose")
        )
        sqlite.write(
            "numbers",
            spark.range(20_000, numPartitions=1).select(failing_col.alias("id")),
            "replace",
        )
    assert numbers(sqlite) == [0, 1]
    with closing(sqlite3.connect(tmp_path / "warehouse.db")) as connection:
        assert connection.execute("SELECT name FROM sqlite_master").fetchall() == [
            ("numbers",)
        ]
