"""SQLite warehouse backend. It needs no server and can be queried with standard SQL tools."""

import sqlite3
from collections.abc import Iterator, Sequence
from contextlib import closing
from functools import partial
from urllib.parse import urlparse
from uuid import uuid4

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from footfall.schemas import SchemaError
from footfall.sources.staging import (
    TableExistsError,
    WriteMode,
    to_save_mode,
    table_name,
)

_SQL_TYPES = {
    IntegerType(): "INT",
    LongType(): "INTEGER",
    DoubleType(): "REAL",
    StringType(): "TEXT",
}
_SPARK_TYPES = {sql_type: spark_type for spark_type, sql_type in _SQL_TYPES.items()}
_LOCK_TIMEOUT_SECONDS = 3600
_ROWS_PER_READ = 50_000


class SqliteWarehouse:
    """A warehouse backed by a SQLite file, which all executors must be able to open and lock.

    Writes are serialized, so it suits summaries and modest fact tables; use ``JdbcWarehouse`` for larger data.
    """

    def __init__(self, spark: SparkSession, path: str):
        parsed_url = urlparse(str(path))
        if parsed_url.scheme not in ("", "file"):
            raise ValueError(
                f"SQLite needs a mounted folder, not {path}; use a JdbcWarehouse instead"
            )
        self._spark = spark
        self._connect = partial(
            sqlite3.connect,
            parsed_url.path,
            timeout=_LOCK_TIMEOUT_SECONDS,
            isolation_level=None,
        )

    def write(self, name: str, df: DataFrame, mode: WriteMode = "fail") -> None:
        """Atomically write ``df`` to a table created from its schema.

        Tasks write to a staging table and log the rowid ranges inserted by each attempt. Rows from failed or abandoned
        attempts are deleted, so executor loss causes neither missing nor duplicate rows.
        """
        table = _quote_identifier(table_name(name))
        staging_table = f"loading_{uuid4().hex}"
        overwrite = to_save_mode(mode) == "overwrite"
        with closing(self._connect()) as conn:
            exists = bool(_declared_columns(conn, name))
            if exists and mode == "fail":
                raise TableExistsError(f"table {name} already exists")
            conn.execute(f"CREATE TABLE {staging_table} ({_schema_to_ddl(df.schema)})")
            conn.execute(
                f"CREATE TABLE {staging_table}_log (attempt INTEGER, first_row INTEGER, last_row INTEGER)"
            )
            try:
                successful_attempts = {
                    attempt_id
                    for (attempt_id,) in self._load(df, staging_table).collect()
                }
                with conn:
                    conn.execute("BEGIN IMMEDIATE")
                    for attempt_id, *rowid_range in conn.execute(
                        f"SELECT * FROM {staging_table}_log"
                    ).fetchall():
                        if attempt_id not in successful_attempts:
                            conn.execute(
                                f"DELETE FROM {staging_table} WHERE rowid BETWEEN ? AND ?",
                                rowid_range,
                            )
                    if exists and not overwrite:
                        columns = ", ".join(map(_quote_identifier, df.columns))
                        conn.execute(
                            f"INSERT INTO {table} ({columns}) SELECT * FROM {staging_table}"
                        )
                    else:
                        conn.execute(f"DROP TABLE IF EXISTS {table}")
                        conn.execute(f"ALTER TABLE {staging_table} RENAME TO {table}")
            finally:
                conn.executescript(
                    f"DROP TABLE IF EXISTS {staging_table}; DROP TABLE {staging_table}_log"
                )

    def read(self, name: str, columns: Sequence[str] | None = None) -> DataFrame:
        """Read a table or selected columns in parallel, partitioned by rowid range."""
        connect = self._connect
        table = _quote_identifier(table_name(name))
        with closing(connect()) as conn:
            (max_rowid,) = conn.execute(
                f"SELECT ifnull(max(rowid), 0) FROM {table}"
            ).fetchone()
            sql_types = _declared_columns(conn, name)
        schema = StructType(
            [
                StructField(column, _SPARK_TYPES[sql_types[column]])
                for column in columns or sql_types
            ]
        )
        query = f"SELECT {', '.join(map(_quote_identifier, schema.names))} FROM {table} WHERE rowid >= ? AND rowid < ?"
        row_type = pa.struct(to_arrow_schema(schema))

        def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            with closing(connect()) as conn:
                for start in (
                    start for batch in batches for start in batch["id"].to_pylist()
                ):
                    rows = conn.execute(
                        query, (start, start + _ROWS_PER_READ)
                    ).fetchall()
                    yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

        return self._spark.range(1, max_rowid + 1, _ROWS_PER_READ).mapInArrow(
            read_ranges, schema
        )

    def _load(self, df: DataFrame, staging_table: str) -> DataFrame:
        """Return a DataFrame that, when evaluated, loads the staging table and yields successful task attempt IDs."""
        connect = self._connect
        ddl = _schema_to_ddl(df.schema)
        placeholders = ", ".join("?" * len(df.columns))

        def insert_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            attempt_id = TaskContext.get().taskAttemptId()
            with closing(connect()) as conn:
                # Buffer rows in a task-local temp table, so the database file is locked only while they are copied.
                conn.executescript(
                    f"PRAGMA temp_store = MEMORY; CREATE TEMP TABLE batch ({ddl})"
                )
                for batch in batches:
                    values = zip(
                        *[
                            column.to_pandas(integer_object_nulls=True).tolist()
                            for column in batch.columns
                        ]
                    )
                    with conn:
                        conn.execute("BEGIN")
                        conn.executemany(
                            f"INSERT INTO temp.batch VALUES ({placeholders})", values
                        )
                    with conn:
                        conn.execute("BEGIN IMMEDIATE")
                        last_rowid = conn.execute(
                            f"INSERT INTO {staging_table} SELECT * FROM temp.batch"
                        ).lastrowid
                        log_entry = (
                            attempt_id,
                            last_rowid - batch.num_rows + 1,
                            last_rowid,
                        )
                        conn.execute(
                            f"INSERT INTO {staging_table}_log VALUES (?, ?, ?)",
                            log_entry,
                        )
                        conn.execute("DELETE FROM temp.batch")
            yield pa.record_batch({"attempt": [attempt_id]})

        return df.mapInArrow(insert_batches, "attempt long")


def _declared_columns(conn: sqlite3.Connection, name: str) -> dict[str, str]:
    return dict(conn.execute("SELECT name, type FROM pragma_table_info(?)", (name,)))


def _schema_to_ddl(schema: StructType) -> str:
    if unsupported := [
        field.name for field in schema if field.dataType not in _SQL_TYPES
    ]:
        raise SchemaError(
            f"SQLite holds integers, doubles and text; cast {', '.join(unsupported)} first"
        )
    return ", ".join(
        f"{_quote_identifier(field.name)} {_SQL_TYPES[field.dataType]}"
        for field in schema
    )


def _quote_identifier(identifier: str) -> str:
    return '"' + identifier.replace('"', '""') + '"'
