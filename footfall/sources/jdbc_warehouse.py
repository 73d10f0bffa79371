"""Warehouse backend for SQL databases accessed over JDBC."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from footfall.functions.arithmetic import finite_or_null
from footfall.sources.staging import (
    TableExistsError,
    WriteMode,
    to_save_mode,
    table_name,
)

_FLOATS = ("float", "double")
_LOAD_ATTEMPTS = 2
_RENAME_TEMPLATES = {
    "db2": "RENAME TABLE {} TO {}",
    "derby": "RENAME TABLE {} TO {}",
    "sqlserver": "EXEC sp_rename {}, {}",
}


class JdbcWarehouse:
    """A JDBC warehouse. ``options`` are Spark JDBC options (e.g. ``user``); ``connections`` is the maximum per job."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        connections: int = 32,
    ):
        self._spark = spark
        self._options = {"fetchsize": "10000", **(options or {}), "url": url}
        self._connections = connections
        self._dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url)

    def write(self, name: str, df: DataFrame, mode: WriteMode = "fail") -> None:
        """Write ``df`` to a table created from its schema. NaN and infinity are not standard SQL and become null.

        Tasks write to a staging table. Once it is fully loaded, a single transaction renames it (or copies its rows
        when appending), so a failed write leaves the target table unchanged.
        """
        name = table_name(name)
        staging_table = f"loading_{uuid4().hex[:16]}"
        exists = self._exists(name)
        if to_save_mode(mode) == to_save_mode("fail") and exists:
            raise TableExistsError(f"table {name} already exists")
        df = df.withColumns(
            {
                column: finite_or_null(df[column])
                for column, dtype in df.dtypes
                if dtype in _FLOATS
            }
        )
        try:
            self._load(staging_table, df)
            if exists and mode == "append":
                columns = ", ".join(map(self._dialect.quoteIdentifier, df.columns))
                self._execute(
                    f"INSERT INTO {name} ({columns}) SELECT {columns} FROM {staging_table}"
                )
            else:
                self._execute(
                    *[f"DROP TABLE {name}"] * exists,
                    self._renaming(staging_table, name),
                )
        finally:
            if self._exists(staging_table):
                self._execute(f"DROP TABLE {staging_table}")

    def read(self, name: str, columns: Sequence[str] | None = None) -> DataFrame:
        """Read a table or selected columns in parallel, range-partitioned on the table's first integer column."""
        reader = self._spark.read.format("jdbc").options(
            **self._options, dbtable=table_name(name)
        )
        key = next(
            (
                column
                for column, dtype in reader.load().dtypes
                if dtype in ("int", "bigint")
            ),
            None,
        )
        if key and self._connections > 1:
            quoted_key = self._dialect.quoteIdentifier(key)
            low, high = self.query(
                f"SELECT MIN({quoted_key}) lowest, MAX({quoted_key}) highest FROM {name}"
            ).first()
            if low is not None:
                reader.options(
                    partitionColumn=key,
                    lowerBound=low,
                    upperBound=high,
                    numPartitions=self._connections,
                )
        return reader.load().select(*(columns or ["*"]))

    def query(self, sql: str) -> DataFrame:
        """Push down a query written in the database's SQL dialect and return the result."""
        return (
            self._spark.read.format("jdbc").options(**self._options, query=sql).load()
        )

    def _load(self, staging_table: str, df: DataFrame) -> None:
        """Load the staging table, retrying on a row count mismatch. If an executor is lost just after a task commits,
        Spark reruns the task and inserts duplicate rows."""
        expected_count = df.count()
        for _ in range(_LOAD_ATTEMPTS):
            self._fill(staging_table, df)
            actual_count = self.query(
                f"SELECT COUNT(*) row_count FROM {staging_table}"
            ).first()[0]
            if actual_count == expected_count:
                return
        raise RuntimeError(
            f"the loading table holds {actual_count} rows instead of {expected_count}"
        )

    def _fill(self, staging_table: str, df: DataFrame) -> None:
        writer = df.write.format("jdbc").options(
            **self._options, numPartitions=self._connections
        )
        writer.save(dbtable=staging_table, mode="overwrite")

    def _renaming(self, old_name: str, new_name: str) -> str:
        """Build the table rename statement. Spark's dialects would quote the names, making them case-sensitive."""
        subprotocol = self._options["url"].split(":")[1].lower()
        return _RENAME_TEMPLATES.get(subprotocol, "ALTER TABLE {} RENAME TO {}").format(
            old_name, new_name
        )

    def _exists(self, name: str) -> bool:
        with self._connection(name) as (connection, options):
            return self._jdbc().JdbcUtils.tableExists(connection, options)

    def _execute(self, *statements: str) -> None:
        """Execute the statements in a single transaction."""
        with self._connection("none") as (connection, _):
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            finally:
                connection.rollback()

    @contextmanager
    def _connection(self, table: str) -> Iterator[tuple[JavaObject, JavaObject]]:
        """Yield a connection from Spark's connection factory, along with the JDBC options for ``table``."""
        settings = self._spark._jvm.PythonUtils.toScalaMap(
            {**self._options, "dbtable": table}
        )
        options = self._jdbc().JdbcOptionsInWrite(settings)
        with closing(
            self._dialect.createConnectionFactory(options).apply(-1)
        ) as connection:
            yield connection, options

    def _jdbc(self):
        return self._spark._jvm.org.apache.spark.sql.execution.datasources.jdbc
