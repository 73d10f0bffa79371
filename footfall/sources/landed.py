"""Readers for the landed input tables: one Parquet file or folder per table, named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from footfall.schemas import LANDED_TABLES, require_columns


def read_landed(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a landed table with its declared schema. No files are opened until an action runs."""
    return spark.read.schema(LANDED_TABLES[table]).parquet(landed_path(data_dir, table))


def check_landed(spark: SparkSession, data_dir: str, table: str) -> None:
    """Raise a ``SchemaError`` unless the stored table has the declared columns and types."""
    require_columns(
        spark.read.parquet(landed_path(data_dir, table)).schema, LANDED_TABLES[table]
    )


def landed_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"
