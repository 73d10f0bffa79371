"""Scratch space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from footfall.session import is_single_machine
from footfall.sources.paths import SharedPath

# Parquet options for large numeric tables: the v2 writer delta-encodes increasing IDs.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

_SCOPE: ContextVar[list[SharedPath]] = ContextVar("scratch_scope")


def create_scratch_folder(spark: SparkSession) -> SharedPath:
    """Create a folder shared by all executors. It is deleted when its ``scratch_scope`` or the application exits."""
    folder = SharedPath(spark, _checkpoint_dir(spark)).temporary_folder("footfall")
    _SCOPE.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders this thread created in the block. They must not be read afterwards."""
    created_folders: list[SharedPath] = []
    token = _SCOPE.set(created_folders)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        for folder in created_folders:
            folder.remove_own()


def materialize(df: DataFrame, compact: bool = False) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back, so that it is computed only once.

    This truncates the lineage and tolerates executor loss. It also gives Spark accurate size statistics, so the
    result is broadcast only if it is actually small. Set ``compact`` for large tables of records.
    """
    spark = df.sparkSession
    path = str(create_scratch_folder(spark) / "rows")
    df.write.options(**(COMPACT_PARQUET_OPTIONS if compact else {})).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _checkpoint_dir(spark: SparkSession) -> str:
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not is_single_machine(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.gettempdir()
