"""Staging area: named Parquet tables under one root directory, queryable with SQL."""

from __future__ import annotations

import hashlib
import json
import re
import secrets
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from threading import Lock
from typing import Any, Literal
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from footfall.schemas import require_columns
from footfall.session import run_concurrently
from footfall.sources.merge_table import MergeTable
from footfall.sources.paths import SharedPath
from footfall.sources.scratch import COMPACT_PARQUET_OPTIONS, create_scratch_folder

WriteMode = Literal["fail", "replace", "append"]

_SAVE_MODES = {"fail": "errorifexists", "replace": "overwrite", "append": "append"}
_LAYOUT_FILE = "_layout.json"
# Markers left in a table directory by a completed batch write, a streaming file sink and a merge, respectively.
_TABLE_MARKERS = ("_SUCCESS", "_spark_metadata", "journal")
# Directories for the in-progress, fully written and superseded versions of a table being replaced.
_DRAFTS = "_drafts"
_READY = "_ready"
_REPLACED = "_replaced"
_TABLE_NAME = re.compile(r"[a-z][a-z0-9_]*")
# Temp view names are session-wide, so only one staging area at a time may register views and resolve its query.
_VIEW_NAME_LOCK = Lock()


class TableExistsError(ValueError):
    """Raised when a write in ``fail`` mode targets an existing table."""


def to_save_mode(mode: WriteMode) -> str:
    """Convert a write mode to the equivalent Spark save mode."""
    if mode not in _SAVE_MODES:
        raise ValueError(f"mode must be one of {', '.join(_SAVE_MODES)}, not {mode!r}")
    return _SAVE_MODES[mode]


def table_name(name: str) -> str:
    """Validate and lowercase a table name. Only plain SQL identifiers are allowed, which prevents path traversal."""
    if not _TABLE_NAME.fullmatch(name.lower()):
        raise ValueError(
            f"{name!r} is not a table name: use letters, digits and underscores"
        )
    return name.lower()


def reduce_output_partitions(df: DataFrame) -> DataFrame:
    """Rebalance a heavily filtered DataFrame to avoid writing one small file per task."""
    return df.hint("rebalance")


def contains_table(path: SharedPath) -> bool:
    """Return whether the directory contains a readable table."""
    return any((path / marker).exists() for marker in _TABLE_MARKERS)


def require_table_or_empty_folder(path: SharedPath) -> None:
    """Raise unless the directory is missing, empty, or a complete or partial table. This protects unrelated files."""
    if not contains_table(path) and not all(
        name.startswith("part-") or "=" in name for name in path.names()
    ):
        raise FileExistsError(f"{path} holds files that are not part of a table")


class StagingArea:
    """A collection of tables stored as ``<root>/<name>``. The root defaults to a scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = SharedPath(spark, root) if root else create_scratch_folder(spark)

    def path(self, name: str) -> SharedPath:
        """Return the table's directory, first completing any pending swap that has already moved the old version."""
        table_path = self.root / table_name(name)
        ready_path = self.root / _READY / table_name(name)
        if ready_path.exists() and not table_path.exists():
            ready_path.move_to(table_path)
        return table_path

    def inner(self, name: str) -> StagingArea:
        """Return a nested staging area for a group of related tables."""
        return StagingArea(self.spark, str(self.path(name)))

    def merge_table(
        self, name: str, schema: StructType | str, part_of: Column | None = None
    ) -> MergeTable:
        """Return a table in this area that is updated by merges instead of by ``write``."""
        return MergeTable(self.path(name), schema, part_of)

    def is_complete(self, name: str) -> bool:
        """Return whether the table was created by a ``write`` that completed successfully."""
        return (self.path(name) / "_SUCCESS").exists()

    def holds(self, name: str) -> bool:
        """Return whether the table is readable, regardless of how it was written."""
        return contains_table(self.path(name))

    def tables(self) -> list[str]:
        """List the names of all readable tables."""
        names = sorted({*self.root.names(), *(self.root / _READY).names()})
        return [
            name for name in names if _TABLE_NAME.fullmatch(name) and self.holds(name)
        ]

    def version(self, name: str) -> str:
        """Return a token that changes with the table's data: its last batch name, or else a hash of its file names."""
        merge_table = MergeTable.at(self.path(name))
        if batch := merge_table and merge_table.last_batch():
            return batch
        file_names = sorted(
            file.rpartition("/")[2] for file in self.read(name).inputFiles()
        )
        return hashlib.sha256(" ".join(file_names).encode()).hexdigest()

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table, selecting only the columns in ``schema`` if one is given."""
        path = self.path(name)
        if merge_table := MergeTable.at(path):
            df = merge_table.read()
        else:
            schema = schema or self._layout(name)[0]
            df = self.spark.read.schema(schema).parquet(str(path))
        return df.select(*(schema or df.schema).names)

    def write(
        self,
        name: str,
        df: DataFrame,
        mode: WriteMode = "fail",
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write ``df`` and return the stored table. A missing table is created in any mode.

        If the table exists, ``fail`` raises ``TableExistsError`` and changes nothing. ``replace`` swaps in the new data
        and schema only after they are written, so ``df`` may be derived from the table itself. ``append`` keeps the
        table's schema and partitioning and matches columns by name: those missing from ``df`` are filled with null,
        and unknown columns or mismatched types raise ``SchemaError``.

        ``partition_by`` writes one directory per value of those columns, which enables partition pruning. It costs
        a shuffle, and empty strings in partition columns are stored as null.
        """
        to_save_mode(mode)
        path = self.path(name)
        if not path.exists():
            _append_files(path, df, partition_by)
        elif mode == "fail":
            raise TableExistsError(f"table {name} already exists in {self.root}")
        elif mode == "append" and contains_table(path):
            if not self.is_complete(name):
                raise ValueError(
                    f"table {name} is kept by a stream or by merges and cannot be appended to"
                )
            schema, partition_by = self._layout(name)
            require_columns(schema, df.schema)
            df = (
                self.read(name, schema)
                .limit(0)
                .unionByName(df, allowMissingColumns=True)
            )
            _append_files(path, df, partition_by)
        else:
            with self.replacing(name) as draft_area:
                _append_files(draft_area.path(name), df, partition_by)
        return self.read(name, df.schema)

    @contextmanager
    def replacing(self, name: str) -> Iterator[StagingArea]:
        """Yield an empty staging area in which to build the table's next version, under the same name.

        The new version is swapped in by renaming directories, and only if the block succeeds. The previous version
        is archived rather than deleted; see ``unused_folders``.
        """
        name = table_name(name)
        require_table_or_empty_folder(self.path(name))
        draft_area = StagingArea(self.spark, str(self.root / _DRAFTS / uuid4().hex))
        ready_path = self.root / _READY / name
        try:
            yield draft_area
            self._set_aside(ready_path, name)
            draft_area.path(name).move_to(ready_path)
        finally:
            draft_area.root.remove_own()
        self._set_aside(self.root / name, name)
        self.path(name)

    def unused_folders(self) -> list[str]:
        """List directories left by replaced tables, replaced partitions and incomplete writes, including nested areas.

        No table references them, so they are safe to delete while no job is running.
        """
        unused = [
            str(self.root / kind / name)
            for kind in (_DRAFTS, _REPLACED)
            for name in (self.root / kind).names()
        ]
        for name in filter(_TABLE_NAME.fullmatch, self.root.names()):
            if merge_table := MergeTable.at(self.path(name)):
                unused += merge_table.unused_folders()
            elif self.path(name).is_folder() and not self.holds(name):
                unused += self.inner(name).unused_folders()
        return unused

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Replace several tables concurrently and return the stored tables by name."""
        stored_dfs = run_concurrently(
            self.spark, lambda name: self.write(name, tables[name], "replace"), tables
        )
        return dict(zip(tables, stored_dfs))

    def sql(
        self, query: str, parameters: dict[str, Any] | list | None = None
    ) -> DataFrame:
        """Run a Spark SQL query with every staged table registered as a temporary view of the same name.

        Values for ``:name`` or ``?`` markers are bound as parameters, so they need no quoting.
        """
        with _VIEW_NAME_LOCK:
            for name in self.tables():
                self.read(name).createOrReplaceTempView(name)
            return self.spark.sql(query, args=parameters)

    def _set_aside(self, path: SharedPath, name: str) -> None:
        if path.exists():
            path.move_to(self.root / _REPLACED / f"{name}-{uuid4().hex}")

    def _layout(self, name: str) -> tuple[StructType, list[str]]:
        """Return the schema and partition columns. Without the layout file, Spark infers partition column types."""
        layout_file = self.path(name) / _LAYOUT_FILE
        if not layout_file.exists():
            return self.spark.read.parquet(str(self.path(name))).schema, []
        layout = json.loads(layout_file.read_text())
        return StructType.fromJson(layout["schema"]), layout["partition_by"]


def _append_files(path: SharedPath, df: DataFrame, partition_by: Sequence[str]) -> None:
    output_df = df.hint("rebalance", *partition_by) if partition_by else df
    # With the default attempt ID, an append would also commit task output left behind by a killed job.
    writer = output_df.write.mode("append").option(
        "mapreduce.job.application.attempt.id", secrets.randbits(31)
    )
    writer.options(**COMPACT_PARQUET_OPTIONS).partitionBy(*partition_by).parquet(
        str(path)
    )
    if not (path / _LAYOUT_FILE).exists():
        layout = {"schema": df.schema.jsonValue(), "partition_by": list(partition_by)}
        (path / _LAYOUT_FILE).create(json.dumps(layout))
