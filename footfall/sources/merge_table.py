"""A copy-on-write Parquet table that supports atomic batch merges."""

from collections.abc import Callable, Collection
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_distinct, spark_partition_id
from pyspark.sql.types import StructType

from footfall.session import configured
from footfall.sources.journal import Journal
from footfall.sources.paths import SharedPath
from footfall.sources.scratch import COMPACT_PARQUET_OPTIONS

Combine = Callable[[DataFrame, DataFrame], DataFrame]
Folders = dict[int, list[str]]

_FILES_PER_TASK = 8
_FOLDERS_PER_PART = 64
_FILES_PER_PART = 8
_OPEN_FILES = 64
_SMALL_BUFFER_OPTIONS = {"parquet.block.size": 4 << 20, "parquet.page.size": 256 << 10}


class MergeTable:
    """A table partitioned by ``part_of``, a non-null integer expression derived from the row key.

    Overwriting Parquet in place loses data if the job fails midway. Each write therefore puts the affected partitions
    in a new folder and only then commits their locations to a journal. Commits are atomic for readers, and
    unaffected partitions are neither read nor rewritten.

    Folders written and later replaced by this instance are deleted one commit later, so a long-running stream does
    not accumulate stale copies. Folders from other runs are not deleted; see ``unused_folders``.
    """

    def __init__(
        self,
        folder: SharedPath,
        schema: StructType | str,
        part_of: Column | None = None,
    ):
        self._spark = folder.spark
        self._data = folder / "data"
        self._journal = Journal(folder / "journal")
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._part_of = part_of
        self._written: set[str] = set()

    @classmethod
    def at(cls, folder: SharedPath) -> "MergeTable | None":
        """Open the table in ``folder`` for reading, or return ``None`` if it does not exist."""
        state = Journal(folder / "journal").latest()
        return cls(folder, StructType.fromJson(state["schema"])) if state else None

    def last_batch(self) -> str | None:
        """Return the ID of the last committed batch."""
        return (self._journal.latest() or {}).get("batch")

    def parts(self) -> set[int]:
        """Return the IDs of the partitions that contain data."""
        return set(self._folders())

    def parts_of(self, df: DataFrame) -> set[int]:
        """Return the IDs of the partitions that the rows of ``df`` belong to."""
        if self._part_of is None:
            return {0}
        return {part for (part,) in df.select(self._part_of).distinct().collect()}

    def read(self, parts: Collection[int] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        folders = {
            part: paths
            for part, paths in self._folders().items()
            if parts is None or part in parts
        }
        return self._spark.read.schema(self._schema).parquet(
            *[str(self._data / path) for path in _flatten_folders(folders)]
        )

    def replace(
        self,
        df: DataFrame,
        parts: Collection[int] | None = None,
        batch: str | None = None,
        source: DataFrame | None = None,
    ) -> None:
        """Overwrite the whole table, or only the given partitions, with ``df``.

        Pass ``source`` if ``df`` derives from it without a shuffle, apart from rows range-partitioned by key. The write
        then skips rebalancing, provided that each table partition spans only a few of the source's tasks.
        """
        retained = {
            part: paths
            for part, paths in self._folders().items()
            if parts is not None and part not in parts
        }
        new_folders = self._write(
            df, parts, is_gathered=source is not None and self._is_gathered(source)
        )
        if retained.keys() & new_folders.keys():
            raise ValueError("some rows belong to parts that are not being replaced")
        self._record(retained | new_folders, batch)

    def merge(
        self,
        changes_df: DataFrame,
        combine: Combine,
        batch: str | None = None,
        in_place: bool = False,
    ) -> None:
        """Overwrite the partitions affected by ``changes_df`` with ``combine(existing_df, changes_df)``.

        Skips the merge if ``batch`` is the last committed batch ID, as when a stream replays it after a restart.
        Set ``in_place`` if ``combine`` lets the existing rows qualify as the ``source`` of ``replace``.
        """
        if batch is not None and batch == self.last_batch():
            return
        parts = self.parts_of(changes_df)
        existing_df = self.read(parts)
        self.replace(
            combine(existing_df, changes_df),
            parts,
            batch,
            existing_df if in_place else None,
        )

    def append(self, df: DataFrame, batch: str, part: int | None = None) -> None:
        """Append ``df`` unless ``batch`` was committed last. Only partitions with too many folders are compacted.

        Pass ``part`` if all rows belong to that partition, to write them without a shuffle or sort.
        """
        if batch == self.last_batch():
            return
        folders = self._folders()
        fragmented_parts = {
            part for part, paths in folders.items() if len(paths) >= _FOLDERS_PER_PART
        }
        df = df.select(*self._schema.names).union(self.read(fragmented_parts))
        new_folders = self._write(df, only_part=None if fragmented_parts else part)
        for part_id, paths in new_folders.items():
            folders[part_id] = (
                paths
                if part_id in fragmented_parts
                else folders.get(part_id, []) + paths
            )
        self._record(folders, batch)

    def unused_folders(self) -> list[str]:
        """List folders orphaned by overwrites or incomplete writes. Delete them only while no job uses the table."""
        active_folders = set(_flatten_folders(self._folders()))
        folders = [
            f"{write_id}/{part}"
            for write_id in self._data.names()
            for part in (self._data / write_id).names()
        ]
        return [
            str(self._data / folder)
            for folder in folders
            if folder not in active_folders
        ]

    def _folders(self) -> Folders:
        manifest = (self._journal.latest() or {}).get("folders", {})
        return {int(part): paths.split() for part, paths in manifest.items()}

    def _record(self, folders: Folders, batch: str | None) -> None:
        referenced_folders = {
            *_flatten_folders(self._folders()),
            *_flatten_folders(folders),
        }
        manifest = {part: " ".join(paths) for part, paths in folders.items()}
        self._journal.append(
            {"batch": batch, "folders": manifest, "schema": self._schema.jsonValue()}
        )
        for path in self._written - referenced_folders:
            (self._data / path).remove_own()
        self._written &= referenced_folders

    def _is_gathered(self, df: DataFrame) -> bool:
        """Return whether writing ``df`` without a shuffle would average only a few files per partition."""
        if self._part_of is None:
            return True
        task_parts_df = df.select(
            spark_partition_id(), self._part_of.alias("part")
        ).distinct()
        num_files, num_parts = task_parts_df.agg(
            count("*"), count_distinct("part")
        ).first()
        return num_files <= _FILES_PER_PART * num_parts

    def _write(
        self,
        df: DataFrame,
        parts: Collection[int] | None = None,
        only_part: int | None = None,
        is_gathered: bool = False,
    ) -> Folders:
        """Write ``df`` to a new folder and return the paths by partition. ``parts`` lists its partitions, if known."""
        write_id = uuid4().hex
        df = df.select(*self._schema.names)
        only_part = 0 if self._part_of is None else only_part
        if only_part is not None:
            df.write.options(**COMPACT_PARQUET_OPTIONS).parquet(
                str(self._data / write_id / f"part={only_part}")
            )
        elif is_gathered:
            output_df = df.withColumn("part", self._part_of)
            # Without concurrent output writers, every task would first sort its rows by the partition column.
            with configured(
                output_df, "spark.sql.maxConcurrentOutputFileWriters", _OPEN_FILES
            ) as unsorted_df:
                writer = unsorted_df.write.options(
                    **COMPACT_PARQUET_OPTIONS, **_SMALL_BUFFER_OPTIONS
                )
                writer.partitionBy("part").parquet(str(self._data / write_id))
        else:
            output_df = df.withColumn("part", self._part_of)
            if parts is None or len(parts) > _FILES_PER_TASK:
                # Rebalancing coalesces a small partition into one file and splits a large one across many tasks.
                output_df = output_df.hint("rebalance", col("part"))
            output_df.write.options(**COMPACT_PARQUET_OPTIONS).partitionBy(
                "part"
            ).parquet(str(self._data / write_id))
        folders = {
            int(name.removeprefix("part=")): [f"{write_id}/{name}"]
            for name in (self._data / write_id).names()
        }
        self._written.update(_flatten_folders(folders))
        return folders


def _flatten_folders(folders: Folders) -> list[str]:
    return [path for paths in folders.values() for path in paths]
