"""Base class and helpers for streaming jobs: starting queries, processing backlogs and streaming landed tables."""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from footfall.operators.ordering import compute_cut_points, with_range_bucket
from footfall.sources.journal import Journal
from footfall.sources.landed import landed_path, read_landed
from footfall.sources.paths import SharedPath
from footfall.sources.scratch import scratch_scope
from footfall.sources.staging import StagingArea

_FILES_PER_BATCH = 10_000


class StreamJob(ABC):
    """A job that reads Parquet files with the declared ``schema`` from an inbox and maintains tables in a staging area.

    Checkpoints are stored in the same area, so a new instance on that area resumes where the previous one stopped.
    """

    schema: StructType

    def __init__(self, area: StagingArea):
        self.area = area

    @abstractmethod
    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's unstarted stream writers, keyed by output table name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the result for all input processed so far from the stored tables."""

    def start(
        self, inbox: str, files_per_batch: int = _FILES_PER_BATCH, **trigger
    ) -> list[StreamingQuery]:
        """Start the queries on ``inbox``, a table path or directory glob. ``trigger`` is passed to Spark's writer."""
        # With the default maxFileAge, Spark would skip a late-arriving file that is a week older than the newest.
        reader = self.area.spark.readStream.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
        )
        queries = []
        for table, writer in self.writers(
            reader.schema(self.schema).parquet(inbox).select(*self.schema.names)
        ).items():
            writer = writer.option(
                "checkpointLocation", str(self.area.root / "_checkpoints" / table)
            )
            queries.append((writer.trigger(**trigger) if trigger else writer).start())
        return queries

    def catch_up(self, inbox: str, files_per_batch: int = _FILES_PER_BATCH) -> None:
        """Process the files that have arrived since the last run, then stop."""
        queries = self.start(inbox, files_per_batch, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def follow(
        self, data_dir: str, table: str, order_col: str, num_batches: int = 3
    ) -> DataFrame:
        """Process data added to a landed table since the last run, in a few micro-batches, and return the result.

        A directory is streamed in place, with Spark tracking the processed files. It must be append-only: if processed
        files were replaced, their rows would be ingested again, so this raises an error. A single-file table cannot
        be streamed file by file, so it is replayed instead.
        """
        spark = self.area.spark
        path = SharedPath(spark, landed_path(data_dir, table))
        source_df = read_landed(spark, data_dir, table)
        journal = Journal(self._replay_folder() / "followed")
        sentinel_file = journal.latest()
        if sentinel_file and not (path / sentinel_file["name"]).exists():
            raise RuntimeError(
                f"{path} was replaced since it was last streamed; stream it into a new target"
            )
        file_names = path.names() if path.is_folder() else []
        if not file_names or (self._replay_folder() / "inbox").exists():
            return self.replay(source_df, order_col, num_batches)
        if not sentinel_file:
            journal.append({"name": file_names[0]})
        self.catch_up(
            str(path),
            min(math.ceil(len(source_df.inputFiles()) / num_batches), _FILES_PER_BATCH)
            or 1,
        )
        return self.result()

    def replay(
        self, source_df: DataFrame, order_col: str, deliveries: int = 3
    ) -> DataFrame:
        """Stream the rows of ``source_df`` that have not been replayed yet, and return the result.

        Rows are range-partitioned into roughly equal chunks by the ID column ``order_col``. Each chunk is moved to
        an inbox and fully processed before the next, so an interrupted replay resumes when run again.
        """
        run_id = uuid4().hex
        inbox = self._replay_folder() / "inbox"
        pending_dir = self._replay_folder() / f"waiting_{run_id}"
        new_df = source_df.select(*dict.fromkeys([order_col, *self.schema.names]))
        if inbox.exists():
            new_df = new_df.exceptAll(
                self.area.spark.read.schema(new_df.schema).parquet(f"{inbox}/*")
            )
        try:
            bucketed_df = with_range_bucket(
                new_df, order_col, compute_cut_points(new_df, order_col, deliveries)
            )
            bucketed_df.write.parquet(str(pending_dir), partitionBy="slice")
            if not pending_dir.names():
                # With no new rows, an empty file still lets the job finish its last batch or create its tables.
                new_df.limit(0).write.parquet(str(pending_dir / "empty"))
            for index, chunk in enumerate(pending_dir.names()):
                (pending_dir / chunk).move_to(inbox / f"{run_id}_{index}")
                self.catch_up(f"{inbox}/*")
        finally:
            pending_dir.remove_own()
        return self.result()

    def _replay_folder(self) -> SharedPath:
        return self.area.root / "_replay" / type(self).__name__


def foreach_batch_writer(
    stream: DataFrame, batch_fn: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Build a writer that calls ``batch_fn`` with each micro-batch and its name, which is stable across retries."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            batch_fn(batch_df, f"batch {batch_id}")

    return stream.writeStream.foreachBatch(process_batch)


def append_writer(stream: DataFrame, area: StagingArea, table: str) -> DataStreamWriter:
    """Build a writer that appends each row to a table exactly once, using the commit log of Spark's file sink."""
    return stream.writeStream.format("parquet").option("path", str(area.path(table)))
