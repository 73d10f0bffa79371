"""Keep task memory bounded regardless of the row count of an input split or shuffle partition.

Spark sizes tasks by compressed bytes, and counts compress so well that one task may get tens of millions of rows.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.types import StructType

from footfall.functions.arithmetic import total
from footfall.sources.scratch import materialize

CHUNK_ROWS = 500_000

_FEWEST_TASK_ROWS = CHUNK_ROWS // 10
_MOST_TASK_ROWS = 4 * CHUNK_ROWS
# Bypass merge threshold: up to this many partitions, Spark writes shuffle output without an in-memory sort.
_UNSORTED_PARTITIONS = 200
# Keep serialized batches small so that each task gets many and hash partitioning distributes them evenly.
_PARCEL_ROWS = CHUNK_ROWS // 20


def map_chunks(
    df: DataFrame,
    chunk_fn: Callable[[pa.Table], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``chunk_fn`` to each partition in chunks of about ``CHUNK_ROWS`` rows."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_rows += len(batch)
            if buffered_rows >= CHUNK_ROWS:
                yield from chunk_fn(pa.Table.from_batches(buffer))
                buffer, buffered_rows = [], 0
        if buffered_rows:
            yield from chunk_fn(pa.Table.from_batches(buffer))

    return df.mapInArrow(process_partition, schema)


def estimate_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return a partition count for about ``row_count`` rows that limits each partition to a few chunks."""
    partitions_for_cores = min(
        row_count / _FEWEST_TASK_ROWS, spark.sparkContext.defaultParallelism
    )
    partitions_for_memory = max(
        min(row_count / CHUNK_ROWS, _UNSORTED_PARTITIONS), row_count / _MOST_TASK_ROWS
    )
    return math.ceil(max(partitions_for_cores, partitions_for_memory, 2))


def repartition_by_row_count(df: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition about ``row_count`` rows by ``keys``, targeting at most a few chunks per partition."""
    return df.repartition(estimate_partition_count(df.sparkSession, row_count), *keys)


def map_chunks_and_repartition(
    df: DataFrame,
    chunk_fn: Callable[[pa.Table], Iterable[pa.RecordBatch]],
    schema: StructType | str,
    *keys: str,
) -> DataFrame:
    """Run ``map_chunks`` and repartition by ``keys``, also limiting each task's shuffle write to a few chunks.

    In a shuffle with many partitions, a task buffers all of its output. The results are therefore materialized as small
    compressed Arrow IPC batches, which are no larger in memory than on disk, and are deserialized only after being
    distributed across enough tasks.
    """

    def map_and_serialize(chunk: pa.Table) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for batch in chunk_fn(chunk):
            for start in range(0, len(batch), _PARCEL_ROWS):
                batch_slice = batch.slice(start, _PARCEL_ROWS)
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(
                    sink, batch_slice.schema, options=options
                ) as writer:
                    writer.write_batch(batch_slice)
                yield pa.record_batch(
                    {
                        "size": [len(batch_slice)],
                        "parcel": [sink.getvalue().to_pybytes()],
                    }
                )

    def deserialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcReadOptions(use_threads=False)
        for batch in batches:
            for payload in batch["parcel"]:
                yield from pa.ipc.open_stream(payload.as_py(), options=options)

    serialized_df = map_chunks(df, map_and_serialize, "size long, parcel binary")
    payloads_df = materialize(
        serialized_df.withColumn("parcel_id", monotonically_increasing_id())
    )
    row_count = payloads_df.agg(total("size")).first()[0]
    return repartition_by_row_count(
        repartition_by_row_count(payloads_df, row_count, "parcel_id").mapInArrow(
            deserialize, schema
        ),
        row_count,
        *keys,
    )
