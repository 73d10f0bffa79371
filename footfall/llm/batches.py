"""Helpers for running NumPy code on executors over Arrow batches split into size-bounded chunks."""

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Intermediate arrays use about 40 bytes per character, so chunks of this size mostly fit in the CPU cache.
_CHUNK_BYTES = 1 << 18
_BYTES_PER_ROW = 64
_BLANK = re.compile(rb"\s")
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def chunks(texts: pa.Array) -> Iterator[slice]:
    """Return row slices covering about 256 KB of text each. Longer texts are never split."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + _BYTES_PER_ROW
    )
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // _CHUNK_BYTES, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def split_at_whitespace(text: bytes) -> Iterator[bytes]:
    """Yield one or more roughly chunk-sized segments, keeping words intact. Each split drops one whitespace byte."""
    start = 0
    while separator := _BLANK.search(text, start + _CHUNK_BYTES):
        yield text[start : separator.start()]
        start = separator.end()
    yield text[start:]


def iter_subchunks(texts: pa.Array) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield subchunks as (source row indices, segments), splitting long texts with ``split_at_whitespace``.

    This keeps the intermediate arrays for word-level processing bounded regardless of document length.
    """
    if (pc.max(pc.binary_length(texts)).as_py() or 0) <= _CHUNK_BYTES:
        yield np.arange(len(texts)), texts
        return
    row_indices, segments = zip(
        *(
            (row, segment)
            for row, text in enumerate(as_bytes(texts))
            for segment in split_at_whitespace(text)
        )
    )
    row_indices = np.array(row_indices)
    segments = pa.array(segments, pa.large_binary())
    for chunk in chunks(segments):
        yield row_indices[chunk], segments[chunk]


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Convert texts to UTF-8 bytes, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def as_strings(texts: pa.Array) -> list[str]:
    """Convert texts to strings, treating null as empty and replacing invalid UTF-8 with U+FFFD."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]


def make_text_udf(
    chunk_fn: Callable[..., Iterable], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF over a text column and any additional columns.

    ``chunk_fn`` receives a chunk of each column and yields one value per row.
    """
    _configure_arrow_batch_size(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = [
            chunk_fn(*[column[chunk] for column in columns])
            for chunk in chunks(columns[0])
        ]
        return pa.chunked_array(
            [pa.array(list(result), arrow_type) for result in results], arrow_type
        ).combine_chunks()

    # The UDF is deterministic. The flag only stops Spark from re-evaluating it when filtering on its output.
    return arrow_udf(process_batch, spark_type).asNondeterministic()


def sum_over_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the fixed-shape arrays that ``batch_fn`` yields for each Arrow batch of ``df``.

    Partial sums are computed per partition and aggregated by array index, so the driver collects only the final array.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for values in batch_fn(batch):
                total += values
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"cell": nonzero_indices, "amount": total.ravel()[nonzero_indices]}
        )

    _configure_arrow_batch_size(df.sparkSession)
    partial_sums_df = df.mapInArrow(sum_partition, "cell long, amount double")
    sums = (
        partial_sums_df.groupBy("cell").agg(F.sum("amount").alias("amount")).toArrow()
    )
    result = np.zeros(shape)
    result.flat[sums["cell"].to_numpy()] = sums["amount"].to_numpy()
    return result


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges with the given starts and lengths."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already configures a size.

    Spark's default 64 MB batches are copied several times, off-heap and in Python, and do not help chunked processing.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
