"""Base count, sum and mean aggregations used by most analyses."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, try_divide, when

from footfall.functions.arithmetic import total
from footfall.operators.chunks import map_chunks, repartition_by_row_count


def tally(counts: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute ``row_count``, ``readings`` (non-null counts), ``total_counts`` and ``avg_hourly_counts`` per key.

    ``counts`` holds raw hourly counts or finer-grained ``tally`` output, so one scan can serve several summaries. The
    mean is always over hourly rows, never a mean of means. Null counts are ignored; duplicates and negatives are kept.

    Partial aggregation runs before the shuffle, so even a sensor with a third of all rows causes no skew.
    """
    grouped = counts.groupBy(*keys)
    if "hourly_counts" in counts.columns:
        return grouped.agg(
            count("*").alias("row_count"),
            count("hourly_counts").alias("readings"),
            total("hourly_counts").alias("total_counts"),
            avg("hourly_counts").alias("avg_hourly_counts"),
        )
    return grouped.agg(*merged_measures())


def aggregate_high_cardinality(
    counts: DataFrame, *keys: str, row_count: int | None = None
) -> DataFrame:
    """Aggregate hourly counts like ``tally``, in bounded memory, when a task has nearly as many groups as rows.

    Rows are pre-aggregated in chunks, then shuffled by the first key, which must have few groups per value. These
    groups are adjacent in the shuffle and compress well. Pass ``row_count`` to size the shuffle without a count.
    """
    measures = ["row_count", "readings", "total_counts"]

    def aggregate_chunk(chunk: pa.Table) -> Iterator[pa.RecordBatch]:
        # Sum as decimal: an int64 sum would overflow silently, whereas the cast back to int64 raises an error.
        chunk = chunk.append_column(
            "exact", chunk["hourly_counts"].cast(pa.decimal128(38))
        )
        aggregations = [([], "count_all"), ("exact", "count"), ("exact", "sum")]
        aggregated = (
            chunk.group_by(keys, use_threads=False)
            .aggregate(aggregations)
            .sort_by(keys[0])
        )
        columns = [
            aggregated[name].cast(pa.int64())
            for name in ("count_all", "exact_count", "exact_sum")
        ]
        yield from pa.table(
            [*aggregated.select(keys).columns, *columns], [*keys, *measures]
        ).to_batches()

    schema = ", ".join(
        [counts.select(*keys).schema.toDDL(), *[f"{name} long" for name in measures]]
    )
    partial_aggs = map_chunks(
        counts.select(*keys, "hourly_counts"), aggregate_chunk, schema
    )
    return tally(
        repartition_by_row_count(partial_aggs, row_count or counts.count(), keys[0]),
        *keys,
    )


def merged_measures() -> list[Column]:
    """Return the aggregate expressions that roll up ``tally`` output to a coarser grain."""
    return [
        total("row_count").alias("row_count"),
        total("readings").alias("readings"),
        total("total_counts").alias("total_counts"),
        merged_mean().alias("avg_hourly_counts"),
    ]


def merged_mean(condition: Column | None = None) -> Column:
    """Return an aggregate for the weighted mean hourly count of the ``tally`` rows that match ``condition``, if given."""
    predicate = lit(True) if condition is None else condition
    return try_divide(
        F.sum(when(predicate, col("total_counts"))),
        F.sum(when(predicate, col("readings"))),
    )
