"""Exact running totals, ranks and quantiles within groups of any size.

A window sorts each group in one task, and a ranking per weekday has only seven groups. These operators therefore take
``group_rows``, an upper bound on the rows per group. Up to ``spark.footfall.rowsPerTask`` they use a plain window.
Above it they split the values into range buckets, sort each bucket separately and add the totals of preceding buckets.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    dense_rank,
    desc_nulls_last,
    floor,
    lit,
    row_number,
    when,
)

from footfall.operators.joins import null_safe_join
from footfall.session import ROWS_PER_TASK, get_size_limit
from footfall.sources.scratch import materialize

_RANGE_BUCKETS_PER_TASK = 4
# Cap the bucket count because every task holds all cut points. Past the cap, buckets grow larger instead.
_MAX_RANGE_BUCKETS = 100_000


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    weight_cols: Sequence[str],
    group_rows: int,
    is_stored: bool = False,
) -> DataFrame:
    """Add ``<weight>_upto`` and ``<weight>_total`` for each weight column.

    The first is the group's running total including the current row, by ascending numeric ``order_col`` with nulls last.
    The second is the group total. Rows tied on ``order_col`` cannot be split across buckets, so pre-aggregate them.
    Range bucketing scans ``df`` several times, so it is materialized first unless ``is_stored`` says it already is.
    """
    if _fits_one_task(df, group_rows):
        return _with_windowed_totals(df, keys, order_col, weight_cols)

    df = df if is_stored else materialize(df)
    bucketed_df = with_range_bucket(
        df, order_col, compute_cut_points(df, order_col, choose_range_bucket_count(df))
    )
    bucket_keys = [*keys, "slice"]
    bucket_sums_df = bucketed_df.groupBy(*bucket_keys).agg(
        *[F.sum(weight).alias(f"slice_{weight}") for weight in weight_cols]
    )
    cross_bucket_df = materialize(
        _with_windowed_totals(
            bucket_sums_df, keys, "slice", [f"slice_{weight}" for weight in weight_cols]
        )
    )
    within_bucket_df = _with_windowed_totals(
        bucketed_df, bucket_keys, order_col, weight_cols
    )

    total_cols = []
    for weight in weight_cols:
        preceding_total = col(f"slice_{weight}_upto") - col(f"slice_{weight}")
        total_cols.append(
            (preceding_total + col(f"{weight}_upto")).alias(f"{weight}_upto")
        )
        total_cols.append(col(f"slice_{weight}_total").alias(f"{weight}_total"))
    return null_safe_join(within_bucket_df, cross_bucket_df, bucket_keys).select(
        *df.columns, *total_cols
    )


def with_dense_rank(
    df: DataFrame, keys: Sequence[str], value_col: str, group_rows: int
) -> DataFrame:
    """Add a dense ``rank`` within each group, by descending ``value_col`` with nulls last."""
    if _fits_one_task(df, group_rows):
        return df.withColumn("rank", _dense_rank(keys, value_col))

    df = materialize(df)
    distinct_df = (
        df.select(*keys, value_col)
        .distinct()
        .withColumns({"descending": -col(value_col), "level": lit(1)})
    )
    cumulative_df = with_running_totals(
        distinct_df, keys, "descending", ["level"], group_rows
    )
    ranks_df = cumulative_df.select(
        *keys, value_col, col("level_upto").cast("int").alias("rank")
    )
    return null_safe_join(df, ranks_df, [*keys, value_col])


def filter_top_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str, ranks: int
) -> DataFrame:
    """Keep the rows with each group's top ``ranks`` distinct values, including ties, and add their dense ``rank``.

    Spark applies the rank limit in each task before the shuffle, so large groups need no range bucketing.
    """
    return df.withColumn("rank", _dense_rank(keys, value_col)).filter(
        col("rank") <= ranks
    )


def limit_per_group(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[Column | str], limit: int
) -> DataFrame:
    """Keep the first ``limit`` rows of each group and add their 1-based ``position``.

    As in ``filter_top_ranks``, Spark applies the limit before the shuffle.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_cols))
    return df.withColumn("position", position).filter(col("position") <= limit)


def count_value_frequencies(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Count the ``frequency`` of each value within each group."""
    return df.groupBy(*keys, value_col).agg(count("*").alias("frequency"))


def exact_quantiles(
    frequencies_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    group_rows: int,
) -> DataFrame:
    """Compute each group's ``readings`` count and named quantiles, interpolating linearly between adjacent values.

    ``frequencies_df`` comes from ``count_value_frequencies``, so cost scales with distinct values rather than rows.
    """
    cumulative_df = with_running_totals(
        frequencies_df, keys, value_col, ["frequency"], group_rows
    )
    return cumulative_df.groupBy(*keys).agg(
        F.sum("frequency").alias("readings"),
        *[
            _interpolate(*_quantile_neighbours(value_col, probability)).alias(name)
            for name, probability in quantiles.items()
        ],
    )


def with_median(
    frequencies_df: DataFrame, keys: Sequence[str], value_col: str, group_rows: int
) -> DataFrame:
    """Add the group's exact ``median`` to every row of a ``count_value_frequencies`` result."""
    if not _fits_one_task(frequencies_df, group_rows):
        frequencies_df = materialize(frequencies_df)
        medians_df = materialize(
            exact_quantiles(
                frequencies_df, keys, value_col, {"median": 0.5}, group_rows
            )
        )
        return null_safe_join(frequencies_df, medians_df.drop("readings"), keys)

    neighbours = [
        agg_expr.over(Window.partitionBy(*keys))
        for agg_expr in _quantile_neighbours(value_col, 0.5)
    ]
    cumulative_df = _with_windowed_totals(
        frequencies_df, keys, value_col, ["frequency"]
    )
    return cumulative_df.select(
        *frequencies_df.columns, _interpolate(*neighbours).alias("median")
    )


def estimate_cardinality(df: DataFrame, column: str) -> int:
    """Return a column's approximate distinct count, for use as the ``group_rows`` of its frequency tables."""
    return df.agg(approx_count_distinct(column)).first()[0]


def compute_cut_points(df: DataFrame, column: str, num_buckets: int) -> list[float]:
    """Return ascending cut points that split a numeric column into at most ``num_buckets`` similarly sized buckets."""
    if num_buckets < 2:
        return []
    probabilities = [index / num_buckets for index in range(1, num_buckets)]
    return sorted(set(df.approxQuantile(column, probabilities, 0.25 / num_buckets)))


def with_range_bucket(
    df: DataFrame, column: str, cut_points: Sequence[float]
) -> DataFrame:
    """Add the bucket index ``slice``: the number of cut points at or below the value. Nulls go to the last bucket."""
    if not cut_points:
        return df.withColumn("slice", lit(0))
    bucketed_df = Bucketizer(
        splits=[-math.inf, *cut_points, math.inf], inputCol=column, outputCol="slice"
    ).transform(df)
    return bucketed_df.withColumn(
        "slice", coalesce(col("slice").cast("int"), lit(len(cut_points)))
    )


def _fits_one_task(df: DataFrame, group_rows: int) -> bool:
    return group_rows <= get_size_limit(df.sparkSession, ROWS_PER_TASK)


def choose_range_bucket_count(
    materialized_df: DataFrame, row_count: int | None = None
) -> int:
    """Return a bucket count that gives each sort task a few buckets, so hash partitioning distributes them evenly.

    Counts the rows unless ``row_count`` is given.
    """
    tasks_needed = math.ceil(
        (row_count or materialized_df.count())
        / get_size_limit(materialized_df.sparkSession, ROWS_PER_TASK)
    )
    return min(_RANGE_BUCKETS_PER_TASK * tasks_needed, _MAX_RANGE_BUCKETS)


def _dense_rank(keys: Sequence[str], value_col: str) -> Column:
    return dense_rank().over(
        Window.partitionBy(*keys).orderBy(desc_nulls_last(value_col))
    )


def _quantile_neighbours(
    value_col: str, probability: float
) -> tuple[Column, Column, Column]:
    """Return aggregate expressions for the values just below and above a quantile, and the interpolation fraction."""
    index = (col("frequency_total") - 1) * probability
    lower, upper = (
        F.min(
            when(col("frequency_upto") > rounded_index, col(value_col).cast("double"))
        )
        for rounded_index in (floor(index), ceil(index))
    )
    return lower, upper, F.max(index - floor(index))


def _interpolate(lower: Column, upper: Column, fraction: Column) -> Column:
    return lower + (upper - lower) * fraction


def _with_windowed_totals(
    df: DataFrame, keys: Sequence[str], order_col: str, weight_cols: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(asc_nulls_last(order_col))
    frame_ends = {"upto": Window.currentRow, "total": Window.unboundedFollowing}
    return df.withColumns(
        {
            f"{weight}_{suffix}": F.sum(weight).over(
                window.rowsBetween(Window.unboundedPreceding, end)
            )
            for weight in weight_cols
            for suffix, end in frame_ends.items()
        }
    )
