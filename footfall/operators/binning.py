"""Equal-width histograms of numeric columns, for single columns and for column pairs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    when,
    zeroifnull,
)

from footfall.operators.associations import with_pair_names, explode_column_pairs
from footfall.operators.profiling import (
    TableProfile,
    cells,
    numeric_columns,
    normalize_values,
)

Bounds = Mapping[str, tuple[float, float]]


def histograms(table: DataFrame, bins: int = 50) -> DataFrame:
    """Count rows per bin, including empty bins, for each numeric column that has values.

    Takes two scans and no large shuffle.
    """
    normalized_df = normalize_values(table)
    numeric_cols = numeric_columns(table)
    return _build_histograms(
        cells(normalized_df, numeric_cols, "double").withColumn("row_count", lit(1)),
        _compute_bounds(normalized_df, numeric_cols),
        bins,
    )


def histograms_from_profile(profile: TableProfile, bins: int = 50) -> DataFrame:
    """Compute ``histograms`` from a profile's materialized value counts, without scanning the table."""
    return _build_histograms(profile.number_counts, bounds_from_profile(profile), bins)


def bounds_from_profile(profile: TableProfile) -> Bounds:
    return {name: (extent.low, extent.high) for name, extent in profile.extents.items()}


def interactions(
    table: DataFrame,
    columns: Sequence[str],
    bins: int = 20,
    bounds: Bounds | None = None,
) -> DataFrame:
    """Compute a ``bins`` by ``bins`` 2D histogram for each pair of numeric columns, omitting empty cells.

    If ``bounds`` is not given, an extra scan computes it.
    """
    normalized_df = normalize_values(table)
    bounds = _compute_bounds(normalized_df, columns) if bounds is None else bounds
    binned_df = normalized_df.withColumns(
        {
            name: _assign_bin(col(name), *map(lit, min_max), bins)
            for name, min_max in bounds.items()
        }
    )
    # Most rows fall into a few bin combinations, so pre-aggregate before exploding into column pairs.
    combo_counts_df = binned_df.groupBy(*columns).agg(count("*").alias("combo_rows"))

    def build_pair_fields(x: str, y: str) -> dict[str, Column]:
        return {
            "bin_x": col(x).cast("int"),
            "bin_y": col(y).cast("int"),
            "rows": col("combo_rows"),
        }

    pair_counts_df = (
        explode_column_pairs(combo_counts_df, columns, build_pair_fields)
        .groupBy("pair", "bin_x", "bin_y")
        .agg(F.sum("rows").alias("row_count"))
    )
    return with_pair_names(pair_counts_df, columns)


def _build_histograms(counts_df: DataFrame, bounds: Bounds, bins: int) -> DataFrame:
    def lookup_bound(index: int) -> Column:
        cases = [
            when(col("column_name") == name, min_max[index])
            for name, min_max in bounds.items()
        ]
        return coalesce(*cases, lit(None).cast("double"))

    low = lookup_bound(0)
    high = lookup_bound(1)
    bin_number = col("bin")
    bin_counts_df = counts_df.groupBy(
        "column_name", _assign_bin(col("value"), low, high, bins).alias("bin")
    ).sum("row_count")
    per_column_df = bin_counts_df.groupBy("column_name").agg(
        map_from_entries(collect_list(struct(*bin_counts_df.columns[1:]))).alias(
            "rows_per_bin"
        )
    )
    return per_column_df.withColumn("bin", explode(sequence(lit(1), lit(bins)))).select(
        "column_name",
        bin_number,
        (low + (bin_number - 1) * (high - low) / bins).alias("bin_low"),
        (low + bin_number * (high - low) / bins).alias("bin_high"),
        zeroifnull(col("rows_per_bin")[bin_number]).alias("row_count"),
    )


def _compute_bounds(normalized_df: DataFrame, columns: Sequence[str]) -> Bounds:
    """Return the minimum and maximum of each column, skipping all-null columns."""
    if not columns:
        return {}
    bounds_row = normalized_df.agg(
        *[array(F.min(name), F.max(name)).cast("array<double>") for name in columns]
    ).first()
    return {
        name: (low, high)
        for name, (low, high) in zip(columns, bounds_row)
        if low is not None
    }


def _assign_bin(value: Column, low: Column, high: Column, bins: int) -> Column:
    """Return the value's 1-based bin. The maximum maps to the last bin, and a constant column to the first."""
    bin_number = when(
        high > low, 1 + floor(bins * (value.cast("double") - low) / (high - low))
    ).otherwise(1)
    return when(value.isNotNull(), least(bin_number, lit(bins))).cast("int")
