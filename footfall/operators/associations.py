"""Pairwise association measures between columns. Each pair uses only the rows where both columns are non-null.

The cost is quadratic in the number of columns, so callers must list them explicitly.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    col,
    count_distinct,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sqrt,
    struct,
    try_divide,
    when,
)

from footfall.functions.arithmetic import total
from footfall.operators.chunks import repartition_by_row_count
from footfall.operators.joins import skew_safe_join, union_all
from footfall.operators.ordering import (
    compute_cut_points,
    with_running_totals,
    choose_range_bucket_count,
    with_range_bucket,
)
from footfall.operators.prepare import filter_not_null
from footfall.operators.profiling import TableProfile, normalize_values
from footfall.session import (
    BROADCAST_ROWS,
    ROWS_PER_TASK,
    run_concurrently,
    get_size_limit,
)
from footfall.sources.scratch import materialize

ColumnPair = tuple[str, str]
PairFields = Callable[[str, str], Mapping[str, Column]]

# Distinct-value ratio at which a rank lookup table would have about as many rows as the input.
_ID_LIKE_DISTINCT_RATIO = 0.9


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute pairwise Pearson and Spearman correlations for two or more numeric columns in two scans.

    Tied values get their average rank. A coefficient is null if either column is constant.
    """
    profile = TableProfile(df.select(*columns))
    profile.number_counts = materialize(profile.number_counts, compact=True)
    return correlations_from_profile(profile, columns)


def correlations_from_profile(
    profile: TableProfile, columns: Sequence[str]
) -> DataFrame:
    """Compute ``correlations`` in one extra scan, using ranks and means from a profile's materialized value counts."""
    spark = profile.table.sparkSession
    max_broadcast_rows = get_size_limit(spark, BROADCAST_ROWS)
    low_cardinality_limit = min(
        get_size_limit(spark, ROWS_PER_TASK), max_broadcast_rows
    )
    # Join the highest-cardinality column first, while the rows are still narrow.
    join_order = sorted(columns, key=profile.distinct_count, reverse=True)
    ranked = profile.plain.select(*columns)
    if (
        columns
        and profile.distinct_count(join_order[0]) > low_cardinality_limit
        and _is_id_like(profile, join_order[0])
    ):
        ranked = _with_range_partitioned_ranks(ranked, profile, join_order.pop(0))
    for name, ranks in zip(
        join_order,
        run_concurrently(spark, lambda name: _ranks(profile, name), join_order),
    ):
        can_broadcast = profile.distinct_count(name) <= max_broadcast_rows
        if can_broadcast and profile.distinct_count(name) > low_cardinality_limit:
            # Range-bucketed ranks take several stages, which must not count towards the broadcast timeout.
            ranks = materialize(ranks)
        ranked = ranked.join(
            ranks.hint("broadcast" if can_broadcast else "shuffle_hash"), name, "left"
        )

    def center_values_and_ranks(name: str, other: str) -> list[Column]:
        """Return a column's mean-centered values and ranks over the rows where ``other`` is also non-null."""
        mean = profile.extents[name].means[other] if name in profile.extents else None
        centered = [
            col(name).cast("double") - (mean or 0.0),
            col(_rank_column_name(profile, name, other)),
        ]
        return (
            centered
            if _is_complete(profile, other)
            else [when(isnotnull(other), expr) for expr in centered]
        )

    def build_correlation_struct(x: str, y: str) -> Column:
        raw_pearson, spearman = map(
            _centered_correlation,
            center_values_and_ranks(x, y),
            center_values_and_ranks(y, x),
        )
        # Ranks detect a constant column exactly, whereas its deviations from the mean would be rounding noise.
        pearson = when(spearman.isNotNull(), raw_pearson)
        pair_row_count = (
            profile.extents[x].shared_rows[y] if x in profile.extents else 0
        )
        return struct(
            lit(x), lit(y), lit(pair_row_count).cast("long"), pearson, spearman
        )

    aggregated = ranked.agg(
        array(
            *[build_correlation_struct(x, y) for x, y in _get_column_pairs(columns)]
        ).alias("pairs")
    )
    return aggregated.select(
        inline("pairs").alias(
            "column_x", "column_y", "pair_rows", "pearson", "spearman"
        )
    )


def compute_categorical_associations(
    df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute Pearson's chi-square and Cramér's V for each pair among two or more categorical columns.

    Only non-empty contingency table cells are materialized. An empty cell contributes just its expected count to
    chi-square, and expected counts sum to the row count, so that contribution is derived from the non-empty cells.
    """
    joint_counts = (
        normalize_values(df).groupBy(*columns).agg(F.count("*").alias("combo_rows"))
    )
    pairs = explode_column_pairs(
        joint_counts,
        columns,
        lambda x, y: {"x": col(x), "y": col(y), "rows": col("combo_rows")},
    )
    observed = materialize(
        pairs.groupBy("pair", "x", "y").agg(F.sum("rows").alias("observed"))
    )

    def compute_marginals(axis: str) -> DataFrame:
        return materialize(
            observed.groupBy("pair", axis).agg(F.sum("observed").alias(f"rows_{axis}"))
        )

    marginals_x, marginals_y = run_concurrently(
        df.sparkSession, compute_marginals, ["x", "y"]
    )
    pair_totals = broadcast(
        marginals_x.groupBy("pair").agg(F.sum("rows_x").alias("all_rows"))
    )
    with_marginals = skew_safe_join(
        skew_safe_join(observed, marginals_x, ["x", "pair"]), marginals_y, ["y", "pair"]
    )

    decimal_type = "decimal(18, 0)"
    marginal_product = col("rows_x").cast(decimal_type) * col("rows_y").cast(
        decimal_type
    )
    expected = marginal_product.cast("double") / col("all_rows")
    row_count = total("observed")
    unobserved_expected = try_divide(
        (
            row_count.cast(decimal_type) * row_count.cast(decimal_type)
            - F.sum(marginal_product)
        ).cast("double"),
        row_count,
    )
    # Add a placeholder row per pair so that pairs with no data still appear in the result.
    placeholders = df.sparkSession.range(
        len(_get_column_pairs(columns)), numPartitions=1
    ).selectExpr("int(id) AS pair")
    aggregated = (
        union_all([with_marginals.join(pair_totals, "pair"), placeholders])
        .groupBy("pair")
        .agg(
            row_count.alias("pair_rows"),
            count_distinct("x").alias("levels_x"),
            count_distinct("y").alias("levels_y"),
            (
                F.sum((col("observed") - expected) ** 2 / expected)
                + unobserved_expected
            ).alias("chi_square"),
        )
    )
    min_dof = least("levels_x", "levels_y") - 1
    chi_square = when(min_dof > 0, col("chi_square"))
    cramers_v = sqrt(try_divide(chi_square, col("pair_rows") * min_dof.cast("double")))
    return with_pair_names(aggregated, columns).withColumns(
        {"chi_square": chi_square, "cramers_v": cramers_v}
    )


def explode_column_pairs(
    df: DataFrame, columns: Sequence[str], build_fields: PairFields
) -> DataFrame:
    """Explode each row into one row per column pair with its ``pair`` index and fields, dropping any with nulls."""
    pairs = [build_fields(x, y) for x, y in _get_column_pairs(columns)]
    structs = [
        struct(
            lit(pair_index).alias("pair"),
            *[value.alias(name) for name, value in pair.items()],
        )
        for pair_index, pair in enumerate(pairs)
    ]
    return filter_not_null(df.select(inline(array(*structs))), *pairs[0])


def with_pair_names(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace the ``pair`` index with the column names in ``column_x`` and ``column_y``."""
    x_name, y_name = (
        lit(list(names))[col("pair")] for names in zip(*_get_column_pairs(columns))
    )
    return df.select(x_name.alias("column_x"), y_name.alias("column_y"), "*").drop(
        "pair"
    )


def _get_column_pairs(columns: Sequence[str]) -> list[ColumnPair]:
    if len(columns) < 2:
        raise ValueError("at least two columns are needed")
    return list(combinations(columns, 2))


def _centered_correlation(x: Column, y: Column) -> Column:
    """Return an aggregate expression for the correlation of two zero-mean columns that are null in the same rows."""
    return try_divide(F.sum(x * y), sqrt(F.sum(x * x) * F.sum(y * y)))


def _is_complete(profile: TableProfile, name: str) -> bool:
    return name in profile.extents and profile.extents[name].is_complete


def _is_id_like(profile: TableProfile, name: str) -> bool:
    """Return whether the column is nearly unique and no single value has too many rows for one task."""
    stats = profile.extents[name]
    rows_per_task = get_size_limit(profile.table.sparkSession, ROWS_PER_TASK)
    return (
        stats.distinct >= _ID_LIKE_DISTINCT_RATIO * stats.shared_rows[name]
        and stats.most_rows <= rows_per_task
    )


def _with_range_partitioned_ranks(
    df: DataFrame, profile: TableProfile, name: str
) -> DataFrame:
    """Add a column's ranks (see ``_ranks``) using one shuffle into range buckets instead of a large join."""
    other_by_rank = {
        _rank_column_name(profile, name, other): other
        for other in df.columns
        if other != name
    }
    counts = profile.counts_of(name)
    cut_points = compute_cut_points(
        counts, "value", choose_range_bucket_count(counts, profile.distinct_count(name))
    )
    pair_counts = [
        F.sum(col("row_count") - col(f"without_{profile.numeric.index(other)}")).alias(
            rank
        )
        for rank, other in other_by_rank.items()
    ]
    bucket_sizes = (
        with_range_bucket(counts, "value", cut_points)
        .groupBy("slice")
        .agg(*pair_counts)
    )
    offset_exprs = [
        (col(f"{rank}_upto") - col(rank) - col(f"{rank}_total") / 2).alias(rank)
        for rank in other_by_rank
    ]
    offsets = materialize(
        with_running_totals(
            bucket_sizes, [], "slice", list(other_by_rank), len(cut_points) + 1
        ).select("slice", *offset_exprs)
    )

    bucketed = with_range_bucket(
        df.select(struct("*").alias("row"), col(name).alias("value")),
        "value",
        cut_points,
    )
    # Null values are unranked and may be frequent, so hash those rows across all buckets to avoid skew.
    bucket_id = when(
        isnull("value"), pmod(F.hash("row"), len(cut_points) + 1)
    ).otherwise(col("slice"))
    row_count = max(
        stats.shared_rows[column] for column, stats in profile.extents.items()
    )
    bucketed = repartition_by_row_count(
        bucketed.select("row.*", bucket_id.alias("_slice")), row_count, "_slice"
    )

    running_window = Window.partitionBy("_slice").orderBy(asc_nulls_last(name))
    tie_window = running_window.rangeBetween(Window.currentRow, Window.currentRow)
    local_ranks = {
        f"{rank}_within": F.count(other).over(running_window)
        - F.count(other).over(tie_window) / 2
        for rank, other in other_by_rank.items()
    }
    with_offsets = bucketed.withColumns(local_ranks).join(
        broadcast(offsets.withColumnRenamed("slice", "_slice")), "_slice"
    )
    ranks = [
        when(isnotnull(name), col(rank) + col(f"{rank}_within")).alias(rank)
        for rank in other_by_rank
    ]
    return with_offsets.select(*df.columns, *ranks)


def _ranks(profile: TableProfile, name: str) -> DataFrame:
    """Return each distinct value's average rank, computed per paired column over the rows where both are non-null.

    Ranks are centered to have zero mean, so the correlation can be computed from plain sums of products.
    """
    pair_counts = {
        _rank_column_name(profile, name, other): col("row_count")
        - col(f"without_{index}")
        for index, other in enumerate(profile.numeric)
        if other != name
    }
    exact_value = col("integer" if name in profile.integral else "value").cast(
        profile.plain.schema[name].dataType
    )
    counts = profile.counts_of(name).select(
        exact_value.alias("exact"),
        *[count.alias(rank) for rank, count in pair_counts.items()],
    )
    distinct_count = profile.distinct_count(name)
    ranks = [
        (col(f"{rank}_upto") - (col(rank) + col(f"{rank}_total")) / 2).alias(rank)
        for rank in pair_counts
    ]
    totals = with_running_totals(
        counts, [], "exact", list(pair_counts), distinct_count, is_stored=True
    )
    return totals.select(col("exact").alias(name), *ranks)


def _rank_column_name(profile: TableProfile, name: str, other: str) -> str:
    """Return the rank column name for ``name`` paired with ``other``. Paired columns without nulls all share one."""
    suffix = "all" if _is_complete(profile, other) else profile.numeric.index(other)
    return f"_rank_{profile.numeric.index(name)}_beside_{suffix}"
