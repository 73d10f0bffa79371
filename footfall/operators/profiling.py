"""Column-level data profiling for any flat table. Data quality issues are reported and never raise an exception.

Columns with a numeric type are *numeric*; all others are *categorical* and are cast to string. A cell is *missing* if
it is null, NaN or infinite. Empty strings count as values, strings are compared exactly, and duplicate rows are
included in the counts.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    arrays_zip,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    getbit,
    greatest,
    inline,
    isnull,
    least,
    length,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    sort_array,
    stack,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import FractionalType, IntegralType, NumericType

from footfall.functions.arithmetic import finite_or_null, percent, total
from footfall.functions.sketches import (
    estimate_distinct_count,
    build_hll_sketch,
    fingerprint,
    sketch_merge_salt,
)
from footfall.operators.chunks import map_chunks, map_chunks_and_repartition
from footfall.operators.joins import union_all
from footfall.operators.ordering import limit_per_group
from footfall.operators.prepare import filter_not_null
from footfall.operators.sieve import with_bloom_filter_flag
from footfall.session import run_concurrently
from footfall.sources.scratch import materialize

_BITS_PER_WORD = 32
_SHORTLIST_SIZE = 10
_VALUE_BUCKETS = 2 * _SHORTLIST_SIZE
_SUSPECT_TEXT_PATTERNS = {
    "line_break_rows": r"[\n\r]",
    "control_rows": r"[\x00-\x1F\x7F]",
    "non_ascii_rows": r"[^\x00-\x7F]",
    "padded_rows": r"\A | \z",
    "empty_rows": r"\A\z",
}


def numeric_columns(df: DataFrame) -> list[str]:
    return _get_columns_by_type(df, NumericType)


def categorical_columns(df: DataFrame) -> list[str]:
    numeric = numeric_columns(df)
    return [name for name in df.columns if name not in numeric]


def normalize_values(df: DataFrame) -> DataFrame:
    """Replace missing values with null, and cast fractional columns to double and categorical columns to string."""
    double_exprs = {
        name: finite_or_null(col(name).cast("double"))
        for name in _get_columns_by_type(df, FractionalType)
    }
    string_exprs = {name: col(name).cast("string") for name in categorical_columns(df)}
    return df.withColumns(double_exprs | string_exprs)


def cells(df: DataFrame, columns: Sequence[str], value_type: str) -> DataFrame:
    """Unpivot ``columns`` into (``column_name``, ``value``) rows in a single scan, dropping nulls."""
    if not columns:
        return df.limit(0).select(
            lit("").alias("column_name"), lit(None).cast(value_type).alias("value")
        )
    typed = df.select(*[col(name).cast(value_type) for name in columns])
    return filter_not_null(
        typed.unpivot([], list(columns), "column_name", "value"), "value"
    )


class NumericColumnStats(NamedTuple):
    """Summary statistics for a numeric column.

    ``low`` and ``high`` are its minimum and maximum, and ``distinct`` is its distinct count. ``is_complete`` is true
    if it is populated in every row that has any numeric value. For each numeric column, ``shared_rows`` counts the rows
    where both columns are populated and ``means`` holds this column's mean over those rows. ``most_rows`` is the
    frequency of its most common value.
    """

    low: float
    high: float
    distinct: int
    is_complete: bool
    shared_rows: dict[str, int]
    means: dict[str, float | None]
    most_rows: int


class TableProfile:
    """A table profile whose sections are derived from three frequency tables, each built in a single scan.

    Counts are partially aggregated within each task before the shuffle, so very frequent values do not cause skew.
    """

    def __init__(self, df: DataFrame):
        self.table = df
        self.plain = normalize_values(df)
        self.numeric = numeric_columns(df)
        self.integral = _get_columns_by_type(df, IntegralType)
        self._shortlist: DataFrame | None = None

    @cached_property
    def row_count(self) -> int:
        return self.table.count()

    @cached_property
    def number_counts(self) -> DataFrame:
        """Frequency table with the ``row_count`` of each ``value`` in each numeric column.

        ``without_<n>`` counts how many of those rows are missing numeric column n. Doubles lose precision on large
        ids, so integral columns also keep their exact value in ``integer``.
        """
        return self._count_numbers()

    @cached_property
    def number_figures(self) -> DataFrame:
        """Aggregates of ``number_counts`` by column and hash bucket, used by ``extents`` and ``column_summary``."""
        value = col("value")
        row_count = col("row_count")
        shared_counts = [
            row_count - col(f"without_{i}") for i in range(len(self.numeric))
        ]
        return self.number_counts.groupBy(
            "column_name", pmod(F.hash(value), _VALUE_BUCKETS).alias("bucket")
        ).agg(
            F.sum(row_count).alias("present"),
            F.count("*").alias("distinct_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.sum(value * row_count).alias("value_total"),
            total(when(value < 0, row_count)).alias("negatives"),
            F.max(row_count).alias("most_rows"),
            count_if(row_count == 1).alias("singles"),
            *[
                F.sum(count).alias(f"shared_{i}")
                for i, count in enumerate(shared_counts)
            ],
            *[
                F.sum(value * count).alias(f"shared_total_{i}")
                for i, count in enumerate(shared_counts)
            ],
        )

    @cached_property
    def extents(self) -> dict[str, NumericColumnStats]:
        """Summary statistics for each numeric column with at least one non-missing value."""
        shared_counts = [F.sum(f"shared_{i}") for i in range(len(self.numeric))]
        means = [
            try_divide(F.sum(f"shared_total_{i}"), count)
            for i, count in enumerate(shared_counts)
        ]
        pairwise_maps = [
            map_from_arrays(lit(self.numeric), array(*exprs))
            for exprs in (shared_counts, means)
        ]
        aggs = (
            F.min("min_value"),
            F.max("max_value"),
            F.sum("distinct_count"),
            *pairwise_maps,
            F.max("most_rows"),
        )
        rows = (
            self.number_figures.groupBy("column_name").agg(*aggs).collect()
            if self.numeric
            else []
        )
        incomplete = {
            other
            for name, *_, shared, _, _ in rows
            for other in self.numeric
            if shared[other] < shared[name]
        }
        return {
            name: NumericColumnStats(*stats[:3], name not in incomplete, *stats[3:])
            for name, *stats in rows
        }

    def distinct_count(self, name: str) -> int:
        """Return the number of distinct values in a numeric column."""
        return self.extents[name].distinct if name in self.extents else 0

    def counts_of(self, name: str) -> DataFrame:
        """Return ``number_counts`` for one column, read from the smallest table that contains all of its values."""
        counts = self.number_counts if name == self._key() else self._shortlisted()
        return counts.filter(col("column_name") == name)

    @cached_property
    def text_counts(self) -> DataFrame:
        """Frequency table with the ``row_count`` of each ``value`` in each categorical column."""
        return _count_row_frequencies(
            cells(self.plain, categorical_columns(self.table), "string")
        )

    @cached_property
    def missing_counts(self) -> DataFrame:
        """Frequency table with the ``row_count`` of each missing-value pattern. ``missing`` has one flag per column."""
        return self._patterns(
            _count_row_frequencies(self.plain.select(*self._missing_bits()))
        )

    @cached_property
    def row_counts(self) -> DataFrame:
        """Same as ``missing_counts``, plus each pattern's distinct row count in ``different_rows``.

        Rows are compared by a 128-bit hash to avoid shuffling the full table. Even with ten trillion rows, the
        probability of any hash collision is below one in a trillion.
        """
        return self._count_rows(self.table.withColumn("_may_repeat", lit(True)))

    def materialize(self) -> None:
        """Eagerly compute the frequency tables, numeric statistics and row count for reuse across sections."""

        def materialize_text_counts() -> None:
            self.text_counts = materialize(self.text_counts)

        def materialize_numeric_and_row_counts() -> None:
            self.number_counts = materialize(self.number_counts, compact=True)
            self.number_figures = materialize(self.number_figures)
            self._store_shortlist()
            self.row_counts = materialize(
                self._count_rows(self._with_possible_repeats())
            )
            self.missing_counts = self.row_counts.drop("different_rows")
            self.row_count = self.row_counts.agg(total("row_count")).first()[0]

        run_concurrently(
            self.table.sparkSession,
            lambda job: job(),
            [materialize_numeric_and_row_counts, materialize_text_counts],
        )

    def overview(self) -> DataFrame:
        """Return a single-row summary of the table's size, missing cells and duplicate rows."""
        num_columns = len(self.table.columns)
        num_numeric = len(self.numeric)
        missing_in_row = F.size(F.filter("missing", lambda is_missing: is_missing))
        row_count = total("row_count")
        missing_count = total(missing_in_row * col("row_count"))
        duplicate_count = row_count - total("different_rows")
        return self.row_counts.agg(
            row_count.alias("row_count"),
            lit(num_columns).alias("column_count"),
            lit(num_numeric).alias("numeric_columns"),
            lit(num_columns - num_numeric).alias("categorical_columns"),
            missing_count.alias("missing_cells"),
            percent(missing_count, row_count * num_columns).alias("missing_pct"),
            duplicate_count.alias("duplicate_rows"),
            percent(duplicate_count, row_count).alias("duplicate_pct"),
        )

    def column_summary(self) -> DataFrame:
        """Return missing and exact distinct counts per column, plus min, max, mean and negative count if numeric."""
        row_count = col("row_count")
        text_stats = self.text_counts.select(
            "column_name", row_count.alias("present"), lit(1).alias("distinct_count")
        )
        partial_stats = _pad_missing_columns(
            self.table.columns, union_all([self.number_figures, text_stats])
        )
        column_stats = partial_stats.groupBy("column_name").agg(
            total("present").alias("present"),
            total("distinct_count").alias("distinct_count"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            try_divide(F.sum("value_total"), F.sum("present")).alias("mean_value"),
            total("negatives").alias("negatives"),
        )
        is_numeric = col("column_name").isin(numeric_columns(self.table))
        missing_count = row_count - col("present")
        return column_stats.withColumn("row_count", self._all_rows()).select(
            "column_name",
            when(is_numeric, "numeric").otherwise("categorical").alias("kind"),
            row_count,
            missing_count.alias("missing_count"),
            percent(missing_count, row_count).alias("missing_pct"),
            "distinct_count",
            percent("distinct_count", "present").alias("distinct_pct"),
            "min_value",
            "max_value",
            "mean_value",
            when(is_numeric, col("negatives")).alias("negative_count"),
        )

    def common_values(self, places: int = 10) -> DataFrame:
        """Return the ``places`` most frequent values of each numeric column, to help spot defaults and error codes."""
        sort_order = [
            ("row_count", "descending"),
            ("value", "ascending"),
            ("integer", "ascending"),
        ]
        candidates = _contenders(self._shortlisted(places), places, sort_order)
        top_values = limit_per_group(
            candidates, ["column_name"], [desc("row_count"), "value", "integer"], places
        )
        return self._with_pct(
            top_values.select("column_name", "position", "value", "row_count")
        )

    def extreme_values(self, places: int = 5) -> DataFrame:
        """Return the ``places`` lowest and highest distinct values of each numeric column, with their frequencies."""
        value, integer = col("value"), col("integer")
        sort_keys = stack(
            lit(2),
            lit("lowest"),
            value,
            integer,
            lit("highest"),
            -value,
            bitwise_not(integer),
        )
        counts = (
            self._shortlisted(places)
            if "number_counts" in vars(self)
            else self._count_numbers(outermost=places)
        )
        sort_orders = [
            [("value", direction), ("integer", direction)]
            for direction in ("ascending", "descending")
        ]
        candidates = _contenders(counts, places, *sort_orders)
        stacked = candidates.select(
            "column_name",
            value,
            "row_count",
            sort_keys.alias("side", "inward", "exactly"),
        )
        extremes = limit_per_group(
            stacked, ["column_name", "side"], ["inward", "exactly"], places
        )
        return extremes.select("column_name", "side", "position", "value", "row_count")

    def category_counts(self) -> DataFrame:
        """Return the frequency of each value in each categorical column."""
        return self._with_pct(self.text_counts)

    def special_characters(self) -> DataFrame:
        """Count the values in each categorical column whose characters or padding often break downstream steps."""
        value = col("value")
        row_count = col("row_count")
        counts = _pad_missing_columns(categorical_columns(self.table), self.text_counts)
        return counts.groupBy("column_name").agg(
            total(row_count).alias("value_rows"),
            *[
                total(when(value.rlike(pattern), row_count)).alias(name)
                for name, pattern in _SUSPECT_TEXT_PATTERNS.items()
            ],
            F.max(length(value)).alias("max_length"),
        )

    def missing_patterns(self) -> DataFrame:
        """Return each combination of columns that are missing together, with its row count."""
        names = F.filter(
            lit(self.table.columns), lambda _, index: col("missing")[index]
        )
        patterns = self.missing_counts.select(
            array_join(names, ",").alias("missing_columns"),
            F.size(names).alias("missing_count"),
            "row_count",
        )
        return self._with_pct(patterns)

    def missing_dendrogram(self) -> DataFrame:
        """Cluster columns by missingness using single linkage, returning one row per column pair.

        ``differing_rows`` counts rows where exactly one column is missing, and ``both_missing`` rows where both are.
        ``merge_height`` is the distance at which the two join the same cluster, using ``differing_rows`` as the metric.
        """
        num_columns = len(self.table.columns)
        names = lit(self.table.columns)
        # Exploding ``missing`` directly would make Spark push a size filter down to the scan and build it for every row.
        column_index = explode(lit(list(range(num_columns))))
        flag_pairs = (
            _append_placeholder_row(
                self.missing_counts,
                array_repeat(lit(False), num_columns).alias("missing"),
            )
            .withColumn("x", column_index)
            .withColumn("y", column_index)
        )
        missing = col("missing")
        row_count = col("row_count")
        x_missing = missing[col("x")]
        y_missing = missing[col("y")]
        distances = flag_pairs.groupBy("x", "y").agg(
            total(when(x_missing != y_missing, row_count)).alias("differing_rows"),
            total(when(x_missing & y_missing, row_count)).alias("both_missing"),
        )
        matrix = distances.agg(sort_array(collect_list(struct("*"))).alias("pair"))
        linkage = matrix.withColumn(
            "merge_height", _single_linkage(col("pair.differing_rows"), num_columns)
        )
        return (
            linkage.select(inline(arrays_zip("pair", "merge_height")))
            .filter("pair.x < pair.y")
            .select(
                names[col("pair.x")].alias("column_x"),
                names[col("pair.y")].alias("column_y"),
                "pair.differing_rows",
                "pair.both_missing",
                "merge_height",
            )
        )

    def _count_numbers(self, outermost: int | None = None) -> DataFrame:
        """Compute ``number_counts`` per chunk, then merge the partial counts across as many tasks as needed.

        If ``outermost`` is set, each chunk emits only that many of its lowest and highest values per column. Counts
        for the global extremes stay exact, because a global extreme is also an extreme in every chunk that contains it.
        Counts for all other values may be incomplete.
        """
        numeric, integral = self.numeric, self.integral
        keys = ["number", "integer", "fraction"]
        count_cols = ["row_count", *[f"without_{i}" for i in range(len(numeric))]]

        def count_chunk(chunk: pa.Table) -> Iterator[pa.RecordBatch]:
            null_masks = [chunk[name].is_null().to_numpy() for name in numeric]
            for i, name in enumerate(numeric):
                # Adding zero normalizes -0.0 to 0.0.
                non_null = chunk[name].drop_null().to_numpy() + 0
                values, counts = np.unique(non_null, return_counts=True)
                missing_bins = [
                    np.searchsorted(values, non_null[mask[~null_masks[i]]])
                    for mask in null_masks
                ]
                size = len(values)
                int_values = (
                    pa.array(values, pa.int64())
                    if name in integral
                    else pa.nulls(size, pa.int64())
                )
                float_values = (
                    pa.nulls(size, pa.float64())
                    if name in integral
                    else pa.array(values, pa.float64())
                )
                count_arrays = [
                    pa.array(arr)
                    for arr in (
                        counts,
                        *[np.bincount(bins, minlength=size) for bins in missing_bins],
                    )
                ]
                columns = [
                    pa.array(np.full(size, i, np.int32)),
                    int_values,
                    float_values,
                    *count_arrays,
                ]
                batch = pa.record_batch(columns, keys + count_cols)
                should_prune = outermost is not None and 0 < 2 * outermost < size
                yield from (
                    (batch[:outermost], batch[size - outermost :])
                    if should_prune
                    else (batch,)
                )

        schema = ", ".join(
            [
                "number int, integer long, fraction double",
                *[f"{name} long" for name in count_cols],
            ]
        )
        partial_counts = map_chunks_and_repartition(
            self.plain.select(*numeric or [lit(0)]), count_chunk, schema, *keys
        )
        merged_counts = partial_counts.groupBy(*keys).agg(
            *[total(name).alias(name) for name in count_cols]
        )
        column_name = lit(numeric).cast("array<string>")[col("number")]
        value = coalesce("fraction", col("integer").cast("double"))
        return merged_counts.select(
            column_name.alias("column_name"),
            value.alias("value"),
            "integer",
            *count_cols,
        )

    def _key(self) -> str | None:
        """Return the integral column with the highest cardinality, if any, for use as the key column."""
        return max(
            (name for name in self.extents if name in self.integral),
            key=self.distinct_count,
            default=None,
        )

    def _store_shortlist(self) -> None:
        """Materialize a pruned copy of ``number_counts`` if most of its rows are singleton keys (occurring once).

        The lowest and highest keys are retained. Any other singleton key can be pruned: it is not an extreme value,
        and cannot rank among the most frequent because ties are broken by the lower value.
        """
        is_key = col("column_name") == self._key()
        value = col("value")
        buckets = self.number_figures.filter(is_key).collect()
        singleton_count = sum(bucket.singles for bucket in buckets)
        if len(buckets) < _SHORTLIST_SIZE or 2 * singleton_count <= sum(
            map(self.distinct_count, self.numeric)
        ):
            return
        # Buckets are disjoint, so at least n keys are <= the n-th smallest bucket minimum (and likewise for maxima).
        lower_bound = sorted(bucket.min_value for bucket in buckets)[
            _SHORTLIST_SIZE - 1
        ]
        upper_bound = sorted(bucket.max_value for bucket in buckets)[-_SHORTLIST_SIZE]
        is_prunable = (
            is_key
            & (col("row_count") == 1)
            & (value > lower_bound)
            & (value < upper_bound)
        )
        self._shortlist = materialize(
            self.number_counts.filter(~is_prunable), compact=True
        )

    def _shortlisted(self, places: int = 0) -> DataFrame:
        """Return the pruned counts if they exist and cover ``places`` keys at each end, else ``number_counts``."""
        return (
            self.number_counts
            if self._shortlist is None or places > _SHORTLIST_SIZE
            else self._shortlist
        )

    def _with_possible_repeats(self) -> DataFrame:
        """Flag candidate duplicates in ``_may_repeat``. A row can be a duplicate only if its key repeats or is null."""
        key = self._key()
        if key is None:
            return self.table.withColumn("_may_repeat", lit(True))
        duplicate_keys = self._shortlisted().filter(
            (col("column_name") == key) & (col("row_count") > 1)
        )
        flagged = with_bloom_filter_flag(
            self.table, duplicate_keys.select(col("integer").alias(key)), "_may_repeat"
        )
        return flagged.withColumn("_may_repeat", col("_may_repeat") | isnull(key))

    def _count_rows(self, flagged: DataFrame) -> DataFrame:
        """Compute ``row_counts``. Only rows flagged ``_may_repeat`` are deduplicated by hash; the rest are unique."""
        # Spark's hash skips nulls, so also group by the missing-value pattern to capture their positions.
        digests = [xxhash64(lit(seed), *self.table.columns) for seed in (1, 2)]
        hashes = {
            f"_hash_{i}": when(col("_may_repeat"), digest)
            for i, digest in enumerate(digests)
        }
        hash_counts = _count_row_frequencies(
            normalize_values(flagged.withColumns(hashes)).select(
                *hashes, *self._missing_bits()
            )
        )
        distinct_rows = when(isnull("_hash_0"), col("row_count")).otherwise(1)
        aggs = F.sum("row_count").alias("row_count"), total(distinct_rows).alias(
            "different_rows"
        )
        return self._patterns(
            hash_counts.groupBy(*hash_counts.columns[len(hashes) : -1]).agg(*aggs)
        )

    def _missing_bits(self) -> list[Column]:
        """Pack each row's missing-value flags into integer bitmasks, which are much faster to group by."""
        names = self.table.columns
        column_groups = [
            names[start : start + _BITS_PER_WORD]
            for start in range(0, len(names), _BITS_PER_WORD)
        ]
        masks = [
            sum(isnull(name).cast("long") * 2**bit for bit, name in enumerate(group))
            for group in column_groups
        ]
        return [mask.alias(f"_missing_{i}") for i, mask in enumerate(masks)]

    def _patterns(self, counts: DataFrame) -> DataFrame:
        """Unpack a frequency table's ``_missing_bits`` bitmasks into the boolean array ``missing``."""
        bit_positions = [
            divmod(index, _BITS_PER_WORD) for index in range(len(self.table.columns))
        ]
        flags = array(
            *[getbit(f"_missing_{word}", lit(bit)) == 1 for word, bit in bit_positions]
        )
        return counts.select(
            flags.alias("missing"), *[name for name in counts.columns if name[0] != "_"]
        )

    def _all_rows(self) -> Column:
        return lit(self.row_count).cast("long")

    def _with_pct(self, counts: DataFrame) -> DataFrame:
        return counts.withColumn("pct", percent("row_count", self._all_rows()))


def findings(column_summary: DataFrame, special_characters: DataFrame) -> DataFrame:
    """Return potential data quality issues, one row per column and ``finding``, with the affected row count."""
    issue_counts = union_all([column_summary, special_characters]).select(
        "column_name",
        col("missing_count").alias("missing_values"),
        col("negative_count").alias("negative_values"),
        when(col("distinct_count") == 1, col("row_count") - col("missing_count")).alias(
            "constant"
        ),
        col("control_rows").alias("control_characters"),
        col("padded_rows").alias("padded_text"),
        col("empty_rows").alias("empty_text"),
    )
    return issue_counts.unpivot("column_name", None, "finding", "row_count").filter(
        col("row_count") > 0
    )


def compute_drift(
    baseline: DataFrame, current: DataFrame, column_exprs: Mapping[str, Column]
) -> DataFrame:
    """Measure each column's distribution drift from ``baseline`` to ``current``, treating missing as a value.

    Columns are compared by value, or by their expression in ``column_exprs`` if one is given.
    ``distance`` is the total variation distance, from 0 to 1: the fraction of rows that would have to change for the
    distributions to match. ``new_values`` counts the values found only in ``current``, and ``new_pct`` is the
    percentage of its rows that contain them.
    """

    def count_values(df: DataFrame, count_col: str) -> DataFrame:
        exprs = [
            column_exprs.get(column, col(column)).cast("string").alias(column)
            for column in baseline.columns
        ]
        values = (
            normalize_values(df)
            .select(*exprs)
            .unpivot([], baseline.columns, "column_name", "value")
        )
        return _count_row_frequencies(values).withColumnRenamed("row_count", count_col)

    def percent_where(condition: Column, count_col: str) -> Column:
        return percent(total(when(condition, col(count_col))), F.sum(count_col))

    combined_counts = (
        union_all([count_values(baseline, "before"), count_values(current, "after")])
        .groupBy("column_name", "value")
        .agg(total("before").alias("before"), total("after").alias("after"))
    )
    frequency_diff = try_divide("after", lit(current.count())) - try_divide(
        "before", lit(baseline.count())
    )
    is_new = col("before") == 0
    return combined_counts.groupBy("column_name").agg(
        (F.sum(F.abs(frequency_diff)) / 2).alias("distance"),
        count_if(is_new).alias("new_values"),
        percent_where(is_new, "after").alias("new_pct"),
        percent_where(isnull("value"), "before").alias("missing_pct_before"),
        percent_where(isnull("value"), "after").alias("missing_pct_after"),
    )


def approximate_distinct_counts(df: DataFrame) -> DataFrame:
    """Return each column's approximate distinct count and its exact non-missing and missing counts.

    Scans once and shuffles a fixed-size HLL sketch per column and task, whereas an exact count shuffles every value.
    """
    # The generator keeps hashing in whole-stage codegen; inside the sketch aggregate it would be interpreted.
    hashes = struct(*[fingerprint(name).alias(name) for name in df.columns])
    hashed = normalize_values(df).select(inline(array(hashes)))
    column_aggs = [
        struct(lit(name), F.count(name), F.count("*"), build_hll_sketch(name))
        for name in df.columns
    ]
    partial_stats = hashed.groupBy(sketch_merge_salt()).agg(
        array(*column_aggs).alias("columns")
    )
    return (
        _pad_missing_columns(
            df.columns,
            partial_stats.select(
                inline("columns").alias("column_name", "values", "rows", "sketch")
            ),
        )
        .groupBy("column_name")
        .agg(
            total("values").alias("value_rows"),
            total(col("rows") - col("values")).alias("missing_count"),
            least(estimate_distinct_count("sketch"), total("values")).alias(
                "approx_distinct"
            ),
        )
    )


def _contenders(
    number_counts: DataFrame, places: int, *sort_orders: Sequence[tuple[str, str]]
) -> DataFrame:
    """Select the top ``places`` values per chunk and column for each sort order, so no task sorts all the values."""

    def select_top_k(chunk: pa.Table) -> Iterator[pa.RecordBatch]:
        for name in chunk["column_name"].unique():
            column_counts = chunk.filter(
                pc.equal(chunk["column_name"], name)
            ).combine_chunks()
            top_indices = [
                pc.select_k_unstable(column_counts, max(places, 1), order)
                for order in sort_orders
            ]
            yield from column_counts.take(
                pa.concat_arrays(top_indices).unique()
            ).to_batches()

    counts = number_counts.select("column_name", "value", "integer", "row_count")
    return map_chunks(
        counts,
        select_top_k,
        "column_name string, value double, integer long, row_count long",
    )


def _pad_missing_columns(columns: Sequence[str], counts: DataFrame) -> DataFrame:
    """Append a placeholder row per column so that columns with no values still appear in the output."""
    return _append_placeholder_row(
        counts, explode(lit(list(columns)).cast("array<string>")).alias("column_name")
    )


def _append_placeholder_row(counts: DataFrame, key: Column) -> DataFrame:
    return union_all(
        [counts, counts.sparkSession.range(1, numPartitions=1).select(key)]
    )


def _get_columns_by_type(df: DataFrame, data_type: type) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, data_type)]


def _count_row_frequencies(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(F.count("*").alias("row_count"))


def _single_linkage(distances: Column, size: int) -> Column:
    """Compute the minimax path distance for every pair, using Floyd-Warshall with max in place of addition.

    The input and the result are both square matrices flattened in row-major order.
    """

    def relax_paths(matrix: Column, via: Column) -> Column:
        def relax_pair(distance: Column, index: Column) -> Column:
            column = index % size
            return least(
                distance,
                greatest(matrix[index - column + via], matrix[via * size + column]),
            )

        return transform(matrix, relax_pair)

    return aggregate(
        sequence(lit(0), lit(size - 1)), distances.cast("array<long>"), relax_paths
    )
