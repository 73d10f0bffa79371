"""Fixed-size sketches for approximate distinct counts on columns too large to count exactly."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    spark_partition_id,
    when,
    xxhash64,
)

# 2^15 buckets give a standard error of about 0.6%.
_LOG2_BUCKETS = 15
_NUM_SALT_BUCKETS = 256


def fingerprint(column: Column | str, *other_columns: Column | str) -> Column:
    """Return a 64-bit hash of the values, or null if ``column`` is null.

    Hashing is needed because sketches support few input types and ignore empty strings.
    """
    return when(isnotnull(column), xxhash64(column, *other_columns))


def build_hll_sketch(column: Column | str) -> Column:
    """Aggregate function: build a HyperLogLog sketch of non-null integers, such as IDs or fingerprints."""
    return hll_sketch_agg(column, _LOG2_BUCKETS)


def estimate_distinct_count(sketches: Column | str) -> Column:
    """Aggregate function: merge the sketches and estimate the distinct count."""
    return hll_sketch_estimate(hll_union_agg(sketches))


def sketch_merge_salt() -> Column:
    """Return a salt for two-stage aggregation, so no single task has to merge every partition's sketch."""
    return (spark_partition_id() % _NUM_SALT_BUCKETS).alias("_lane")
