"""Skew-resistant joins that stay balanced even if one key has a third of all rows, regardless of session config."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from footfall.session import BROADCAST_ROWS, get_size_limit

_ROWS_PER_SALT_BUCKET = 256
_MAX_SALT_BUCKETS = 16_384
# A key outside the N largest has less than 1/N of the rows, so it needs no salting.
_MAX_SKEWED_KEYS = 20_000


def find_skewed_keys(groups: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a capped list of the largest keys by ``members``, each with its salt bucket count in ``slices``."""
    largest_groups = groups.filter(col("members") > _ROWS_PER_SALT_BUCKET).orderBy(
        desc("members"), *keys
    )
    num_buckets = least(
        ceil(col("members") / _ROWS_PER_SALT_BUCKET), lit(_MAX_SALT_BUCKETS)
    )
    return broadcast(
        largest_groups.limit(_MAX_SKEWED_KEYS).select(
            *keys, num_buckets.alias("slices")
        )
    )


def with_salt(
    df: DataFrame,
    skewed_keys: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
) -> DataFrame:
    """Add the salt column ``slice``: a hash bucket of ``salt_columns`` for skewed keys, and 0 for all others."""
    salt = pmod(xxhash64(*salt_columns), coalesce("slices", lit(1)))
    return (
        df.join(skewed_keys, list(keys), "left")
        .withColumn("slice", salt)
        .drop("slices")
    )


def salted_join(
    df: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``groups``, a materialized table with one row per join key and its row count in ``members``.

    Rows with a skewed key are distributed across salt buckets, and the key's row in ``groups`` is replicated to each.
    """
    skewed_keys = find_skewed_keys(groups, keys)
    all_salts = explode(sequence(lit(0).cast("long"), coalesce("slices", lit(1)) - 1))
    replicated = (
        groups.join(skewed_keys, list(keys), "left")
        .withColumn("slice", all_salts)
        .drop("slices", "members")
    )
    return (
        with_salt(df, skewed_keys, keys, salt_columns)
        .join(replicated, [*keys, "slice"], how)
        .drop("slice")
    )


def apply_join_hint(df: DataFrame, num_rows: int) -> DataFrame:
    """Hint how to join a narrow table of ``num_rows`` fixed-size rows to texts, which are expensive to shuffle.

    Tables of up to ``spark.footfall.broadcastRows`` rows are broadcast, so the texts are not shuffled. Larger tables
    use a shuffle hash join, so the texts are shuffled once but never sorted.
    """
    return df.hint(
        "broadcast"
        if num_rows <= get_size_limit(df.sparkSession, BROADCAST_ROWS)
        else "shuffle_hash"
    )
