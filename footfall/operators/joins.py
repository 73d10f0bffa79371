"""Joins and unions used throughout the library.

The sensor register grows with the network, so nothing here forces a broadcast. Spark broadcasts a side whose measured
size is under ``spark.sql.autoBroadcastJoinThreshold`` and shuffles it otherwise.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from footfall.operators.prepare import with_non_inlined_column
from footfall.session import BROADCAST_ROWS, get_size_limit
from footfall.sources.scratch import materialize

LOCATION_COLUMNS = ("sensor_description", "latitude", "longitude", "location")


def with_location(
    summary_df: DataFrame,
    sensors_df: DataFrame,
    columns: Sequence[str] = LOCATION_COLUMNS,
) -> DataFrame:
    """Append sensor register columns to an aggregate, dropping unregistered sensors."""
    return summary_df.join(
        sensors_df.select("sensor_id", *columns), "sensor_id"
    ).select(*summary_df.columns, *columns)


def filter_registered_sensors(
    summary_df: DataFrame, sensors_df: DataFrame
) -> DataFrame:
    """Keep the rows of an aggregate whose sensor is in the register."""
    return summary_df.join(sensors_df, "sensor_id", "left_semi").select(
        *summary_df.columns
    )


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join on ``keys`` with null-safe equality. Key columns appear once."""
    right_key_aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_key_aliases.items()
    ]
    return left_df.join(
        right_df.withColumnsRenamed(right_key_aliases), join_conditions, how
    ).drop(*right_key_aliases.values())


def natural_join(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Run a null-safe inner join on all columns common to both sides."""
    join_keys = [column for column in left_df.columns if column in right_df.columns]
    if not join_keys:
        raise ValueError("the two results share no column to match on")
    return null_safe_join(left_df, right_df, join_keys)


def materialize_and_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Materialize a lookup table that has one row per key, and join ``df`` to it with ``skew_safe_join``."""
    return skew_safe_join(df, materialize(lookup_df), keys, how)


def skew_safe_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join unaggregated, possibly skewed rows to a materialized lookup table with one row per key.

    A small lookup table is broadcast, which avoids shuffling ``df``. Keys compress so well that file size alone is
    unreliable, so the table must also have at most ``spark.footfall.broadcastRows`` rows.

    For a large lookup table, adaptive query execution splits a skewed key across tasks. This requires each side to have
    its own shuffle, which is why ``lookup_df`` must be materialized. It also requires that no downstream step relies on
    the join's output partitioning, which is why the first join key is recomputed.
    """
    if lookup_df.count() > get_size_limit(lookup_df.sparkSession, BROADCAST_ROWS):
        lookup_df = lookup_df.hint("merge")
    return with_non_inlined_column(
        df.join(lookup_df, list(keys), how), keys[0], col(keys[0])
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_labelled(label_col: str, dfs_by_name: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a ``label_col`` column with the name of each row's source."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs_by_name.items()
    )
