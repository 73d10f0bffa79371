"""Resolve sensor replacement chains from the notes in the sensor register."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, regexp_extract

from footfall.operators.joins import union_all
from footfall.sources.scratch import materialize

_SUCCESSOR_PATTERN = r"Replaced by sensor (\d+)"


def resolve_final_successors(sensors_df: DataFrame) -> DataFrame:
    """Return the ``final_sensor_id`` of each sensor's replacement chain and the number of ``hops`` to reach it.

    An unregistered successor ends the chain. Sensors that lead into a cycle are excluded.

    Uses pointer jumping: each unresolved path is extended by its target's path, so a chain of n hops takes about
    log2(n) iterations, each over unresolved paths only. Every iteration resolves at least one path while an acyclic
    chain remains, so an iteration that resolves none means only cycles are left.
    """
    paths_df = materialize(_init_successor_paths(sensors_df))
    resolved_dfs = []
    while not paths_df.filter("finished").isEmpty():
        resolved_dfs.append(paths_df.filter("finished"))
        unresolved_df = paths_df.filter(~col("finished"))
        paths_df = materialize(
            _extend_paths(unresolved_df, union_all([unresolved_df, *resolved_dfs]))
        )
    return union_all([paths_df.limit(0), *resolved_dfs]).select(
        "sensor_id", col("target").alias("final_sensor_id"), col("hops").cast("int")
    )


def _init_successor_paths(sensors_df: DataFrame) -> DataFrame:
    """Build a path from each sensor to its direct successor, or a finished zero-hop path if it has none."""
    successor_id = regexp_extract("note", _SUCCESSOR_PATTERN, 1).try_cast("long")
    registered_df = sensors_df.select(col("sensor_id").alias("successor"))
    replacements_df = sensors_df.filter(col("note").rlike(_SUCCESSOR_PATTERN)).select(
        "sensor_id", successor_id.alias("successor")
    )
    edges_df = replacements_df.join(registered_df, "successor", "left_semi")
    return sensors_df.join(edges_df, "sensor_id", "left").select(
        "sensor_id",
        coalesce("successor", "sensor_id").alias("target"),
        isnotnull("successor").cast("long").alias("hops"),
        isnull("successor").alias("finished"),
    )


def _extend_paths(paths_df: DataFrame, all_paths_df: DataFrame) -> DataFrame:
    prefixes_df = paths_df.select(
        "sensor_id", col("target").alias("via"), col("hops").alias("hops_before")
    )
    suffixes_df = all_paths_df.withColumnRenamed("sensor_id", "via")
    return prefixes_df.join(suffixes_df, "via").select(
        "sensor_id",
        "target",
        (col("hops_before") + col("hops")).alias("hops"),
        "finished",
    )
