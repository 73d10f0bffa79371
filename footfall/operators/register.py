"""Change detection and version history for the sensor register, built from periodic full snapshots.

Rows are deduplicated within each snapshot first, so a sensor has at most one row per snapshot. Attributes are
compared without normalization: null equals null, NaN equals NaN, and case and whitespace are significant.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_set,
    count_distinct,
    equal_null,
    get,
    inline,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    trunc,
    when,
)
from pyspark.sql.window import WindowSpec

from footfall.functions.text import concat_matching_names
from footfall.operators.joins import union_all
from footfall.operators.prepare import filter_valid_dates, filter_not_null
from footfall.operators.tallies import merged_mean, tally
from footfall.schemas import SENSOR

STATE_COLUMNS = SENSOR.names[1:]


def detect_snapshot_changes(snapshots: DataFrame) -> DataFrame:
    """Return sensors ``added``, ``dropped`` or ``changed`` between consecutive snapshots, with the changed columns."""
    snapshot_date = col("pulled_on")
    previous_date = col("previous_pull")
    next_date = col("next_pull")
    # There is at most one snapshot per day, so the dates are small enough to broadcast regardless of register size.
    compared = (
        snapshots.distinct()
        .join(broadcast(_build_snapshot_sequence(snapshots)), "pulled_on")
        .withColumns(
            {
                "in_previous": lag(snapshot_date)
                .over(_sensor_snapshot_window())
                .eqNullSafe(previous_date),
                "in_next": lead(snapshot_date)
                .over(_sensor_snapshot_window())
                .eqNullSafe(next_date),
                "differing": concat_matching_names(_column_change_flags()),
            }
        )
    )

    def build_change(
        to_date: Column, from_date: Column, change_type: Column, columns: Column
    ) -> Column:
        fields = {
            "pulled_on": to_date,
            "previous_pull": from_date,
            "change_type": change_type,
            "changed_columns": columns,
        }
        return struct(*[value.alias(name) for name, value in fields.items()])

    upsert_event = build_change(
        snapshot_date,
        previous_date,
        when(~col("in_previous"), "added").when(col("differing") != "", "changed"),
        when(col("in_previous"), col("differing")),
    )
    drop_event = build_change(
        next_date,
        snapshot_date,
        when(~col("in_next"), "dropped"),
        lit(None).cast("string"),
    )
    candidates = compared.select("sensor_id", inline(array(upsert_event, drop_event)))
    return filter_not_null(candidates, "pulled_on", "previous_pull", "change_type")


def versions(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per sensor version, from ``valid_from`` to ``valid_to`` (exclusive).

    A sensor missing from a snapshot keeps its version open. Reverting to an earlier state creates a new version.
    """
    window = _sensor_snapshot_window()
    is_new = reduce(
        or_, _column_change_flags().values(), lag("pulled_on").over(window).isNull()
    )
    version_starts = snapshots.distinct().withColumn("is_new", is_new).filter("is_new")
    return version_starts.select(
        "sensor_id",
        row_number().over(window).alias("version_no"),
        col("pulled_on").alias("valid_from"),
        lead("pulled_on").over(window).alias("valid_to"),
        *STATE_COLUMNS,
    )


def merge_pulls(history: DataFrame, pulls: DataFrame) -> DataFrame:
    """Merge later snapshots into a history built by ``versions``. Reapplying a merged snapshot is a no-op."""
    known_states = history.select(
        "sensor_id", col("valid_from").alias("pulled_on"), *STATE_COLUMNS
    )
    return versions(known_states.unionByName(pulls))


def aggregate_traffic_by_status(readings: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Aggregate monthly traffic by each sensor's status in its latest snapshot on or before the reading date.

    ``known`` is false if there is no such snapshot. The as-of join unions daily aggregates and snapshots into one
    timeline per sensor and forward-fills the status, so a reading never matches more than one snapshot.
    """
    daily = tally(filter_valid_dates(readings), "sensor_id", "calendar_date")
    statuses = snapshots.select("sensor_id", "pulled_on", "status").distinct()
    states = statuses.select(
        "sensor_id",
        col("pulled_on").alias("calendar_date"),
        struct("status").alias("state"),
    )
    fill_window = (
        Window.partitionBy("sensor_id")
        .orderBy("calendar_date", isnull("state"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    timeline = union_all([daily, states]).withColumn(
        "state", last("state", ignorenulls=True).over(fill_window)
    )
    return (
        filter_not_null(timeline, "row_count")
        .groupBy(
            trunc("calendar_date", "month").alias("month_start"),
            isnotnull("state").alias("known"),
            col("state.status").alias("status"),
        )
        .agg(
            F.sum("row_count").alias("row_count"),
            count_distinct("sensor_id").alias("sensors"),
            merged_mean().alias("avg_hourly_counts"),
        )
    )


def _build_snapshot_sequence(snapshots: DataFrame) -> DataFrame:
    dates = snapshots.agg(sort_array(collect_set("pulled_on")).alias("dates"))
    return dates.select(
        "dates", posexplode("dates").alias("index", "pulled_on")
    ).select(
        "pulled_on",
        get("dates", col("index") - 1).alias("previous_pull"),
        get("dates", col("index") + 1).alias("next_pull"),
    )


def _column_change_flags() -> dict[str, Column]:
    """Return a flag per state column that is true if its value differs from the sensor's previous snapshot."""
    window = _sensor_snapshot_window()
    return {name: ~equal_null(name, lag(name).over(window)) for name in STATE_COLUMNS}


def _sensor_snapshot_window() -> WindowSpec:
    return Window.partitionBy("sensor_id").orderBy("pulled_on")
