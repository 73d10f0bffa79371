"""DuckDB SQL equivalents of the ``updates`` queries: a full rebuild of the six summaries from the updated inputs."""

from footfall.plans import comparisons_sql, summaries_sql
from footfall.plans.incremental_sql import UPSERT_READINGS
from footfall.plans.shared_sql import LOCATION, RECORD_COLUMNS

# Maps each summary table to its query and its period, hour, measure and rank columns (NULL if not applicable).
_SUMMARIES = {
    "top_n_locations_by_day": (
        summaries_sql.RANK_LOCATIONS_BY_DAY,
        "day NULL avg_hourly_counts rank",
    ),
    "top_n_locations_by_month": (
        summaries_sql.RANK_LOCATIONS_BY_MONTH,
        "month NULL avg_hourly_counts rank",
    ),
    "hourly_counts_decline_lockdown": (
        comparisons_sql.LOCKDOWN_DECLINE,
        "NULL NULL declined_avg_hourly_counts NULL",
    ),
    "hourly_counts_growth_after_lockdown": (
        comparisons_sql.GROWTH_AFTER_LOCKDOWN,
        "NULL NULL growth_avg_hourly_counts NULL",
    ),
    "avg_hourly_counts_by_day_time": (
        summaries_sql.HOURLY_PATTERN_BY_DAY,
        "day time avg_hourly_counts NULL",
    ),
    "avg_hourly_counts_weekday_weekend": (
        summaries_sql.HOURLY_PATTERN_BY_DAY_TYPE,
        "day_type time avg_hourly_counts NULL",
    ),
}

_SUMMARY_ROWS = "UNION ALL".join(
    """
    SELECT '{}' AS table_name, sensor_id, {}::VARCHAR AS period, {}::INT AS time, {} AS measure, {}::INT AS rank, {}
    FROM ({})
    """.format(table, *columns.split(), LOCATION, query)
    for table, (query, columns) in _SUMMARIES.items()
)

REFRESH_FROM_DELIVERY = f"""
WITH current_records AS MATERIALIZED (SELECT {RECORD_COLUMNS} FROM ({UPSERT_READINGS}))
SELECT table_name, sensor_id, period, time, measure, rank
FROM (WITH hourly_readings AS (FROM current_records) {_SUMMARY_ROWS})
"""

REFRESH_FROM_REGISTER_PULL = f"""
WITH sensor_locations AS (
    SELECT DISTINCT * FROM sensor_snapshots WHERE pulled_on = (SELECT max(pulled_on) FROM sensor_snapshots))
SELECT table_name, sensor_id, count(*) AS row_count, sum(rank)::BIGINT AS rank_total, {LOCATION}
FROM ({_SUMMARY_ROWS})
GROUP BY ALL
"""
