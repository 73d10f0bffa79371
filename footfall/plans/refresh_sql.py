"""DuckDB SQL equivalents of the ``refresh`` plans, composed from the per-table queries."""

from footfall.plans import comparisons_sql, loading_sql, staging_sql, summaries_sql
from footfall.plans.shared_sql import RECORD_COLUMNS

_TABLES = {
    "pedestrian_per_hour": (staging_sql.STAGE_HOURLY_COUNTS, "hourly_counts"),
    "sensor": (staging_sql.STAGE_SENSORS, "0"),
    "top_n_locations_by_day": (
        summaries_sql.RANK_LOCATIONS_BY_DAY,
        "avg_hourly_counts",
    ),
    "top_n_locations_by_month": (
        summaries_sql.RANK_LOCATIONS_BY_MONTH,
        "avg_hourly_counts",
    ),
    "hourly_counts_decline_lockdown": (
        comparisons_sql.LOCKDOWN_DECLINE,
        "declined_avg_hourly_counts",
    ),
    "hourly_counts_growth_after_lockdown": (
        comparisons_sql.GROWTH_AFTER_LOCKDOWN,
        "growth_avg_hourly_counts",
    ),
    "avg_hourly_counts_by_day_time": (
        summaries_sql.HOURLY_PATTERN_BY_DAY,
        "avg_hourly_counts",
    ),
    "avg_hourly_counts_weekday_weekend": (
        summaries_sql.HOURLY_PATTERN_BY_DAY_TYPE,
        "avg_hourly_counts",
    ),
}

REFRESH_WITH_RESTART = "UNION ALL".join(f"""
    SELECT '{table}' AS table_name, count(*) AS row_count, coalesce(sum({measure}), 0)::DOUBLE AS measure_total
    FROM ({query})
    """ for table, (query, measure) in _TABLES.items())

FULL_REFRESH = f"""
WITH hourly_readings AS MATERIALIZED (SELECT {RECORD_COLUMNS} FROM ({loading_sql.LOAD_COUNT_PAGES})),
sensor_locations AS MATERIALIZED (
    SELECT DISTINCT ON (sensor_id) * FROM ({loading_sql.LOAD_SENSOR_PAGES}) WHERE sensor_id IS NOT NULL)
{REFRESH_WITH_RESTART}
"""
