"""DuckDB SQL equivalents of the jobs in ``incremental``."""

from footfall.plans.shared_sql import (
    DATE_KEY,
    DAY_TYPE,
    LATEST_DELIVERIES,
    RECORD_COLUMNS,
    TOTAL_COUNTS,
)
from footfall.schemas import RECORD

_SAME_RECORD = " AND ".join(
    f"latest.{column} IS NOT DISTINCT FROM loaded.{column}" for column in RECORD.names
)

INCREMENTAL_LOAD = f"""
SELECT {RECORD_COLUMNS}, {DATE_KEY} AS date_key, {DAY_TYPE} AS day_type
FROM {LATEST_DELIVERIES}
WHERE coalesce(record_id > (SELECT max(record_id) FROM hourly_readings), true)
"""

AUDIT_INCREMENTAL_LOAD = f"""
SELECT latest.record_id, deliveries,
       CASE WHEN {_SAME_RECORD} THEN 'unchanged'
            WHEN loaded.record_id IS NOT NULL THEN 'changed'
            WHEN latest.record_id < mark THEN 'skipped'
            ELSE 'new' END AS change_type,
       coalesce(latest.hourly_counts, 0) - coalesce(loaded.hourly_counts, 0) AS count_delta,
       change_type IN ('changed', 'skipped') AS missed_by_offset_load
FROM {LATEST_DELIVERIES} latest
CROSS JOIN (SELECT max(record_id) AS mark FROM hourly_readings)
LEFT JOIN (SELECT DISTINCT * FROM hourly_readings) loaded ON latest.record_id = loaded.record_id
"""

UPSERT_READINGS = f"""
SELECT {RECORD_COLUMNS}, delivery_id FROM {LATEST_DELIVERIES}
UNION ALL
SELECT DISTINCT *, NULL FROM hourly_readings ANTI JOIN reading_updates USING (record_id)
"""

MAINTAIN_HOURLY_PATTERN = f"""
SELECT sensor_id, day, time, count(*) AS records, count(hourly_counts) AS readings, {TOTAL_COUNTS} AS total_counts,
       avg(hourly_counts) AS avg_hourly_counts
FROM ({UPSERT_READINGS})
GROUP BY ALL
"""
