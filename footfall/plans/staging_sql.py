"""DuckDB SQL equivalents of the ``staging`` plans."""

from footfall.plans.shared_sql import (
    DATE_KEY,
    DAY_TYPE,
    RECORD_COLUMNS,
    SENSORS,
    TOTAL_COUNTS,
)

STAGE_HOURLY_COUNTS = (
    f"SELECT *, {DATE_KEY} AS date_key, {DAY_TYPE} AS day_type FROM hourly_readings"
)

STAGE_SENSORS = f"SELECT * FROM {SENSORS}"

QUERY_STAGED_TABLES = f"""
SELECT status, day_type, count(DISTINCT sensor_id) AS sensors, count(*) AS row_count,
       avg(hourly_counts) AS avg_hourly_counts
FROM ({STAGE_HOURLY_COUNTS}) JOIN sensor_locations USING (sensor_id)
WHERE date_key BETWEEN '20220101' AND '20220630'
GROUP BY ALL
"""

STAGE_APPEND = f"""
SELECT year, month, count(*) AS row_count, count(DISTINCT record_id) AS distinct_records,
       {TOTAL_COUNTS} AS total_counts
FROM (SELECT * FROM hourly_readings UNION ALL SELECT {RECORD_COLUMNS} FROM reading_updates)
GROUP BY ALL
"""

STAGE_FAIL_IF_EXISTS = f"""
SELECT 1 AS write_no, 'fail' AS mode, 'written' AS outcome, 10 AS column_count, count(*) AS row_count,
       {TOTAL_COUNTS} AS total_counts
FROM hourly_readings
UNION ALL
SELECT 2, 'fail', 'refused', 10, count(*), {TOTAL_COUNTS} FROM hourly_readings
UNION ALL
SELECT 3, 'replace', 'written', 12, count(*), {TOTAL_COUNTS} FROM reading_updates
"""
