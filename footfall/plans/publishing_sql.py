"""DuckDB SQL equivalents of the jobs in ``publishing``."""

from pyspark.sql.types import StringType

from footfall.plans.shared_sql import DATE_KEY, SENSORS, TOTAL_COUNTS
from footfall.schemas import SENSOR

_EMPTY_AS_NULL = ", ".join(
    f"nullif({field.name}, '') AS {field.name}"
    for field in SENSOR
    if field.dataType == StringType()
)

EXPORT_TABLES_CSV = f"""
SELECT sensors.*, coalesce(row_count, 0) AS row_count, coalesce(total_counts, 0) AS total_counts
FROM (SELECT * REPLACE ({_EMPTY_AS_NULL}) FROM {SENSORS}) sensors
LEFT JOIN (SELECT sensor_id, count(*) AS row_count, {TOTAL_COUNTS} AS total_counts FROM hourly_readings GROUP BY ALL)
     USING (sensor_id)
"""

PUBLISH_TO_WAREHOUSE = f"""
SELECT sensor_id, sensor_description, location, count(record_id) AS row_count,
       count(DISTINCT {DATE_KEY}) AS date_keys, avg(hourly_counts) AS avg_hourly_counts
FROM {SENSORS} LEFT JOIN hourly_readings USING (sensor_id)
GROUP BY ALL
"""
