"""DuckDB SQL equivalents of the ``register`` plans."""

from footfall.operators.register import STATE_COLUMNS
from footfall.plans.shared_sql import DATED_READINGS

_STATE = ", ".join(STATE_COLUMNS)
_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN earlier.{name} IS DISTINCT FROM later.{name} THEN '{name}' END"
    for name in STATE_COLUMNS
)

DETECT_SENSOR_CHANGES = f"""
WITH snapshots AS (SELECT DISTINCT * FROM sensor_snapshots),
steps AS (
    SELECT pulled_on, lag(pulled_on) OVER (ORDER BY pulled_on) AS previous_pull FROM snapshots GROUP BY pulled_on
    QUALIFY previous_pull IS NOT NULL),
later AS (SELECT * FROM snapshots JOIN steps USING (pulled_on)),
earlier AS (
    SELECT * FROM (SELECT * RENAME (pulled_on AS previous_pull) FROM snapshots) JOIN steps USING (previous_pull))
SELECT sensor_id, pulled_on, previous_pull,
       CASE WHEN earlier.sensor_id IS NULL THEN 'added' WHEN later.sensor_id IS NULL THEN 'dropped'
            ELSE 'changed' END AS change_type,
       CASE WHEN change_type = 'changed' THEN concat_ws(',', {_CHANGED_COLUMNS}) END AS changed_columns
FROM earlier FULL JOIN later USING (sensor_id, pulled_on, previous_pull)
WHERE changed_columns IS DISTINCT FROM ''
"""

SENSOR_HISTORY = f"""
SELECT sensor_id, CAST(row_number() OVER pulls AS INT) AS version_no, pulled_on AS valid_from,
       lead(pulled_on) OVER pulls AS valid_to,
       * EXCLUDE (sensor_id, pulled_on) REPLACE (substr(location, 6) AS location)
FROM (SELECT * FROM (SELECT DISTINCT * FROM sensor_snapshots)
      QUALIFY row({_STATE}) IS DISTINCT FROM lag(row({_STATE})) OVER (PARTITION BY sensor_id ORDER BY pulled_on))
WINDOW pulls AS (PARTITION BY sensor_id ORDER BY pulled_on)
"""

TRAFFIC_BY_STATUS_AS_OF = f"""
SELECT month_start, pulled_on IS NOT NULL AS known, status, count(*) AS row_count,
       count(DISTINCT readings.sensor_id) AS sensors, avg(hourly_counts) AS avg_hourly_counts
FROM {DATED_READINGS} readings
ASOF LEFT JOIN sensor_snapshots pulls ON readings.sensor_id = pulls.sensor_id AND calendar_date >= pulled_on
GROUP BY ALL
"""
