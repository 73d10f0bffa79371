"""DuckDB SQL equivalents of the ``summaries`` plans."""

from footfall.plans.shared_sql import DAY_TYPE, LOCATION, SENSORS, TOTAL_COUNTS


def _ranking(period: str) -> str:
    return f"""
    SELECT {period}, sensor_id, avg_hourly_counts, {LOCATION},
           CAST(dense_rank() OVER (PARTITION BY {period} ORDER BY avg_hourly_counts DESC NULLS LAST) AS INT) AS rank
    FROM (SELECT {period}, sensor_id, avg(hourly_counts) AS avg_hourly_counts FROM hourly_readings GROUP BY ALL)
    JOIN {SENSORS} USING (sensor_id)
    ORDER BY {period} NULLS FIRST, rank, sensor_id"""


RANK_LOCATIONS_BY_DAY = _ranking("day")

RANK_LOCATIONS_BY_MONTH = _ranking("month")

TOP_N_LOCATIONS = f"""
SELECT period_type, period, sensor_id, sensor_description, avg_hourly_counts, rank
FROM (SELECT 'day' AS period_type, day AS period, * EXCLUDE (day) FROM ({RANK_LOCATIONS_BY_DAY})
      UNION ALL
      SELECT 'month', * FROM ({RANK_LOCATIONS_BY_MONTH}))
WHERE rank <= 10 AND period IS NOT NULL AND avg_hourly_counts IS NOT NULL
"""

HOURLY_PATTERN_BY_DAY = f"""
SELECT sensor_id, day, time, avg(hourly_counts) AS avg_hourly_counts, {LOCATION}
FROM hourly_readings JOIN {SENSORS} USING (sensor_id)
GROUP BY ALL
"""

HOURLY_PATTERN_BY_DAY_TYPE = f"""
SELECT sensor_id, {DAY_TYPE} AS day_type, time, avg(hourly_counts) AS avg_hourly_counts, {LOCATION}
FROM hourly_readings JOIN {SENSORS} USING (sensor_id)
GROUP BY ALL
"""

FILTERED_LOCATION_AVERAGE = f"""
SELECT filter_name, sensor_id, avg(hourly_counts) AS avg_hourly_counts, {LOCATION}
FROM (SELECT 'all' AS filter_name, * FROM hourly_readings
      UNION ALL
      SELECT 'night', * FROM hourly_readings WHERE time >= 22 OR time <= 5)
JOIN {SENSORS} USING (sensor_id)
GROUP BY ALL
ORDER BY filter_name, sensor_id
"""

PEAK_HOURS = f"""
SELECT * FROM ({HOURLY_PATTERN_BY_DAY})
WHERE day IS NOT NULL AND time IS NOT NULL
QUALIFY avg_hourly_counts = max(avg_hourly_counts) OVER (PARTITION BY sensor_id, day)
"""

WEEKDAY_VS_WEEKEND = f"""
SELECT *, weekend_avg - weekday_avg AS difference, weekend_avg / nullif(weekday_avg, 0) AS weekend_ratio
FROM (SELECT sensor_id, time, sensor_description,
             avg(hourly_counts) FILTER ({DAY_TYPE} = 'Weekday') AS weekday_avg,
             avg(hourly_counts) FILTER ({DAY_TYPE} = 'Weekend') AS weekend_avg
      FROM hourly_readings JOIN sensor_locations USING (sensor_id)
      WHERE day IS NOT NULL AND time IS NOT NULL AND hourly_counts IS NOT NULL
      GROUP BY sensor_id, time, sensor_description)
"""

TRAFFIC_BY_DIRECTION = f"""
SELECT *, total_counts / nullif(sum(total_counts) OVER (), 0) * 100 AS traffic_pct
FROM (SELECT direction_1, direction_2, count(DISTINCT sensor_id) AS sensors, count(hourly_counts) AS readings,
             {TOTAL_COUNTS} AS total_counts, avg(hourly_counts) AS avg_hourly_counts
      FROM sensor_locations LEFT JOIN hourly_readings USING (sensor_id)
      GROUP BY ALL)
"""
