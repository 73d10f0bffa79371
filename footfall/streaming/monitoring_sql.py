"""DuckDB reference queries for the final results of the ``monitoring`` jobs."""

from footfall.plans.shared_sql import TOTAL_COUNTS, WHOLE_HOUR, parse_date_prefix

STREAM_SURGE_ALERTS = """
SELECT delivery_id, record_id, sensor_id, date_time, hourly_counts, baseline_readings, baseline_avg
FROM reading_updates
JOIN (SELECT sensor_id, day, time, count(*) AS baseline_readings, avg(hourly_counts) AS baseline_avg
      FROM hourly_readings WHERE hourly_counts >= 0 GROUP BY ALL) USING (sensor_id, day, time)
WHERE baseline_readings >= 3 AND hourly_counts >= 50 AND hourly_counts > 2 * baseline_avg
"""

STREAM_REPORTING_SESSIONS = f"""
WITH hours AS (
    SELECT sensor_id, {WHOLE_HOUR} AS t FROM reading_updates WHERE sensor_id IS NOT NULL AND t IS NOT NULL),
steps AS (SELECT *, datediff('hour', lag(t) OVER (PARTITION BY sensor_id ORDER BY t), t) AS step FROM hours)
SELECT sensor_id, min(t) AS session_start, max(t) AS session_end, count(DISTINCT t) AS hours_reported,
       count(*) AS deliveries
FROM (SELECT *, count(*) FILTER (step > 3) OVER (PARTITION BY sensor_id ORDER BY t) AS session_no FROM steps)
GROUP BY sensor_id, session_no
"""

STREAM_LATE_ARRIVALS = f"""
SELECT received_on, CASE WHEN lag IS NULL THEN 'undated' WHEN lag > 2 THEN 'late' ELSE 'on_time' END AS timeliness,
       count(*) AS deliveries, max(lag)::INT AS max_lag_days, {TOTAL_COUNTS} AS total_counts
FROM (SELECT *, received_at::DATE AS received_on, received_on - {parse_date_prefix("date_time")} AS lag FROM reading_updates)
GROUP BY ALL
"""
