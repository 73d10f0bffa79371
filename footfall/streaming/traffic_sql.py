"""DuckDB reference queries for the final results of the ``traffic`` jobs."""

from footfall.plans.shared_sql import DATED_READINGS, TOTAL_COUNTS
from footfall.plans.summaries_sql import TOP_N_LOCATIONS

STREAM_DAILY_TOTALS = f"""
SELECT sensor_id, calendar_date, count(*) AS readings, {TOTAL_COUNTS} AS total_counts, max(hourly_counts) AS max_count
FROM (SELECT DISTINCT * FROM {DATED_READINGS})
WHERE sensor_id IS NOT NULL AND hourly_counts IS NOT NULL
GROUP BY ALL
"""

STREAM_TOP_LOCATIONS = f"""
SELECT period AS day, sensor_id, sensor_description, avg_hourly_counts, rank
FROM ({TOP_N_LOCATIONS})
WHERE period_type = 'day'
"""
