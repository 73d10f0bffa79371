"""DuckDB reference queries for the final results of the ``ingestion`` jobs."""

from footfall.plans.loading_sql import LOAD_COUNT_PAGES
from footfall.plans.shared_sql import (
    DATE_KEY,
    LATEST_DELIVERIES,
    RECORD_COLUMNS,
    TOTAL_COUNTS,
)

STREAM_PAGES_TO_STAGING = f"""
SELECT feed_id, {DATE_KEY} AS date_key, count(*) AS row_count, count(DISTINCT sensor_id) AS sensors,
       {TOTAL_COUNTS} AS total_counts
FROM ({LOAD_COUNT_PAGES})
GROUP BY ALL
"""

STREAM_UPSERT_READINGS = f"SELECT {RECORD_COLUMNS}, delivery_id, received_at, deliveries FROM {LATEST_DELIVERIES}"
