"""DuckDB expressions and subqueries shared by the ``*_sql`` modules."""

from footfall.functions.periods import LOCKDOWNS
from footfall.schemas import RECORD


def parse_date_prefix(column: str) -> str:
    """Build a SQL expression that parses a string column's first ten characters as a date, or null if invalid."""
    return f"""
        CASE WHEN regexp_matches({column}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {column} NOT LIKE '0000%'
             THEN TRY_CAST(left({column}, 10) AS DATE) END"""


RECORD_COLUMNS = ", ".join(RECORD.names)
LOCATION = "sensor_description, latitude, longitude, location"
TOTAL_COUNTS = "CAST(coalesce(sum(hourly_counts), 0) AS BIGINT)"
DATE_KEY = "replace(left(date_time, 10), '-', '')"

DAY_TYPE = """
    CASE WHEN day IS NULL THEN NULL
         WHEN contains(day, 'Saturday') OR contains(day, 'Sunday') THEN 'Weekend'
         ELSE 'Weekday' END"""

WHOLE_HOUR = r"""
    CASE WHEN regexp_full_match(date_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):00:00\.000')
          AND date_time NOT LIKE '0000%'
         THEN TRY_CAST(date_time AS TIMESTAMP) END"""

_IN_LOCKDOWN = " OR ".join(
    f"calendar_date BETWEEN DATE '{start}' AND DATE '{end}'" for start, end in LOCKDOWNS
)

PERIOD = f"""
    CASE WHEN {_IN_LOCKDOWN} THEN 'lockdown'
         WHEN calendar_date < DATE '2020-03-31' THEN 'precovid'
         WHEN calendar_date > DATE '2021-10-21' THEN 'after'
         ELSE 'between' END"""

SENSORS = "(SELECT * REPLACE (substr(location, 6) AS location) FROM sensor_locations)"

DATED_READINGS = f"""(
    SELECT *, {PERIOD} AS period, CAST(date_trunc('month', calendar_date) AS DATE) AS month_start
    FROM (SELECT *, {parse_date_prefix("date_time")} AS calendar_date FROM hourly_readings)
    WHERE calendar_date IS NOT NULL)"""

USABLE_READINGS = f"""(
    SELECT * FROM (SELECT *, {WHOLE_HOUR} AS hour_start FROM hourly_readings)
    WHERE hour_start IS NOT NULL AND sensor_id IS NOT NULL AND hourly_counts >= 0)"""

LATEST_DELIVERIES = """(
    SELECT *, count(*) OVER (PARTITION BY record_id) AS deliveries FROM reading_updates
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY received_at DESC, delivery_id DESC) = 1)"""
