"""DuckDB SQL equivalents of the ``trends`` queries."""

from footfall.plans.shared_sql import DATED_READINGS, PERIOD, TOTAL_COUNTS

_MONTHS = f"""
    SELECT sensor_id, month_start, count(*) AS readings, {TOTAL_COUNTS} AS total_counts,
           avg(hourly_counts) AS avg_hourly_counts
    FROM {DATED_READINGS} WHERE sensor_id IS NOT NULL AND hourly_counts IS NOT NULL GROUP BY ALL"""

DATE_DIMENSION = f"""
WITH traffic AS (
    SELECT calendar_date, count(*) AS row_count, {TOTAL_COUNTS} AS total_counts FROM {DATED_READINGS} GROUP BY ALL),
calendar AS (
    SELECT CAST(unnest(generate_series(min(calendar_date), max(calendar_date), INTERVAL 1 DAY)) AS DATE)
           AS calendar_date
    FROM traffic)
SELECT strftime(calendar_date, '%Y%m%d') AS date_key, calendar_date, CAST(year(calendar_date) AS INT) AS year,
       CAST(quarter(calendar_date) AS INT) AS quarter, CAST(week(calendar_date) AS INT) AS iso_week,
       monthname(calendar_date) AS month_name, dayname(calendar_date) AS day_name,
       CASE WHEN isodow(calendar_date) >= 6 THEN 'Weekend' ELSE 'Weekday' END AS day_type, {PERIOD} AS period,
       coalesce(row_count, 0) AS row_count, coalesce(total_counts, 0) AS total_counts
FROM calendar LEFT JOIN traffic USING (calendar_date)
"""

ROLLING_12_MONTHS = f"""
WITH months AS ({_MONTHS})
SELECT last.sensor_id, last.month_start, CAST(count(*) AS INT) AS months_present,
       CAST(sum(past.readings) AS BIGINT) AS readings, CAST(sum(past.total_counts) AS BIGINT) AS total_counts,
       sum(past.total_counts) / sum(past.readings) AS avg_hourly_counts
FROM months last JOIN months past
     ON last.sensor_id = past.sensor_id AND datediff('month', past.month_start, last.month_start) BETWEEN 0 AND 11
GROUP BY ALL
"""

YEAR_OVER_YEAR = f"""
WITH months AS ({_MONTHS})
SELECT this.sensor_id, this.month_start, this.avg_hourly_counts, earlier.avg_hourly_counts AS prior_year_avg,
       (this.avg_hourly_counts - prior_year_avg) / nullif(prior_year_avg, 0) * 100 AS percent_change,
       CAST(sum(this.total_counts) OVER (PARTITION BY this.sensor_id, year(this.month_start)
                                         ORDER BY this.month_start) AS BIGINT) AS ytd_counts
FROM months this LEFT JOIN months earlier
     ON this.sensor_id = earlier.sensor_id AND this.month_start = earlier.month_start + INTERVAL 1 YEAR
"""

CALENDAR_ROLLUP = f"""
SELECT level, period, count(*) AS readings, count(DISTINCT sensor_id) AS sensors, {TOTAL_COUNTS} AS total_counts,
       avg(hourly_counts) AS avg_hourly_counts
FROM (SELECT sensor_id, hourly_counts, unnest(['all', 'year', 'quarter', 'month', 'date']) AS level,
             unnest(['all', left(date_time, 4), left(date_time, 4) || '-Q' || quarter(calendar_date),
                     left(date_time, 7), left(date_time, 10)]) AS period
      FROM {DATED_READINGS} WHERE hourly_counts IS NOT NULL)
GROUP BY ALL
"""

MONTHLY_RANK_CHANGES = f"""
WITH ranked AS (
    SELECT month_start, sensor_id, avg_hourly_counts,
           CAST(dense_rank() OVER (PARTITION BY month_start ORDER BY avg_hourly_counts DESC) AS INT) AS rank
    FROM ({_MONTHS}) SEMI JOIN sensor_locations USING (sensor_id))
SELECT this.*, earlier.rank AS previous_rank, earlier.rank - this.rank AS places_gained
FROM ranked this LEFT JOIN ranked earlier
     ON this.sensor_id = earlier.sensor_id AND this.month_start = earlier.month_start + INTERVAL 1 MONTH
"""

_INDEX_ITERATIONS = "".join(
    f""",
levels_{step} AS MATERIALIZED (
    SELECT sensor_id, coalesce(sum(hourly_counts) / nullif(sum(factor), 0), 0) AS level
    FROM counts JOIN factors_{step - 1} USING (month_start) GROUP BY ALL),
factors_{step} AS MATERIALIZED (
    SELECT month_start, coalesce(sum(hourly_counts) / nullif(sum(level), 0), 0) AS factor
    FROM counts JOIN levels_{step} USING (sensor_id) GROUP BY ALL)"""
    for step in range(1, 11)
)

NETWORK_TRAFFIC_INDEX = f"""
WITH counts AS MATERIALIZED (
    SELECT sensor_id, month_start, hourly_counts FROM {DATED_READINGS}
    WHERE sensor_id IS NOT NULL AND hourly_counts >= 0),
factors_0 AS (SELECT DISTINCT month_start, 1::DOUBLE AS factor FROM counts){_INDEX_ITERATIONS}
SELECT month_start, count(DISTINCT sensor_id) AS sensors, avg(hourly_counts) AS raw_avg,
       factor / nullif(avg(factor) OVER (), 0) * 100 AS traffic_index
FROM counts JOIN factors_10 USING (month_start)
GROUP BY month_start, factor
"""
