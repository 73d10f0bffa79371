"""DuckDB SQL equivalents of the ``quality`` plans."""

from footfall.plans.shared_sql import (
    DAY_TYPE,
    SENSORS,
    USABLE_READINGS,
    WHOLE_HOUR,
    parse_date_prefix,
)

VALIDATE_READINGS = f"""
SELECT record_id, sensor_id, reasons, count(*) AS copies
FROM (SELECT record_id, sensor_id, {WHOLE_HOUR} AS t,
             concat_ws(',',
                 CASE WHEN t IS NULL THEN 'bad_time' END,
                 CASE WHEN t IS NOT NULL AND NOT coalesce(
                          year = year(t) AND month = monthname(t) AND mdate = day(t) AND day = dayname(t)
                          AND time = hour(t), false) THEN 'calendar_mismatch' END,
                 CASE WHEN hourly_counts IS NULL THEN 'missing_count' END,
                 CASE WHEN hourly_counts < 0 THEN 'negative_count' END,
                 CASE WHEN sensor_id IS NULL THEN 'missing_sensor'
                      WHEN sensor_id NOT IN (SELECT sensor_id FROM sensor_locations) THEN 'unknown_sensor' END
             ) AS reasons
      FROM hourly_readings)
WHERE reasons <> ''
GROUP BY ALL
"""

CHECK_SENSOR_COORDINATES = rf"""
SELECT sensor_id, latitude, longitude,
       CASE WHEN NOT coalesce(isfinite(latitude) AND isfinite(longitude), false) THEN 'missing'
            WHEN latitude BETWEEN -46 AND -40 AND longitude BETWEEN 152 AND 160 THEN 'inside'
            WHEN longitude BETWEEN -46 AND -40 AND latitude BETWEEN 152 AND 160 THEN 'swapped'
            ELSE 'outside' END AS area_status,
       CASE WHEN location IS NULL THEN 'missing'
            WHEN NOT regexp_full_match(location, '\(-?[0-9]+(\.[0-9]+)?, -?[0-9]+(\.[0-9]+)?\)') THEN 'unreadable'
            WHEN abs(TRY_CAST(split_part(location[2:-2], ', ', 1) AS DOUBLE) - latitude) <= 1e-6
             AND abs(TRY_CAST(split_part(location[2:-2], ', ', 2) AS DOUBLE) - longitude) <= 1e-6 THEN 'matches'
            ELSE 'differs' END AS location_status
FROM {SENSORS}
"""

CHECK_SENSOR_COVERAGE = f"""
SELECT sensor_id, bool_or(in_register IS NOT NULL) AS listed, count(record_id) AS row_count,
       min(calendar_date) AS first_date, max(calendar_date) AS last_date,
       count(DISTINCT calendar_date) AS days_reported,
       CASE WHEN count(installed) > 0 THEN count(*) FILTER (calendar_date < installed) END AS rows_before_installation
FROM (SELECT record_id, sensor_id, {parse_date_prefix("date_time")} AS calendar_date FROM hourly_readings)
FULL JOIN (SELECT sensor_id, true AS in_register, {parse_date_prefix("installation_date")} AS installed
           FROM sensor_locations) USING (sensor_id)
GROUP BY sensor_id
"""

REPEATED_SENSOR_HOURS = """
SELECT sensor_id, date_time, count(*) AS row_count, count(DISTINCT record_id) AS records,
       count(DISTINCT sensor_name) AS devices, min(hourly_counts) AS min_count, max(hourly_counts) AS max_count,
       CASE WHEN records = 1 THEN 'copy'
            WHEN count(DISTINCT [hourly_counts]) = 1 THEN 'agreeing'
            ELSE 'conflicting' END AS kind
FROM hourly_readings
WHERE sensor_id IS NOT NULL AND date_time IS NOT NULL
GROUP BY sensor_id, date_time
HAVING row_count > 1
"""

BOX_PLOT_OUTLIERS = """
WITH plots AS (
    SELECT sensor_id, count(*) AS readings, quantile_cont(hourly_counts, 0.25) AS q1,
           quantile_cont(hourly_counts, 0.5) AS median, quantile_cont(hourly_counts, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM hourly_readings WHERE hourly_counts IS NOT NULL GROUP BY sensor_id)
SELECT plots.*, count(*) FILTER (hourly_counts < lower_fence) AS low_outliers,
       count(*) FILTER (hourly_counts > upper_fence) AS high_outliers
FROM plots JOIN hourly_readings USING (sensor_id)
GROUP BY ALL
"""

SEASONAL_OUTLIERS = f"""
WITH records AS (
    SELECT DISTINCT record_id, sensor_id, {DAY_TYPE} AS day_type, time, hourly_counts FROM hourly_readings
    WHERE sensor_id IS NOT NULL AND day IS NOT NULL AND time IS NOT NULL AND hourly_counts IS NOT NULL),
centred AS (
    SELECT *, median(hourly_counts) OVER slot AS median FROM records
    WINDOW slot AS (PARTITION BY sensor_id, day_type, time) QUALIFY count(*) OVER slot >= 10)
SELECT *, median(abs(hourly_counts - median)) OVER (PARTITION BY sensor_id, day_type, time) AS mad,
       (hourly_counts - median) / greatest(mad, 1) AS score
FROM centred
QUALIFY abs(score) > 8
"""

_STEPS = f"""(
    SELECT sensor_id, hour_start, avg(hourly_counts) AS mean, lead(mean) OVER series AS next_mean,
           datediff('hour', hour_start, lead(hour_start) OVER series) - 1 AS gap
    FROM {USABLE_READINGS} GROUP BY sensor_id, hour_start
    WINDOW series AS (PARTITION BY sensor_id ORDER BY hour_start))"""

REPORTING_GAPS = f"""
SELECT sensor_id, hour_start + to_hours(1) AS gap_start, hour_start + to_hours(gap) AS gap_end, gap AS missing_hours
FROM {_STEPS}
WHERE gap > 0
"""

FILL_SHORT_GAPS = f"""
SELECT sensor_id, hour_start + to_hours(k) AS hour_start, gap::INT AS gap_hours,
       (mean * (gap + 1 - k) + next_mean * k) / (gap + 1) AS filled_count
FROM (SELECT *, unnest(generate_series(1, gap)) AS k FROM {_STEPS} WHERE gap BETWEEN 1 AND 6)
"""

STUCK_COUNTERS = f"""
SELECT sensor_id, min(hour_start) AS run_start, max(hour_start) AS run_end, count(*) AS hours, stuck_value
FROM (SELECT sensor_id, hour_start, max(hourly_counts) AS stuck_value,
             hour_start - to_hours(row_number() OVER (PARTITION BY sensor_id, stuck_value ORDER BY hour_start)) AS run
      FROM {USABLE_READINGS} GROUP BY sensor_id, hour_start)
GROUP BY sensor_id, stuck_value, run
HAVING count(*) >= 12
"""
