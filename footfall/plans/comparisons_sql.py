"""DuckDB SQL equivalents of the jobs in ``comparisons``."""

from footfall.functions.periods import LOCKDOWNS
from footfall.plans.shared_sql import DATED_READINGS, DAY_TYPE, LOCATION, SENSORS

_LISTED_READINGS = (
    f"(SELECT * FROM {DATED_READINGS} SEMI JOIN sensor_locations USING (sensor_id))"
)

_NUMBERED_LOCKDOWNS = ", ".join(
    f"({lockdown_no}, DATE '{start}', DATE '{end}')"
    for lockdown_no, (start, end) in enumerate(LOCKDOWNS, 1)
)


def _period_mean_sql(period: str, alias: str) -> str:
    return f"(SELECT sensor_id, avg(hourly_counts) AS {alias} FROM {_LISTED_READINGS} WHERE period = '{period}' GROUP BY ALL)"


def _parse_date_key(column: str) -> str:
    return f"CASE WHEN regexp_full_match({column}, '[0-9]{{8}}') THEN CAST(try_strptime({column}, '%Y%m%d') AS DATE) END"


LOCKDOWN_DECLINE = f"""
SELECT sensor_id, precovid_avg_hourly_counts, {LOCATION}, lockdown_avg_hourly_counts,
       precovid_avg_hourly_counts - lockdown_avg_hourly_counts AS declined_avg_hourly_counts,
       declined_avg_hourly_counts / nullif(precovid_avg_hourly_counts, 0) * 100 AS percent_decline
FROM {_period_mean_sql("precovid", "precovid_avg_hourly_counts")}
JOIN {_period_mean_sql("lockdown", "lockdown_avg_hourly_counts")} USING (sensor_id)
JOIN {SENSORS} USING (sensor_id)
ORDER BY declined_avg_hourly_counts DESC NULLS LAST, sensor_id
"""

GROWTH_AFTER_LOCKDOWN = f"""
SELECT sensor_id, after_lockdown_avg_hourly_counts, {LOCATION}, lockdown_avg_hourly_counts,
       after_lockdown_avg_hourly_counts - lockdown_avg_hourly_counts AS growth_avg_hourly_counts,
       growth_avg_hourly_counts / nullif(lockdown_avg_hourly_counts, 0) * 100 AS percent_growth
FROM {_period_mean_sql("after", "after_lockdown_avg_hourly_counts")}
JOIN {_period_mean_sql("lockdown", "lockdown_avg_hourly_counts")} USING (sensor_id)
JOIN {SENSORS} USING (sensor_id)
ORDER BY growth_avg_hourly_counts DESC NULLS LAST, sensor_id
"""

COMPARE_LOCATION_AVERAGES = f"""
SELECT sensor_id, avg_2022, {LOCATION}, avg_2019, avg_2022 - avg_2019 AS difference,
       difference / nullif(avg_2019, 0) * 100 AS percent_change
FROM (SELECT sensor_id, avg(hourly_counts) AS avg_2022 FROM hourly_readings WHERE year = 2022 GROUP BY ALL)
JOIN (SELECT sensor_id, avg(hourly_counts) AS avg_2019 FROM hourly_readings WHERE year = 2019 GROUP BY ALL)
     USING (sensor_id)
JOIN {SENSORS} USING (sensor_id)
ORDER BY difference DESC NULLS LAST, sensor_id
"""

PERIOD_AVERAGES = f"""
SELECT sensor_id, period, count(hourly_counts) AS readings, avg(hourly_counts) AS avg_hourly_counts, {LOCATION}
FROM {DATED_READINGS} JOIN {SENSORS} USING (sensor_id)
GROUP BY ALL
"""

TOP_LOCKDOWN_MOVERS = f"""
SELECT movement, CAST(row_number() OVER (PARTITION BY movement ORDER BY difference DESC, sensor_id) AS INT) AS position,
       sensor_id, sensor_description, difference, "percent"
FROM (SELECT 'decline' AS movement, sensor_id, sensor_description, declined_avg_hourly_counts AS difference,
             percent_decline AS "percent"
      FROM ({LOCKDOWN_DECLINE})
      UNION ALL
      SELECT 'growth', sensor_id, sensor_description, growth_avg_hourly_counts, percent_growth
      FROM ({GROWTH_AFTER_LOCKDOWN}))
WHERE difference IS NOT NULL
QUALIFY position <= 5
"""

DECLINE_PER_LOCKDOWN = f"""
SELECT lockdown_no, sensor_id, precovid_avg, count(*) AS readings, avg(hourly_counts) AS lockdown_avg,
       (precovid_avg - lockdown_avg) / nullif(precovid_avg, 0) * 100 AS percent_decline
FROM {_LISTED_READINGS}
JOIN (VALUES {_NUMBERED_LOCKDOWNS}) AS lockdowns (lockdown_no, first_day, last_day)
     ON calendar_date BETWEEN first_day AND last_day
JOIN {_period_mean_sql("precovid", "precovid_avg")} USING (sensor_id)
WHERE hourly_counts IS NOT NULL AND precovid_avg IS NOT NULL
GROUP BY lockdown_no, sensor_id, precovid_avg
"""

LOCKDOWN_RECOVERY = f"""
WITH months AS (
    SELECT sensor_id AS month_sensor, month_start, avg(hourly_counts) AS month_avg
    FROM {_LISTED_READINGS} WHERE period = 'after' GROUP BY ALL HAVING count(hourly_counts) >= 24)
SELECT sensor_id, precovid_avg, after_avg, after_avg / precovid_avg * 100 AS recovery_pct,
       (SELECT min(month_start) FROM months
        WHERE month_sensor = sensor_id AND month_avg >= 0.9::DOUBLE * precovid_avg) AS first_recovered_month
FROM {_period_mean_sql("precovid", "precovid_avg")} JOIN {_period_mean_sql("after", "after_avg")} USING (sensor_id)
WHERE precovid_avg > 0 AND after_avg IS NOT NULL
"""

LOCKDOWN_PATTERN_SHIFT = f"""
WITH usable AS (
    SELECT *, {DAY_TYPE} AS day_type FROM {_LISTED_READINGS}
    WHERE hourly_counts IS NOT NULL AND day IS NOT NULL AND time BETWEEN 0 AND 23 AND period <> 'between')
SELECT period, day_type, time, count(*) AS readings, avg(hourly_counts) AS avg_hourly_counts,
       avg_hourly_counts / nullif(sum(avg_hourly_counts) OVER (PARTITION BY period, day_type), 0) AS share_of_day
FROM usable
WHERE sensor_id IN (SELECT sensor_id FROM usable GROUP BY ALL HAVING count(DISTINCT period) = 3)
GROUP BY period, day_type, time
"""

COMPARE_PERIOD_SETS = f"""
WITH valid AS (
    SELECT period_set, {_parse_date_key("start_key")} AS first_day, {_parse_date_key("end_key")} AS last_day
    FROM period_ranges WHERE period_set IS NOT NULL AND first_day <= last_day),
sides AS (
    SELECT period_set, calendar_date, bool_and(calendar_date < first_day) AS is_before,
           bool_or(calendar_date BETWEEN first_day AND last_day) AS is_during,
           bool_and(calendar_date > last_day) AS is_after
    FROM valid, (SELECT DISTINCT calendar_date FROM {_LISTED_READINGS}) GROUP BY ALL)
SELECT period_set, sensor_id, count(*) FILTER (is_during) AS during_rows,
       avg(hourly_counts) FILTER (is_before) AS before_avg,
       avg(hourly_counts) FILTER (is_during) AS during_avg,
       avg(hourly_counts) FILTER (is_after) AS after_avg,
       (before_avg - during_avg) / nullif(before_avg, 0) * 100 AS percent_decline,
       (after_avg - during_avg) / nullif(during_avg, 0) * 100 AS percent_growth
FROM {_LISTED_READINGS} JOIN sides USING (calendar_date)
GROUP BY period_set, sensor_id
HAVING during_rows > 0
"""
