"""Brute-force DuckDB SQL equivalents of the ``spatial`` plans."""

from footfall.plans.shared_sql import USABLE_READINGS

_LOCATED_SENSORS = """(
    SELECT sensor_id, latitude, longitude FROM sensor_locations
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180)"""

_DISTANCES = f"""(
    SELECT a.sensor_id, b.sensor_id AS neighbour_id,
           2 * 6371000 * asin(sqrt(least(1,
               pow(sin(radians(b.latitude - a.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
                 * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS distance_m
    FROM {_LOCATED_SENSORS} a JOIN {_LOCATED_SENSORS} b ON a.sensor_id <> b.sensor_id)"""

MAP_GRID_TRAFFIC = f"""
SELECT cell_y, cell_x, time, count(DISTINCT sensor_id) AS sensors, count(*) AS readings,
       avg(hourly_counts) AS avg_hourly_counts, first(sensor_id ORDER BY own_mean DESC, sensor_id) AS busiest_sensor_id
FROM (SELECT floor(latitude * 100)::INT AS cell_y, floor(longitude * 100)::INT AS cell_x, time, sensor_id,
             hourly_counts, avg(hourly_counts) OVER (PARTITION BY sensor_id, time) AS own_mean
      FROM hourly_readings JOIN {_LOCATED_SENSORS} USING (sensor_id)
      WHERE hourly_counts IS NOT NULL AND time BETWEEN 0 AND 23)
GROUP BY ALL
"""

NEAREST_SENSORS = f"""
WITH means AS (SELECT sensor_id AS id, avg(hourly_counts) AS mean FROM hourly_readings GROUP BY ALL)
SELECT sensor_id, CAST(row_number() OVER (PARTITION BY sensor_id ORDER BY distance_m, neighbour_id) AS INT) AS position,
       neighbour_id, distance_m, own.mean AS sensor_avg, other.mean AS neighbour_avg
FROM {_DISTANCES} LEFT JOIN means own ON own.id = sensor_id LEFT JOIN means other ON other.id = neighbour_id
WHERE distance_m <= 500
QUALIFY position <= 3
"""

NEIGHBOUR_CORRELATION = f"""
WITH hours AS (SELECT sensor_id AS id, hour_start, max(hourly_counts) AS v FROM {USABLE_READINGS} GROUP BY ALL),
pairs AS MATERIALIZED (SELECT * FROM {_DISTANCES} WHERE sensor_id < neighbour_id AND distance_m <= 200)
SELECT sensor_id AS sensor_a, neighbour_id AS sensor_b, distance_m, count(*) AS shared_hours,
       CASE WHEN min(a.v) < max(a.v) AND min(b.v) < max(b.v) THEN corr(a.v, b.v) END AS correlation
FROM pairs JOIN hours a ON a.id = sensor_id JOIN hours b ON b.id = neighbour_id AND a.hour_start = b.hour_start
GROUP BY ALL
HAVING shared_hours >= 48
"""

SENSOR_PRECINCTS = f"""
WITH RECURSIVE links AS MATERIALIZED (SELECT * FROM {_DISTANCES} WHERE distance_m <= 200),
walks AS (
    SELECT sensor_id, sensor_id AS reached FROM {_LOCATED_SENSORS}
    UNION
    SELECT walks.sensor_id, neighbour_id FROM walks JOIN links ON links.sensor_id = reached),
members AS (SELECT sensor_id, min(reached) AS precinct_id FROM walks GROUP BY ALL)
SELECT sensor_id, precinct_id, precinct_sensors, precinct_avg
FROM members
JOIN (SELECT precinct_id, count(DISTINCT sensor_id) AS precinct_sensors, avg(hourly_counts) AS precinct_avg
      FROM members LEFT JOIN hourly_readings USING (sensor_id) GROUP BY ALL) USING (precinct_id)
"""

REPLACEMENT_CHAINS = """
WITH RECURSIVE moves AS (
    SELECT sensor_id, TRY_CAST(regexp_extract(note, 'Replaced by sensor ([0-9]+)', 1) AS BIGINT) AS successor
    FROM sensor_locations WHERE successor IN (SELECT sensor_id FROM sensor_locations)),
members AS (
    SELECT sensor_id, sensor_id AS final_sensor_id, 0 AS hops FROM sensor_locations ANTI JOIN moves USING (sensor_id)
    UNION ALL
    SELECT moves.sensor_id, final_sensor_id, hops + 1 FROM members JOIN moves ON successor = members.sensor_id)
SELECT sensor_id, final_sensor_id, hops, chain_sensors, chain_avg
FROM sensor_locations LEFT JOIN members USING (sensor_id)
LEFT JOIN (SELECT final_sensor_id, count(DISTINCT sensor_id) AS chain_sensors, avg(hourly_counts) AS chain_avg
           FROM members LEFT JOIN hourly_readings USING (sensor_id) GROUP BY ALL) USING (final_sensor_id)
"""
