"""Reference SQL (DuckDB dialect) for the weather jobs, over the raw tables
registered as views under their own names. Tests run each statement and
compare its rows with the Spark job's."""

# Latest report per station and hour (ties: greatest temp), measures cleaned.
_LATEST = """
latest AS (
  SELECT area, datetime, grid_id, received_at,
         CASE WHEN isnan(temp) OR temp = -99.9::DOUBLE THEN NULL ELSE temp END AS temp,
         CASE WHEN isnan(humid) THEN NULL ELSE humid END AS humid,
         CASE WHEN isnan(ws) THEN NULL ELSE ws END AS ws,
         CASE WHEN isnan(rad) THEN NULL ELSE rad END AS rad
  FROM station_obs
  QUALIFY row_number() OVER (PARTITION BY area, datetime
      ORDER BY received_at DESC, temp DESC NULLS LAST, grid_id DESC NULLS LAST,
               humid DESC NULLS LAST, ws DESC NULLS LAST, rad DESC NULLS LAST) = 1
)"""

# Station ranks per grid, the first four readings, their medians on the spine.
_HOURLY = """
WITH ranks AS (
  SELECT grid_id, area, min(datetime) AS first_seen, count(*) AS n_rows,
         CAST(row_number() OVER (PARTITION BY grid_id ORDER BY min(datetime), area) AS INTEGER) AS station_rank
  FROM station_obs GROUP BY grid_id, area
),""" + _LATEST + """,
sel AS (
  SELECT l.area, l.datetime, l.grid_id, l.temp, l.humid, l.ws, coalesce(l.rad, 0.0) AS rad, r.station_rank
  FROM latest l JOIN ranks r ON l.grid_id = r.grid_id AND l.area = r.area
  WHERE r.station_rank <= 4
),
med AS (
  SELECT grid_id, datetime, median(temp) AS temp, median(humid) AS humid, median(ws) AS ws,
         median(rad) AS rad, count(temp) AS n_stations
  FROM sel GROUP BY grid_id, datetime
),
bounds AS (
  SELECT grid_id, CAST(CAST(min(datetime) AS DATE) AS TIMESTAMP) AS t0,
         CAST(CAST(max(datetime) AS DATE) AS TIMESTAMP) + INTERVAL 23 HOUR AS t1
  FROM sel GROUP BY grid_id
),
spine AS (
  SELECT grid_id, unnest(generate_series(t0, t1, INTERVAL 1 HOUR)) AS datetime FROM bounds
),
hourly AS (
  SELECT s.grid_id, s.datetime, m.temp, m.humid, m.ws, m.rad,
         CAST(coalesce(m.n_stations, 0) AS INTEGER) AS n_stations
  FROM spine s LEFT JOIN med m ON s.grid_id = m.grid_id AND s.datetime = m.datetime
),
filled AS (
  SELECT grid_id, datetime,
         coalesce(temp, lead(temp) OVER w) AS temp,
         coalesce(humid, lead(humid) OVER w) AS humid,
         coalesce(ws, lead(ws) OVER w) AS ws,
         coalesce(rad, lead(rad) OVER w) AS rad,
         temp IS NULL AND lead(temp) OVER w IS NOT NULL AS filled_temp,
         temp AS temp_before, humid AS humid_before, ws AS ws_before, rad AS rad_before
  FROM hourly
  WINDOW w AS (PARTITION BY grid_id ORDER BY datetime)
)"""

FIRST_STATIONS_SQL = """
SELECT grid_id, area, min(datetime) AS first_seen, count(*) AS n_rows,
       CAST(row_number() OVER (PARTITION BY grid_id ORDER BY min(datetime), area) AS INTEGER) AS station_rank,
       row_number() OVER (PARTITION BY grid_id ORDER BY min(datetime), area) <= 4 AS selected
FROM station_obs GROUP BY grid_id, area
"""

STATION_MEDIAN_HOURLY_SQL = _HOURLY + """
SELECT grid_id, datetime, temp, humid, ws, rad, n_stations FROM hourly
"""

GRID_HOURLY_FILLED_SQL = _HOURLY + """
SELECT grid_id, datetime, temp, humid, ws, rad, filled_temp FROM filled
"""

DAILY_WEATHER_FEATURES_SQL = _HOURLY + """
SELECT grid_id, CAST(datetime AS DATE) AS date, max(temp) AS temp_max, min(temp) AS temp_min,
       CAST(sum(temp) AS DOUBLE) / count(temp) AS temp_mean,
       CAST(count(*) FILTER (WHERE temp IS NULL) AS INTEGER) AS n_missing
FROM filled GROUP BY grid_id, CAST(datetime AS DATE)
"""

HOURLY_NULL_COUNTS_SQL = _HOURLY + """,
per_grid AS (
  SELECT grid_id, count(*) AS n_hours,
         count(*) FILTER (WHERE temp_before IS NULL) AS temp_b, count(*) FILTER (WHERE temp IS NULL) AS temp_a,
         count(*) FILTER (WHERE humid_before IS NULL) AS humid_b, count(*) FILTER (WHERE humid IS NULL) AS humid_a,
         count(*) FILTER (WHERE ws_before IS NULL) AS ws_b, count(*) FILTER (WHERE ws IS NULL) AS ws_a,
         count(*) FILTER (WHERE rad_before IS NULL) AS rad_b, count(*) FILTER (WHERE rad IS NULL) AS rad_a
  FROM filled GROUP BY grid_id
)
SELECT grid_id, 'temp' AS measure, n_hours, temp_b AS missing_before, temp_a AS missing_after FROM per_grid
UNION ALL SELECT grid_id, 'humid', n_hours, humid_b, humid_a FROM per_grid
UNION ALL SELECT grid_id, 'ws', n_hours, ws_b, ws_a FROM per_grid
UNION ALL SELECT grid_id, 'rad', n_hours, rad_b, rad_a FROM per_grid
"""

TEMP_DAY_PROFILE_SQL = _HOURLY + """
SELECT grid_id, CAST(datetime AS DATE) AS date,
""" + ",\n".join(
    f"  max(temp) FILTER (WHERE hour(datetime) = {h}) AS temp_h{h}" for h in range(24)) + """
FROM filled GROUP BY grid_id, CAST(datetime AS DATE)
"""

DAILY_TEMP_STD_SQL = _HOURLY + """,
sums AS (
  SELECT grid_id, CAST(datetime AS DATE) AS date, count(temp) AS n,
         CAST(sum(temp) AS DOUBLE) AS s,
         CAST(sum(temp * temp) AS DOUBLE) AS s2
  FROM filled GROUP BY grid_id, CAST(datetime AS DATE)
)
SELECT grid_id, date,
       CASE WHEN n >= 2 THEN sqrt(greatest((CAST(n AS DOUBLE) * s2 - s * s) / (CAST(n AS DOUBLE) * (CAST(n AS DOUBLE) - 1.0)), 0.0)) END AS temp_std,
       CAST(n AS INTEGER) AS n
FROM sums
"""

STATION_WIDE_HOURLY_SQL = _HOURLY + """,
codes AS (
  SELECT grid_id,
""" + ",\n".join(f"    max(area) FILTER (WHERE station_rank = {k}) AS area_s{k}" for k in range(1, 5)) + """
  FROM ranks GROUP BY grid_id
),
temps AS (
  SELECT grid_id, datetime,
""" + ",\n".join(f"    max(temp) FILTER (WHERE station_rank = {k}) AS temp_s{k}" for k in range(1, 5)) + """
  FROM sel GROUP BY grid_id, datetime
)
SELECT s.grid_id, s.datetime, c.area_s1, c.area_s2, c.area_s3, c.area_s4,
       t.temp_s1, t.temp_s2, t.temp_s3, t.temp_s4
FROM spine s LEFT JOIN temps t ON s.grid_id = t.grid_id AND s.datetime = t.datetime
LEFT JOIN codes c ON s.grid_id = c.grid_id
"""

# Per-station hourly spine between first and last reading.
_STATION_SPINE = "WITH " + _LATEST.strip() + """,
bounds AS (SELECT area, min(datetime) AS t0, max(datetime) AS t1 FROM latest GROUP BY area),
spine AS (SELECT area, unnest(generate_series(t0, t1, INTERVAL 1 HOUR)) AS datetime FROM bounds),
grid_of AS (
  SELECT area, max({'r': received_at, 'g': grid_id}).g AS grid_id FROM station_obs GROUP BY area
),
station_spine AS (
  SELECT s.area, g.grid_id, s.datetime, l.area IS NOT NULL AS present, l.temp, l.ws, l.humid, l.rad
  FROM spine s LEFT JOIN latest l ON s.area = l.area AND s.datetime = l.datetime
  LEFT JOIN grid_of g ON s.area = g.area
)"""

HOURLY_STATION_SPINE_SQL = _STATION_SPINE + """
SELECT area, grid_id, datetime, present, temp, ws, humid, rad FROM station_spine
"""

LINEAR_GAP_FILL_SQL = _STATION_SPINE + """,
pos AS (
  SELECT area, datetime, temp,
         CAST(date_diff('hour', TIMESTAMP '1970-01-01 00:00:00', datetime) AS DOUBLE) AS p
  FROM station_spine
),
nb AS (
  SELECT *,
    last_value(temp IGNORE NULLS) OVER (PARTITION BY area ORDER BY datetime ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv,
    last_value(CASE WHEN temp IS NOT NULL THEN p END IGNORE NULLS) OVER (PARTITION BY area ORDER BY datetime ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pp,
    last_value(temp IGNORE NULLS) OVER (PARTITION BY area ORDER BY datetime DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS nv,
    last_value(CASE WHEN temp IS NOT NULL THEN p END IGNORE NULLS) OVER (PARTITION BY area ORDER BY datetime DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS np
  FROM pos
),
v AS (
  SELECT area, datetime, temp AS t0,
         CASE WHEN temp IS NOT NULL THEN temp
              WHEN pv IS NULL THEN NULL
              WHEN nv IS NULL THEN pv
              ELSE pv + (nv - pv) * (p - pp) / (np - pp) END AS temp
  FROM nb
)
SELECT area, datetime, temp, t0 IS NULL AND temp IS NOT NULL AS interpolated FROM v
"""
