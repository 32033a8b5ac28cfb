"""Reference SQL (DuckDB) for station coverage and station bias."""

# Temperature per station and full hour: the greatest known one among the rows received last.
_TEMPS = """
WITH known AS (
  SELECT grid_id, area, datetime, received_at,
         CASE WHEN isnan(temp) OR temp = -99.9::DOUBLE THEN NULL ELSE temp END AS temp
  FROM station_obs
),
temps AS (
  SELECT grid_id, area, datetime, max(temp) AS temp FROM (
    SELECT *, rank() OVER (PARTITION BY grid_id, area, datetime ORDER BY received_at DESC NULLS LAST) AS r FROM known
    WHERE date_trunc('hour', datetime) = datetime)
  WHERE r = 1 GROUP BY grid_id, area, datetime
)"""

STATION_COVERAGE_DAILY_SQL = _TEMPS + """,
expected AS (
  SELECT grid_id, area, count(*) OVER (PARTITION BY grid_id) AS n_stations FROM (
    SELECT grid_id, area, row_number() OVER (PARTITION BY grid_id ORDER BY min(datetime), area) AS r
    FROM station_obs GROUP BY grid_id, area)
  WHERE r <= 4
),
spans AS (
  SELECT o.grid_id, any_value(e.n_stations) AS n_stations,
         min(CAST(datetime AS DATE)) AS d0, max(CAST(datetime AS DATE)) AS d1
  FROM station_obs o JOIN expected e ON o.grid_id = e.grid_id AND o.area = e.area GROUP BY o.grid_id
),
spine AS (
  SELECT grid_id, n_stations, unnest(generate_series(CAST(d0 AS TIMESTAMP), d1 + INTERVAL 23 HOUR, INTERVAL 1 HOUR)) AS datetime
  FROM spans
),
hours AS (
  SELECT s.grid_id, s.n_stations, s.datetime, count(t.area) AS reported, count(t.temp) AS usable
  FROM spine s LEFT JOIN (SELECT t.* FROM temps t JOIN expected e ON t.grid_id = e.grid_id AND t.area = e.area) t
    ON s.grid_id = t.grid_id AND s.datetime = t.datetime
  GROUP BY s.grid_id, s.n_stations, s.datetime
)
SELECT grid_id, CAST(datetime AS DATE) AS date, CAST(n_stations AS INTEGER) AS n_stations,
       CAST(sum(reported) AS INTEGER) AS n_reported, CAST(sum(usable) AS INTEGER) AS n_with_temp,
       CAST(min(usable) AS INTEGER) AS min_stations, sum(reported) / (24.0::DOUBLE * n_stations) AS coverage
FROM hours GROUP BY grid_id, n_stations, CAST(datetime AS DATE)
"""

STATION_BIAS_MONTHLY_SQL = _TEMPS + """,
paired AS (
  SELECT a.grid_id, a.area, a.datetime, any_value(a.temp) AS temp, median(b.temp) AS others
  FROM temps a JOIN temps b ON a.grid_id = b.grid_id AND a.datetime = b.datetime AND a.area <> b.area
  WHERE a.temp IS NOT NULL AND b.temp IS NOT NULL
  GROUP BY a.grid_id, a.area, a.datetime
)
SELECT grid_id, area, CAST(date_trunc('month', datetime) AS DATE) AS month, count(*) AS n_hours,
       avg(temp) AS station_mean, avg(others) AS others_mean, avg(abs(temp - others)) AS mean_abs_diff
FROM paired GROUP BY grid_id, area, CAST(date_trunc('month', datetime) AS DATE)
"""
