"""Reference SQL (DuckDB) for the daily table."""

from gridcast.plans.prices_sql import _CLEAN
from gridcast.plans.weather_sql import _HOURLY

DAILY_TABLE_SQL = _HOURLY + """,
weather AS (
  SELECT grid_id, CAST(datetime AS DATE) AS date, max(temp) AS temp_max, min(temp) AS temp_min,
         CAST(sum(temp) AS DOUBLE) / count(temp) AS temp_mean
  FROM filled GROUP BY grid_id, CAST(datetime AS DATE)
),""" + _CLEAN.replace("WITH clean AS", "clean AS") + """,
price AS (
  SELECT grid_id, CAST(datetime - INTERVAL 1 HOUR AS DATE) AS date,
         max(CASE WHEN smp < 52.0 THEN 52.0 WHEN smp > 235.0 THEN 235.0 ELSE smp END) AS smp_max_trunc,
         min(CASE WHEN smp < 52.0 THEN 52.0 WHEN smp > 235.0 THEN 235.0 ELSE smp END) AS smp_min_trunc,
         CAST(sum(CASE WHEN smp < 52.0 THEN 52.0 WHEN smp > 235.0 THEN 235.0 ELSE smp END) AS DOUBLE)
           / count(smp) AS smp_mean_trunc
  FROM clean GROUP BY grid_id, CAST(datetime - INTERVAL 1 HOUR AS DATE)
),
targets AS (SELECT DISTINCT * FROM grid_targets)
SELECT t.grid_id, t.date, t.supply, t.smp_max, t.smp_min, t.smp_mean,
       CAST(year(t.date) AS INTEGER) AS year, CAST(month(t.date) AS INTEGER) AS month,
       CAST(day(t.date) AS INTEGER) AS day, CAST(isodow(t.date) - 1 AS INTEGER) AS dayofweek,
       w.temp_max, w.temp_min, w.temp_mean, p.smp_max_trunc, p.smp_min_trunc, p.smp_mean_trunc
FROM targets t
LEFT JOIN weather w ON t.grid_id = w.grid_id AND t.date = w.date
LEFT JOIN price p ON t.grid_id = p.grid_id AND t.date = p.date
"""

CALENDAR_PARTS_SQL = """
WITH d AS (
  SELECT grid_id, date, bool_or(t) AS in_template FROM (
    SELECT grid_id, date, false AS t FROM grid_targets
    UNION ALL SELECT grid_id, date, true FROM forecast_template) GROUP BY grid_id, date
)
SELECT grid_id, date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(day(date) AS INTEGER) AS day, CAST(isodow(date) - 1 AS INTEGER) AS dayofweek, in_template
FROM d
"""
