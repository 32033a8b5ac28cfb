"""Reference SQL (DuckDB) for the supervised-data jobs."""

from gridcast.plans.daily_sql import DAILY_TABLE_SQL

_SPEC = [("supply", 27), ("year", 0), ("month", 0), ("day", 0), ("dayofweek", 0),
         ("temp_min", 27), ("temp_max", 27), ("temp_mean", 27)]

_VECTOR = "[" + ", ".join(
    (f"CAST(lag({c}, {k}) OVER w AS DOUBLE)" if k else f"CAST({c} AS DOUBLE)")
    for c, d in _SPEC for k in range(d, -1, -1)) + "]"

# The daily table on a dense per-grid calendar with positions and windows.
_SPINE = """
WITH daily_t AS (""" + DAILY_TABLE_SQL + """),
b AS (SELECT grid_id, min(date) AS d0, max(date) AS d1 FROM daily_t GROUP BY grid_id),
s AS (SELECT grid_id, CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS date FROM b),
sp AS (
  SELECT s.grid_id, s.date, d.supply, d.temp_min, d.temp_max, d.temp_mean,
         d.smp_max, d.smp_min, d.smp_mean,
         CAST(year(s.date) AS INTEGER) AS year, CAST(month(s.date) AS INTEGER) AS month,
         CAST(day(s.date) AS INTEGER) AS day, CAST(isodow(s.date) - 1 AS INTEGER) AS dayofweek
  FROM s LEFT JOIN daily_t d ON s.grid_id = d.grid_id AND s.date = d.date
),
win AS (
  SELECT grid_id, date, supply, row_number() OVER w - 1 AS pos, count(*) OVER (PARTITION BY grid_id) AS n,
         """ + _VECTOR + """ AS v
  FROM sp WINDOW w AS (PARTITION BY grid_id ORDER BY date)
),
hz AS (SELECT unnest(generate_series(7, 34)) AS h),
lab AS (
  SELECT a.grid_id, a.date AS origin, a.pos, a.n, a.v, CAST(h.h AS INTEGER) AS horizon, b.supply AS label
  FROM win a CROSS JOIN hz h
  JOIN win b ON b.grid_id = a.grid_id AND b.pos = a.pos + h.h
)"""

LAG_FEATURES_SQL = _SPINE + """
SELECT grid_id, date AS origin, CAST(generate_subscripts(v, 1) - 1 AS INTEGER) AS j, unnest(v) AS value
FROM win WHERE pos >= 27
"""

LATEST_FEATURES_SQL = _SPINE + """
SELECT grid_id, date AS origin, CAST(generate_subscripts(v, 1) - 1 AS INTEGER) AS j, unnest(v) AS value
FROM win WHERE pos = n - 1 AND pos >= 27
"""

HORIZON_LABELS_SQL = _SPINE + """
SELECT grid_id, origin, horizon, CAST(origin + horizon AS DATE) AS target_date, label FROM lab
"""

SUPERVISED_FRAME_SQL = _SPINE + """
SELECT grid_id, origin, horizon, CAST(generate_subscripts(v, 1) - 1 AS INTEGER) AS j, unnest(v) AS value, label
FROM lab WHERE pos >= 27
"""

_SAMPLES = _SPINE + """,
samples AS (SELECT grid_id, horizon, origin FROM lab WHERE pos >= 27)"""

RECENT_SAMPLES_SQL = _SAMPLES + """
SELECT grid_id, horizon, origin, r FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY grid_id, horizon ORDER BY origin DESC) AS INTEGER) AS r FROM samples)
WHERE r <= 157
"""

KFOLD_BLOCKS_SQL = _SAMPLES + """
SELECT grid_id, horizon, origin, CAST(ntile(10) OVER (PARTITION BY grid_id, horizon ORDER BY origin) - 1 AS INTEGER) AS fold
FROM samples
"""

HOLDOUT_SPLIT_SQL = _SAMPLES + """
SELECT grid_id, horizon, origin,
       CASE WHEN r <= 30 THEN 'valid' WHEN r <= 30 + 27 + horizon THEN 'discard' ELSE 'train' END AS role
FROM (SELECT *, row_number() OVER (PARTITION BY grid_id, horizon ORDER BY origin DESC) AS r FROM samples)
"""

KFOLD_SHUFFLED_SQL = """
WITH daily_t AS (""" + DAILY_TABLE_SQL + """),
complete AS (
  SELECT grid_id, date FROM daily_t
  WHERE supply IS NOT NULL AND temp_max IS NOT NULL AND temp_min IS NOT NULL AND temp_mean IS NOT NULL
    AND smp_max IS NOT NULL AND smp_min IS NOT NULL AND smp_mean IS NOT NULL
)
SELECT grid_id, date,
       CAST(ntile(5) OVER (PARTITION BY grid_id ORDER BY md5(concat_ws('|', '0', CAST(grid_id AS VARCHAR), CAST(date AS VARCHAR))), date) - 1 AS INTEGER) AS fold
FROM complete
"""
