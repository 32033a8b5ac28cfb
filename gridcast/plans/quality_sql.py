"""Reference SQL (DuckDB) for the data-quality jobs."""

_M = ["temp", "prec", "ws", "wd", "humid", "landP", "seaP", "suntime", "rad", "sfctemp"]

_REASON = """CASE WHEN date_trunc('hour', datetime) <> datetime THEN 'off_hour'
            WHEN temp = -99.9::DOUBLE THEN 'sentinel_temp'
            WHEN NOT isnan(temp) AND (temp < -60 OR temp > 60) THEN 'temp_out_of_range' END"""

STATION_OBS_INGEST_SQL = """
WITH acc AS (SELECT * FROM station_obs WHERE (""" + _REASON + """) IS NULL),
w AS (
  SELECT *, count(*) OVER (PARTITION BY area, datetime) AS n_reports FROM acc
  QUALIFY row_number() OVER (PARTITION BY area, datetime ORDER BY received_at DESC, temp DESC NULLS LAST,
      grid_id DESC NULLS LAST, """ + ", ".join(f"{m} DESC NULLS LAST" for m in _M) + """) = 1
)
SELECT area, grid_id, datetime,
""" + ",\n".join(
    (f"  coalesce(CASE WHEN isnan({m}) THEN NULL ELSE {m} END, 0.0) AS {m}" if m == "rad"
     else f"  CASE WHEN isnan({m}) THEN NULL ELSE {m} END AS {m}") for m in _M) + """,
  received_at, n_reports
FROM w
"""

_CHECKS = {
    "nan_temp": "isnan(temp)",
    "sentinel_temp": "temp = -99.9::DOUBLE",
    "temp_out_of_range": "NOT isnan(temp) AND (temp < -60 OR temp > 60)",
    "humid_out_of_range": "NOT isnan(humid) AND (humid < 0 OR humid > 100)",
    "wd_out_of_range": "NOT isnan(wd) AND (wd < 0 OR wd > 360)",
    "off_hour": "date_trunc('hour', datetime) <> datetime",
    "received_before_observed": "received_at < datetime",
    "null_temp": "temp IS NULL",
}

STATION_OBS_VALIDATION_REPORT_SQL = "\nUNION ALL ".join(
    f"SELECT grid_id, '{n}' AS check_name, count(*) FILTER (WHERE {c}) AS n_failed, count(*) AS n_rows "
    f"FROM station_obs GROUP BY grid_id" for n, c in _CHECKS.items()) + "\n"

LATE_REPORT_AUDIT_SQL = """
WITH d AS (SELECT grid_id, CAST(datetime AS DATE) AS date, epoch_us(received_at) - epoch_us(datetime) AS us FROM station_obs)
SELECT grid_id, date, count(*) AS n_rows,
       count(*) FILTER (WHERE us >= 0 AND us <= 3600000000) AS n_on_time,
       count(*) FILTER (WHERE us > 3600000000 AND us <= 72 * 3600000000) AS n_late,
       count(*) FILTER (WHERE us > 72 * 3600000000) AS n_very_late,
       count(*) FILTER (WHERE us < 0) AS n_early,
       CAST(floor(max(us) / 60000000.0) AS BIGINT) AS max_delay_minutes
FROM d GROUP BY grid_id, date
"""

REVISION_AUDIT_SQL = """
WITH k AS (
  SELECT area, datetime, count(*) AS n_rows,
         count(DISTINCT {""" + ", ".join(f"'{m}': {m}" for m in _M) + """}) AS n_versions,
         arg_max({'t': temp, 'r': received_at}, row_number_first) AS f,
         arg_max({'t': temp, 'r': received_at}, row_number_last) AS l
  FROM (
    SELECT *,
      -row_number() OVER (PARTITION BY area, datetime ORDER BY received_at ASC, temp DESC NULLS LAST) AS row_number_first,
      -row_number() OVER (PARTITION BY area, datetime ORDER BY received_at DESC, temp DESC NULLS LAST) AS row_number_last
    FROM station_obs)
  GROUP BY area, datetime
)
SELECT area, datetime, n_rows, n_versions, f.t AS first_temp, l.t AS last_temp, f.r AS first_received, l.r AS last_received
FROM k WHERE n_versions >= 2
"""

DUPLICATE_REPORT_COUNTS_SQL = """
WITH rows_ AS (SELECT DISTINCT * FROM station_obs),
keys AS (
  SELECT grid_id, area, datetime, count(*) AS n,
         count(DISTINCT {""" + ", ".join(f"'{m}': {m}" for m in _M) + """}) AS v
  FROM station_obs GROUP BY grid_id, area, datetime
),
g AS (SELECT grid_id, count(*) AS n_rows FROM station_obs GROUP BY grid_id),
dr AS (SELECT grid_id, count(*) AS n_distinct FROM rows_ GROUP BY grid_id),
kk AS (
  SELECT grid_id, count(*) AS n_keys, count(*) FILTER (WHERE n > 1) AS n_multi_keys,
         count(*) FILTER (WHERE v > 1) AS n_revised_keys
  FROM keys GROUP BY grid_id
)
SELECT g.grid_id, g.n_rows, g.n_rows - dr.n_distinct AS n_exact_repeats, kk.n_keys, kk.n_multi_keys, kk.n_revised_keys
FROM g JOIN dr ON g.grid_id = dr.grid_id JOIN kk ON g.grid_id = kk.grid_id
"""

STATION_OUTAGES_SQL = """
WITH h AS (SELECT DISTINCT area, date_trunc('hour', datetime) AS h FROM station_obs),
g AS (SELECT area, h, lag(h) OVER (PARTITION BY area ORDER BY h) AS prev FROM h),
grid_of AS (SELECT area, max({'r': received_at, 'g': grid_id}).g AS grid_id FROM station_obs GROUP BY area)
SELECT g.area, g.prev + INTERVAL 1 HOUR AS gap_start, g.h - INTERVAL 1 HOUR AS gap_end,
       CAST(date_diff('hour', g.prev, g.h) - 1 AS INTEGER) AS n_hours, o.grid_id
FROM g LEFT JOIN grid_of o ON g.area = o.area
WHERE date_diff('hour', g.prev, g.h) - 1 >= 24
"""
