"""Reference SQL (DuckDB) for the price jobs."""

# Latest correction per (grid, trade date, hour ending), stamped at the hour's end.
_CLEAN = """
WITH clean AS (
  SELECT grid_id, CAST(trade_date AS TIMESTAMP) + to_hours(hour_ending) AS datetime,
         trade_date AS price_date, CASE WHEN isnan(smp) THEN NULL ELSE smp END AS smp,
         published_at, n_versions, hour_ending
  FROM (
    SELECT *, count(*) OVER (PARTITION BY grid_id, trade_date, hour_ending) AS n_versions
    FROM hourly_smp WHERE trade_date IS NOT NULL AND hour_ending BETWEEN 1 AND 24
    QUALIFY row_number() OVER (PARTITION BY grid_id, trade_date, hour_ending
                               ORDER BY published_at DESC, smp DESC NULLS LAST) = 1)
)"""

HOURLY_SMP_INGEST_SQL = _CLEAN + """
SELECT grid_id, datetime, price_date, smp, published_at, n_versions FROM clean
"""

DAILY_CLIPPED_SMP_SQL = _CLEAN + """,
clipped AS (
  SELECT grid_id, CAST(datetime - INTERVAL 1 HOUR AS DATE) AS date, smp,
         CASE WHEN smp < 52.0 THEN 52.0 WHEN smp > 235.0 THEN 235.0 ELSE smp END AS v
  FROM clean
)
SELECT grid_id, date, max(v) AS smp_max_trunc, min(v) AS smp_min_trunc,
       CAST(sum(v) AS DOUBLE) / count(v) AS smp_mean_trunc,
       CAST(count(*) FILTER (WHERE smp < 52.0 OR smp > 235.0) AS INTEGER) AS n_clipped
FROM clipped GROUP BY grid_id, date
"""

SMP_DAY_PROFILE_SQL = _CLEAN + """
SELECT grid_id, price_date,
""" + ",\n".join(f"  max(smp) FILTER (WHERE hour_ending = {h + 1}) AS smp_h{h}" for h in range(24)) + """
FROM clean GROUP BY grid_id, price_date
"""

PRICE_SPIKE_REPORT_SQL = _CLEAN + """
SELECT grid_id, CAST(date_trunc('month', price_date) AS DATE) AS month, count(*) AS n,
       count(*) FILTER (WHERE smp > 235.0) AS n_above, count(*) FILTER (WHERE smp < 52.0) AS n_below,
       count(*) FILTER (WHERE smp < 0) AS n_negative, max(smp) AS smp_max, min(smp) AS smp_min
FROM clean WHERE smp IS NOT NULL GROUP BY grid_id, date_trunc('month', price_date)
"""

_USABLE = "hour_ending BETWEEN 1 AND 24 AND smp IS NOT NULL AND NOT isnan(smp)"

TARGET_PRICE_RECONCILIATION_SQL = f"""
WITH hours AS (
  SELECT grid_id, trade_date AS date, hour_ending,
         first(smp ORDER BY published_at, smp DESC) AS first_price, first(smp ORDER BY published_at DESC, smp DESC) AS latest
  FROM hourly_smp WHERE {_USABLE} GROUP BY ALL
),
days AS (
  SELECT grid_id, date, count(*) AS n_hours, count(*) FILTER (first_price <> latest) AS n_corrected,
         max(latest) AS latest_max, min(latest) AS latest_min, avg(latest) AS latest_mean,
         max(first_price) AS first_max, min(first_price) AS first_min, avg(first_price) AS first_mean
  FROM hours GROUP BY ALL
),
keys AS (SELECT grid_id, date FROM grid_targets UNION SELECT grid_id, trade_date FROM hourly_smp WHERE trade_date IS NOT NULL),
official AS (SELECT DISTINCT grid_id, date, smp_max, smp_min, smp_mean, true AS official FROM grid_targets)
SELECT k.grid_id, k.date, CAST(coalesce(n_hours, 0) AS INTEGER) AS n_hours, CAST(coalesce(n_corrected, 0) AS INTEGER) AS n_corrected,
       latest_max, latest_min, latest_mean,
       CASE WHEN official IS NULL THEN 'no_target'
            WHEN coalesce(n_hours, 0) < 24 THEN 'incomplete'
            WHEN latest_max = smp_max AND latest_min = smp_min AND abs(latest_mean - smp_mean) < 0.006 THEN 'current'
            WHEN first_max = smp_max AND first_min = smp_min AND abs(first_mean - smp_mean) < 0.006 THEN 'outdated'
            ELSE 'unexplained' END AS status
FROM keys k LEFT JOIN days d ON d.grid_id = k.grid_id AND d.date = k.date LEFT JOIN official o ON o.grid_id = k.grid_id AND o.date = k.date
"""

# Prices are known in steps: after each publication the newest hour so far, until the next one.
STATION_PRICE_ASOF_SQL = f"""
WITH p AS (
  SELECT grid_id, published_at, smp, CAST(trade_date AS TIMESTAMP) + hour_ending * INTERVAL 1 HOUR AS price_hour
  FROM hourly_smp WHERE {_USABLE}
),
steps AS (
  SELECT DISTINCT grid_id, published_at AS since,
         max({{'price_hour': price_hour, 'published_at': published_at, 'smp': smp}}) OVER (PARTITION BY grid_id ORDER BY published_at) AS best
  FROM p
)
SELECT o.area, o.grid_id, o.datetime, o.received_at, o.temp, s.best.price_hour AS price_hour, s.best.published_at AS published_at, s.best.smp AS smp
FROM station_obs o ASOF LEFT JOIN steps s ON o.grid_id = s.grid_id AND o.received_at >= s.since
"""

DAY_AHEAD_PRICE_SAMPLES_SQL = _CLEAN + """,
spine AS (
  SELECT grid_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS datetime
  FROM (SELECT grid_id, min(datetime) AS lo, max(datetime) AS hi FROM clean GROUP BY grid_id)
), filled AS (
  SELECT s.grid_id, s.datetime, c.smp,
         last_value(c.smp IGNORE NULLS) OVER (PARTITION BY s.grid_id ORDER BY s.datetime) AS price
  FROM spine s LEFT JOIN clean c ON s.grid_id = c.grid_id AND s.datetime = c.datetime
), framed AS (
  SELECT grid_id, datetime AS origin, price,
         avg(price) OVER (PARTITION BY grid_id ORDER BY datetime ROWS 167 PRECEDING) AS week_mean,
         lag(price, 144) OVER (PARTITION BY grid_id ORDER BY datetime) AS same_hour_last_week,
         lead(smp, 24) OVER (PARTITION BY grid_id ORDER BY datetime) AS label,
         row_number() OVER (PARTITION BY grid_id ORDER BY datetime) AS n
  FROM filled
)
SELECT grid_id, origin, price, week_mean, same_hour_last_week, label
FROM framed WHERE n >= 168 AND label IS NOT NULL
"""
