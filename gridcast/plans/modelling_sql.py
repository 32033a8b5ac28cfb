"""Reference SQL (DuckDB) for the modelling table."""

from gridcast.plans.market_sql import MARKET_TABLE_SQL
from gridcast.plans.weather_sql import DAILY_WEATHER_FEATURES_SQL

MODELLING_TABLE_SQL = f"""
SELECT m.grid_id, m.date, m.supply, m.smp_max, m.smp_min, m.smp_mean, m.brent, m.du, m.wti, m.lng, m.gold, m.usd,
       CAST(year(m.date) AS INTEGER) AS year, CAST(month(m.date) AS INTEGER) AS month,
       CAST(day(m.date) AS INTEGER) AS day, CAST(isodow(m.date) - 1 AS INTEGER) AS dayofweek,
       w.temp_max, w.temp_min, w.temp_mean
FROM ({MARKET_TABLE_SQL}) m LEFT JOIN ({DAILY_WEATHER_FEATURES_SQL}) w ON m.grid_id = w.grid_id AND m.date = w.date
"""

_WINDOWS = {
    "supply": (27, None, ["supply", "temp_min", "temp_max", "temp_mean"]),
    "smp_max": (27, None, ["supply", "temp_min", "temp_max", "temp_mean", "smp_min", "smp_max", "smp_mean"]),
    "smp_mean": (1, 157, ["supply", "temp_min", "temp_max", "temp_mean", "smp_min", "smp_max", "smp_mean", "brent", "du", "wti", "lng", "gold", "usd"]),
    "smp_min": (2, 157, ["supply", "temp_min", "temp_max", "temp_mean", "smp_min", "smp_max", "smp_mean", "brent", "du", "wti", "lng", "gold", "usd"]),
}


def _audited(target: str, depth: int, recent: int | None, cols: list[str]) -> str:
    gap = " OR ".join(f"{c} IS NULL OR isnan({c})" for c in cols)
    return f"""
SELECT o.grid_id, '{target}' AS target, CAST(h AS INTEGER) AS horizon, o.pos, o.n, o.gap, l.{target} IS NULL OR isnan(l.{target}) AS unlabelled,
       o.pos >= {depth} AND o.pos < o.n - h {f"AND o.pos >= o.n - h - {recent}" if recent else ""} AS sample, o.pos >= {depth} AS full_window
FROM (SELECT *, bool_or({gap}) OVER (PARTITION BY grid_id ORDER BY date ROWS {depth} PRECEDING) AS gap FROM placed) o
CROSS JOIN (SELECT unnest(range(7, 35)) AS h) LEFT JOIN placed l ON l.grid_id = o.grid_id AND l.pos = o.pos + h"""


TRAINING_SAMPLE_AUDIT_SQL = f"""
WITH placed AS (
  SELECT *, row_number() OVER (PARTITION BY grid_id ORDER BY date) - 1 AS pos, count(*) OVER (PARTITION BY grid_id) AS n FROM ({MODELLING_TABLE_SQL})
),
rows AS ({" UNION ALL ".join(_audited(t, *w) for t, w in _WINDOWS.items())})
SELECT grid_id, target, horizon, count(*) FILTER (sample) AS n_samples, count(*) FILTER (sample AND unlabelled) AS n_unlabelled,
       count(*) FILTER (sample AND NOT unlabelled AND gap) AS n_incomplete, count(*) FILTER (sample AND NOT unlabelled AND NOT gap) AS n_usable,
       bool_or(pos = n - 1 AND full_window AND NOT gap) AS latest_complete
FROM rows GROUP BY grid_id, target, horizon
"""
