"""Reference SQL (DuckDB) for the scoring jobs."""

_T = ["supply", "smp_max", "smp_min", "smp_mean"]

_BASE = """
WITH targets AS (SELECT DISTINCT * FROM grid_targets),
long AS (
""" + "\n  UNION ALL ".join(f"SELECT grid_id, date, '{t}' AS target, {t} AS y FROM targets" for t in _T) + """
),
last AS (SELECT grid_id, max(date) AS last_date FROM targets GROUP BY grid_id),
sd AS (
  SELECT DISTINCT t.grid_id, t.date FROM forecast_template t JOIN last l ON t.grid_id = l.grid_id
  WHERE t.date <= l.last_date
),
first AS (SELECT grid_id, min(date) AS first_scored FROM sd GROUP BY grid_id),
names AS (SELECT unnest(['supply', 'smp_max', 'smp_min', 'smp_mean']) AS target),
bt AS (
  SELECT s.grid_id, n.target, s.date, f.first_scored, a.y, b.y AS p
  FROM sd s JOIN first f ON s.grid_id = f.grid_id CROSS JOIN names n
  LEFT JOIN long a ON a.grid_id = s.grid_id AND a.target = n.target AND a.date = s.date
  LEFT JOIN long b ON b.grid_id = s.grid_id AND b.target = n.target AND b.date = s.date - 35
),
hist AS (
  SELECT l.grid_id, l.target, l.date, l.y FROM long l JOIN first f ON l.grid_id = f.grid_id
  WHERE l.date < f.first_scored AND l.y IS NOT NULL
),
steps AS (
  SELECT grid_id, target, y - lag(y) OVER w AS d, date - lag(date) OVER w AS gap
  FROM hist WINDOW w AS (PARTITION BY grid_id, target ORDER BY date)
),
scale AS (
  SELECT grid_id, target, CAST(sum(d * d) AS DOUBLE) / count(d) AS scale
  FROM steps WHERE gap = 1 GROUP BY grid_id, target
),
per_target AS (
  SELECT b.grid_id, b.target, count(b.y - b.p) AS n,
         CAST(sum((b.y - b.p) * (b.y - b.p)) AS DOUBLE) / count(b.y - b.p) AS mse
  FROM bt b GROUP BY b.grid_id, b.target
),
rm AS (
  SELECT p.grid_id, p.target, p.n, p.mse, s.scale,
         sqrt(p.mse / CASE WHEN s.scale <> 0 THEN s.scale END) AS rmsse
  FROM per_target p LEFT JOIN scale s ON p.grid_id = s.grid_id AND p.target = s.target
)"""

RMSSE_PER_TARGET_SQL = _BASE + """
SELECT grid_id, target, n, mse, scale, rmsse FROM rm
"""

RMSSE_POOLED_SQL = _BASE + """
SELECT grid_id,
       CASE WHEN count(*) = 4 AND count(*) FILTER (WHERE mse IS NOT NULL AND scale IS NOT NULL) = 4
                 AND CAST(sum(scale) AS DOUBLE) <> 0
            THEN sqrt(CAST(sum(mse) AS DOUBLE) / CAST(sum(scale) AS DOUBLE)) END AS pooled
FROM rm GROUP BY grid_id
"""

WRMSSE_SQL = _BASE + """,
w AS (SELECT DISTINCT grid_id, target, weight FROM score_weights)
SELECT r.grid_id,
       CASE WHEN count(w.weight * r.rmsse) = 4
            THEN CAST(sum(w.weight * r.rmsse) AS DOUBLE) END AS wrmsse
FROM rm r LEFT JOIN w ON r.grid_id = w.grid_id AND r.target = w.target
GROUP BY r.grid_id
"""

SMAPE_SQL = _BASE + """,
terms AS (
  SELECT grid_id, target,
         CASE WHEN y IS NOT NULL AND p IS NOT NULL THEN
           CASE WHEN abs(y) + abs(p) = 0 THEN 0.0 ELSE abs(y - p) / (abs(y) + abs(p)) END END AS t
  FROM bt
)
SELECT grid_id, target, count(t) AS n,
       200.0 * (CAST(sum(t) AS DOUBLE) / count(t)) AS smape
FROM terms GROUP BY grid_id, target
"""

POINT_ERRORS_SQL = _BASE + """
SELECT grid_id, target, CAST(date - first_scored + 7 AS INTEGER) AS horizon, count(*) AS n,
       CAST(sum((y - p) * (y - p)) AS DOUBLE) / count(*) AS mse,
       CAST(sum(abs(y - p)) AS DOUBLE) / count(*) AS mae
FROM bt WHERE y IS NOT NULL AND p IS NOT NULL
GROUP BY grid_id, target, CAST(date - first_scored + 7 AS INTEGER)
"""

NAIVE_BENCHMARK_SCORES_SQL = _BASE + """,
m AS (
  SELECT b.grid_id, b.target, b.date, b.y, b.p AS p_five,
         l1.y AS p_last, l2.y AS p_weekly
  FROM bt b
  LEFT JOIN long l1 ON l1.grid_id = b.grid_id AND l1.target = b.target AND l1.date = b.first_scored - 7
  LEFT JOIN long l2 ON l2.grid_id = b.grid_id AND l2.target = b.target
       AND l2.date = b.first_scored - 7 - CAST((((isodow(b.first_scored - 7) - isodow(b.date)) % 7) + 7) % 7 AS INTEGER)
),
mm AS (
  SELECT grid_id, target, date, y, 'last' AS method, p_last AS p FROM m
  UNION ALL SELECT grid_id, target, date, y, 'weekly', p_weekly FROM m
  UNION ALL SELECT grid_id, target, date, y, 'five_weeks', p_five FROM m
),
e AS (
  SELECT grid_id, target, method, count(y - p) AS n,
         CAST(sum((y - p) * (y - p)) AS DOUBLE) / count(y - p) AS mse
  FROM mm GROUP BY grid_id, target, method
)
SELECT e.grid_id, e.target, e.method, e.n, sqrt(e.mse / CASE WHEN s.scale <> 0 THEN s.scale END) AS rmsse
FROM e LEFT JOIN scale s ON e.grid_id = s.grid_id AND e.target = s.target
"""

_FUTURE = _BASE + """,
fut AS (
  SELECT DISTINCT t.grid_id, t.date FROM forecast_template t JOIN last l ON t.grid_id = l.grid_id
  WHERE t.date > l.last_date
),
ours AS (
  SELECT f.grid_id, f.date, """ + ", ".join(f"s.{t}" for t in _T) + """
  FROM fut f LEFT JOIN targets s ON s.grid_id = f.grid_id AND s.date = f.date - 35
),
peer AS (SELECT DISTINCT * FROM peer_forecast),
j AS (
  SELECT coalesce(o.grid_id, p.grid_id) AS grid_id, coalesce(o.date, p.date) AS date,
         o.grid_id IS NOT NULL AS has_o, p.grid_id IS NOT NULL AS has_p,
""" + ",\n".join(f"         o.{t} AS o_{t}, p.{t} AS p_{t}" for t in _T) + """
  FROM ours o FULL JOIN peer p ON o.grid_id = p.grid_id AND o.date = p.date
),
bl AS (
""" + "\n  UNION ALL ".join(
    f"SELECT grid_id, date, '{t}' AS target, has_o, has_p, o_{t} AS ours, p_{t} AS peer, (o_{t} + p_{t}) / 2.0 AS blend FROM j"
    for t in _T) + """
)"""

BLEND_FORECASTS_SQL = _FUTURE + """
SELECT grid_id, date, target, ours, peer, blend FROM bl
"""

FORECAST_COMPARISON_SQL = _FUTURE + """
SELECT l.grid_id, l.target, l.date, 'actual' AS kind, l.y AS value
FROM long l JOIN last a ON l.grid_id = a.grid_id WHERE l.date >= a.last_date - 27
UNION ALL SELECT grid_id, target, date, 'ours', ours FROM bl WHERE has_o
UNION ALL SELECT grid_id, target, date, 'peer', peer FROM bl WHERE has_p
UNION ALL SELECT grid_id, target, date, 'blend', blend FROM bl
"""

FILL_TEMPLATE_SQL = """
WITH targets AS (SELECT DISTINCT * FROM grid_targets),
last AS (SELECT grid_id, max(date) AS last_date FROM targets GROUP BY grid_id),
t AS (
  SELECT DISTINCT tp.*, CASE WHEN tp.date <= l.last_date THEN tp.date ELSE tp.date - 35 END AS src
  FROM forecast_template tp LEFT JOIN last l ON tp.grid_id = l.grid_id
)
SELECT t.grid_id, t.date,
""" + ",\n".join(f"       CASE WHEN s.grid_id IS NOT NULL THEN s.{c} ELSE t.{c} END AS {c}" for c in _T) + """
FROM t LEFT JOIN targets s ON s.grid_id = t.grid_id AND s.date = t.src
"""

PICK_TRIAL_SQL = """
WITH trials AS (SELECT * FROM tuning_trials QUALIFY row_number() OVER (PARTITION BY trial_id) = 1),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY study ORDER BY
      (loss IS NULL OR isnan(loss)), CASE WHEN NOT (loss IS NULL OR isnan(loss)) THEN loss END, trial_id) - 1 AS INTEGER) AS trial_rank
  FROM trials
)
SELECT study, trial_rank, e.key AS param, trial_id, loss, e.value AS value
FROM ranked, unnest(map_entries(params)) AS u(e)
WHERE trial_rank IN (0, 19)
"""
