"""Reference SQL (DuckDB) for the market jobs."""

_INSTR = ["brent", "du", "wti", "lng", "gold", "usd"]
_COLS = [*_INSTR, "smp_mean", "smp_min", "smp_max", "supply"]

# One parsed value per instrument and date; seq in date order.
_PARSED = """
WITH parsed AS (
  SELECT instrument, quote_date, value,
         CAST(row_number() OVER (PARTITION BY instrument ORDER BY quote_date) - 1 AS INTEGER) AS seq
  FROM (
    SELECT instrument, quote_date,
           CAST(TRY_CAST(replace(regexp_replace(quote, '^\\s+|\\s+$', '', 'g'), ',', '') AS DECIMAL(38,10)) AS DOUBLE) AS value
    FROM market_quotes WHERE quote_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY instrument, quote_date ORDER BY source, line_no) = 1)
)"""

MARKET_QUOTES_INGEST_SQL = _PARSED + """
SELECT instrument, quote_date, value, seq FROM parsed
"""

QUOTE_FEED_TRIM_SQL = """
WITH n AS (
  SELECT *, row_number() OVER (PARTITION BY source ORDER BY line_no, quote_date, quote) - 1 AS p,
         count(*) OVER (PARTITION BY source) AS cnt
  FROM market_quotes WHERE source IN ('brent', 'du', 'wti', 'lng')
), kept AS (SELECT * FROM n WHERE p >= 4 AND p < cnt - 2)
SELECT source,
       CAST(row_number() OVER (PARTITION BY source ORDER BY line_no DESC, quote_date DESC, quote DESC) - 1 AS INTEGER) AS pos,
       line_no, quote_date, quote
FROM kept
"""

_CALENDAR = _PARSED + """,
bounds AS (SELECT instrument, min(quote_date) AS d0, max(quote_date) AS d1 FROM parsed GROUP BY instrument),
spine AS (SELECT instrument, CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS date FROM bounds),
calendar AS (
  SELECT s.instrument, s.date,
         last_value(p.value IGNORE NULLS) OVER (PARTITION BY s.instrument ORDER BY s.date
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS value,
         p.value IS NULL AS filled
  FROM spine s LEFT JOIN parsed p ON s.instrument = p.instrument AND s.date = p.quote_date
)"""

QUOTE_FILL_FORWARD_SQL = _CALENDAR + """
SELECT instrument, date, value, filled FROM calendar
"""

_MERGED = _PARSED + """,
merged AS (
  SELECT quote_date AS date,
""" + ",\n".join(f"    max(value) FILTER (WHERE instrument = '{i}') AS {i}" for i in _INSTR) + """
  FROM parsed WHERE instrument IN ('brent', 'du', 'wti', 'lng', 'gold', 'usd') GROUP BY quote_date
)"""

MARKET_MERGE_SERIES_SQL = _MERGED + """
SELECT date, brent, du, wti, lng, gold, usd FROM merged
"""

QUOTE_LOCAL_CURRENCY_SQL = _MERGED + """,
spine AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM merged),
f AS (
  SELECT s.date,
""" + ",\n".join(
    f"    last_value(m.{i} IGNORE NULLS) OVER (ORDER BY s.date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS {i}"
    for i in _INSTR) + """
  FROM spine s LEFT JOIN merged m ON s.date = m.date
)
SELECT date, lng * usd AS lng_local, gold * usd AS gold_local FROM f
"""

QUOTE_INVERSE_RATE_SQL = _PARSED + """
SELECT instrument, quote_date, value, CASE WHEN value <> 0 THEN 1000.0 / value END AS inv
FROM parsed WHERE instrument IN ('gold', 'usd')
"""

_MARKET = _CALENDAR + """,
wide AS (
  SELECT date,
""" + ",\n".join(f"    max(value) FILTER (WHERE instrument = '{i}') AS {i}" for i in _INSTR) + """
  FROM calendar WHERE instrument IN ('brent', 'du', 'wti', 'lng', 'gold', 'usd') GROUP BY date
),
targets AS (SELECT DISTINCT * FROM grid_targets),
gb AS (SELECT grid_id, min(date) AS d0, max(date) AS d1 FROM targets GROUP BY grid_id),
gspine AS (SELECT grid_id, CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS date FROM gb),
market AS (
  SELECT g.grid_id, g.date,
""" + ",\n".join(
    f"    last_value({'w' if c in _INSTR else 't'}.{c} IGNORE NULLS) OVER (PARTITION BY g.grid_id ORDER BY g.date "
    f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS {c}" for c in _COLS[:-1]) + """,
    t.supply
  FROM gspine g LEFT JOIN targets t ON g.grid_id = t.grid_id AND g.date = t.date
  LEFT JOIN wide w ON g.date = w.date
)"""

MARKET_TABLE_SQL = _MARKET + """
SELECT grid_id, date, """ + ", ".join(_COLS) + """ FROM market
"""


def _pearson(x: str, y: str) -> str:
    """Pearson r from exact sums over rows where both are present."""
    px = f"CASE WHEN {x} IS NOT NULL AND {y} IS NOT NULL THEN {x} END"
    py = f"CASE WHEN {x} IS NOT NULL AND {y} IS NOT NULL THEN {y} END"
    n = f"CAST(count({px}) AS DOUBLE)"
    sx = f"CAST(sum({px}) AS DOUBLE)"
    sy = f"CAST(sum({py}) AS DOUBLE)"
    sxx = f"CAST(sum(({px}) * ({px})) AS DOUBLE)"
    syy = f"CAST(sum(({py}) * ({py})) AS DOUBLE)"
    sxy = f"CAST(sum(({px}) * ({py})) AS DOUBLE)"
    cov = f"({n} * {sxy} - {sx} * {sy})"
    vx = f"({n} * {sxx} - {sx} * {sx})"
    vy = f"({n} * {syy} - {sy} * {sy})"
    varies = f"min({px}) < max({px}) AND min({py}) < max({py})"
    return f"CASE WHEN count({px}) >= 2 AND {varies} THEN {cov} / (sqrt({vx}) * sqrt({vy})) END"


def _corr_rows() -> str:
    parts = []
    for i, a in enumerate(_COLS):
        for b in _COLS[i:]:
            cnt = f"count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL)"
            parts.append(f"SELECT grid_id, '{a}' AS a, '{b}' AS b, {_pearson(a, b)} AS r, {cnt} AS n "
                         f"FROM market GROUP BY grid_id")
            if a != b:
                parts.append(f"SELECT grid_id, '{b}', '{a}', {_pearson(a, b)}, {cnt} FROM market GROUP BY grid_id")
    return "\nUNION ALL ".join(parts)


QUOTE_CORR_MATRIX_SQL = _MARKET + "\n" + _corr_rows() + "\n"

QUOTE_LAGGED_CORR_SQL = _MARKET + """,
lagged AS (
  SELECT grid_id, date, smp_mean,
""" + ",\n".join(f"    {i} AS {i}__0, lag({i}, 30) OVER (PARTITION BY grid_id ORDER BY date) AS {i}__30"
                 for i in _INSTR) + """
  FROM market
)
""" + "\nUNION ALL ".join(
    f"SELECT grid_id, '{i}' AS instrument, CAST({k} AS INTEGER) AS k, {_pearson(f'{i}__{k}', 'smp_mean')} AS r, "
    f"count(*) FILTER (WHERE {i}__{k} IS NOT NULL AND smp_mean IS NOT NULL) AS n FROM lagged GROUP BY grid_id"
    for i in _INSTR for k in (0, 30)) + "\n"

QUOTE_BEST_LAG_SQL = _MARKET + """,
xs AS (
""" + "\n  UNION ALL ".join(f"SELECT grid_id, date, '{i}' AS instrument, {i} AS x FROM market WHERE {i} IS NOT NULL"
                          for i in _INSTR) + """
),
ys AS (SELECT grid_id, date, smp_mean AS y, unnest(generate_series(-60, 60)) AS k FROM market WHERE smp_mean IS NOT NULL),
scores AS (
  SELECT x.grid_id, x.instrument, y.k, CAST(sum(x.x * y.y) AS DOUBLE) AS score
  FROM xs x JOIN ys y ON x.grid_id = y.grid_id AND x.date = y.date - CAST(y.k AS INTEGER)
  GROUP BY x.grid_id, x.instrument, y.k
),
best AS (
  SELECT grid_id, instrument, CAST(k AS INTEGER) AS best_lag, score FROM scores
  QUALIFY row_number() OVER (PARTITION BY grid_id, instrument ORDER BY score DESC, k DESC) = 1
),
names AS (SELECT DISTINCT grid_id, unnest(['brent', 'du', 'wti', 'lng', 'gold', 'usd']) AS instrument FROM market)
SELECT n.grid_id, n.instrument, b.best_lag, b.score
FROM names n LEFT JOIN best b ON n.grid_id = b.grid_id AND n.instrument = b.instrument
"""

QUOTE_CIRCULAR_SHIFT_SQL = _CALENDAR + """,
p AS (
  SELECT instrument, date, value, row_number() OVER (PARTITION BY instrument ORDER BY date) - 1 AS i,
         count(*) OVER (PARTITION BY instrument) AS n
  FROM calendar
)
SELECT a.instrument, a.date, a.value, b.value AS shifted
FROM p a LEFT JOIN p b ON a.instrument = b.instrument AND b.i = ((a.i - 30) % a.n + a.n) % a.n
"""
