"""Supervised data: lag windows, horizon labels and their pairing.

Features are built as one ``array<double>`` per (series, origin) in a single
window pass (all lags and leads in one Window node), and horizons are
exploded last, so the widest rows are never multiplied before they must be.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FeatureSpec = Sequence[tuple[str, int]]


def feature_width(spec: FeatureSpec) -> int:
    return sum(depth + 1 for _, depth in spec)


def feature_names(spec: FeatureSpec) -> list[str]:
    """Names of the vector entries: ``<col>_lag<k>`` oldest first, ``<col>`` for lag 0."""
    out = []
    for c, depth in spec:
        out += [f"{c}_lag{k}" if k else c for k in range(depth, -1, -1)]
    return out


def _window_array(spec: FeatureSpec, w: Window):
    parts = []
    for c, depth in spec:
        for k in range(depth, -1, -1):
            v = F.col(c).cast("double")
            parts.append(F.lag(v, k).over(w) if k else v)
    return F.array(*parts)


def with_positions(df: DataFrame, keys: Sequence[str], time: str) -> DataFrame:
    """0-based position ``_pos`` and series length ``_n``."""
    w = Window.partitionBy(*keys).orderBy(time)
    return df.withColumns({
        "_pos": (F.row_number().over(w) - 1).cast("int"),
        "_n": F.count(F.lit(1)).over(Window.partitionBy(*keys)).cast("int"),
    })


def lag_windows(df: DataFrame, spec: FeatureSpec, keys: Sequence[str], time: str,
                name: str = "features") -> DataFrame:
    """Every origin with its flat window ``x[t - p] .. x[t]`` per column (in
    ``spec`` order, oldest first) and positions ``_pos``/``_n``. Origins
    whose window reaches before the series start are kept here; callers
    drop them by position (never by nullness, since NULL values stay)."""
    w = Window.partitionBy(*keys).orderBy(time)
    return with_positions(df, keys, time).withColumn(name, _window_array(spec, w))


def lag_features(df: DataFrame, spec: FeatureSpec, keys: Sequence[str], time: str,
                 name: str = "features") -> DataFrame:
    """(keys, origin, features) for origins whose full window lies inside the series."""
    depth = max(d for _, d in spec)
    out = lag_windows(df, spec, keys, time, name).where(F.col("_pos") >= depth)
    return out.select(*keys, F.col(time).alias("origin"), name)


def latest_features(df: DataFrame, spec: FeatureSpec, keys: Sequence[str], time: str,
                    name: str = "features") -> DataFrame:
    """The window at each series' last position: the scoring input shared by
    every horizon. A series shorter than the window has no row."""
    depth = max(d for _, d in spec)
    out = lag_windows(df, spec, keys, time, name).where((F.col("_pos") == F.col("_n") - 1) & (F.col("_pos") >= depth))
    return out.select(*keys, F.col(time).alias("origin"), name)


def horizon_labels(df: DataFrame, target: str, horizons: Sequence[int], keys: Sequence[str],
                   time: str) -> DataFrame:
    """(keys, origin, horizon, target_date, label) with label = ``target`` h
    steps ahead; an origin is dropped for h where t + h passes the end."""
    w = Window.partitionBy(*keys).orderBy(time)
    pos = with_positions(df, keys, time)
    labels = F.array(*[F.struct(F.lit(h).alias("h"), F.lead(F.col(target).cast("double"), h).over(w).alias("y"))
                       for h in horizons])
    out = pos.select(*keys, time, "_pos", "_n", labels.alias("_labels"))
    out = out.select(*keys, time, "_pos", "_n", F.explode("_labels").alias("_l"))
    out = out.where(F.col("_pos") + F.col("_l.h") <= F.col("_n") - 1)
    return out.select(*keys, F.col(time).alias("origin"), F.col("_l.h").cast("int").alias("horizon"),
                      F.date_add(F.col(time), F.col("_l.h")).alias("target_date"),
                      F.col("_l.y").alias("label"))


def supervised_frame(df: DataFrame, spec: FeatureSpec, target: str, horizons: Sequence[int],
                     keys: Sequence[str], time: str, start: str | None = None, end: str | None = None,
                     name: str = "features") -> DataFrame:
    """Training rows: the window at origin t paired with ``target`` at t + h.

    Origins are positions in [start + depth, end - h) of the range
    [start, end) (dates, the whole series by default), so features and
    label both stay inside the range. One window pass computes the features
    and all horizon leads; horizons are exploded at the end.
    """
    rng = df
    if start is not None:
        rng = rng.where(F.col(time) >= F.lit(start).cast("date"))
    if end is not None:
        rng = rng.where(F.col(time) < F.lit(end).cast("date"))
    depth = max(d for _, d in spec)
    w = Window.partitionBy(*keys).orderBy(time)
    labels = F.array(*[F.struct(F.lit(h).alias("h"), F.lead(F.col(target).cast("double"), h).over(w).alias("y"))
                       for h in horizons])
    base = with_positions(rng, keys, time).select(
        *keys, time, "_pos", "_n", _window_array(spec, w).alias(name), labels.alias("_labels"))
    base = base.where(F.col("_pos") >= depth)
    out = base.select(*keys, time, "_pos", "_n", name, F.explode("_labels").alias("_l"))
    out = out.where(F.col("_pos") < F.col("_n") - F.col("_l.h"))
    return out.select(*keys, F.col(time).alias("origin"), F.col("_l.h").cast("int").alias("horizon"),
                      F.date_add(F.col(time), F.col("_l.h")).alias("target_date"), name,
                      F.col("_l.y").alias("label"))


def explode_vector(df: DataFrame, name: str = "features") -> DataFrame:
    """One row per vector entry: ``j`` (0-based index) and ``value``."""
    others = [c for c in df.columns if c != name]
    return df.select(*others, F.posexplode(name).alias("j", "value")).withColumn("j", F.col("j").cast("int"))
