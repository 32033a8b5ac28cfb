"""Station reports: latest version per hour, station ranking, cross-station
medians and the wide per-station layout."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.scalar import missing_temp_to_null, nan_to_null


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str],
                   values: Sequence[str], count_as: str | None = None) -> DataFrame:
    """One row per ``key``: the values of the row greatest in ``order``.

    ``order`` columns compare left to right with NULL lowest, NaN highest.
    This is one aggregate (partial on the map side, final after the shuffle
    on ``key``), not a window: no task holds more than one key's rows at a
    time, and exact repeats collapse before the shuffle.
    """
    ordered = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order)]
    packed = F.struct(*ordered, *[F.col(c) for c in values])
    aggs = [F.max(packed).alias("_w")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*key).agg(*aggs)
    cols = [F.col(k) for k in key] + [F.col(f"_w.{c}").alias(c) for c in values if c not in key]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(*cols)


def latest_readings(obs: DataFrame, measures: Sequence[str] = ("temp", "ws", "humid", "rad"),
                    extra: Sequence[str] = ("grid_id",), count_as: str | None = None) -> DataFrame:
    """Readings: per (area, datetime) the report received last wins, ties
    going to the greatest temp (NULL lowest).

    NaN becomes NULL in every measure, and NaN or the sentinel in ``temp``
    means missing. ``rad`` is left as reported (NULL at night).
    """
    values = [c for c in [*extra, *measures, "received_at"] if c != "temp"]
    if "temp" in measures:
        values = ["temp", *values]
    latest = latest_per_key(obs, ["area", "datetime"], ["received_at", "temp"], values,
                            count_as=count_as)
    out = latest
    for m in measures:
        out = out.withColumn(m, missing_temp_to_null(m) if m == "temp" else nan_to_null(m))
    return out


def station_ranks(obs: DataFrame, keys: Sequence[str] = ("grid_id",)) -> DataFrame:
    """Stations of each grid in order of first appearance.

    One row per (keys, area) with ``first_seen`` (earliest datetime),
    ``n_rows`` and a gap-free 1-based ``station_rank`` ordered by
    (first_seen, area as binary text). The aggregate runs map-side first, so
    only one small row per station and task crosses the shuffle; the ranking
    window then sees one row per station.
    """
    # Keys and codes are never NULL in the reports; saying so once keeps
    # every use of the ranking identical, so Spark reuses its shuffle.
    present = obs.where(F.col("area").isNotNull())
    for k in keys:
        present = present.where(F.col(k).isNotNull())
    per_station = present.groupBy(*keys, "area").agg(
        F.min("datetime").alias("first_seen"), F.count(F.lit(1)).alias("n_rows"))
    w = Window.partitionBy(*keys).orderBy(F.col("first_seen"), F.col("area"))
    return per_station.withColumn("station_rank", F.row_number().over(w).cast("int"))


def first_stations(obs: DataFrame, n: int = 4, keys: Sequence[str] = ("grid_id",)) -> DataFrame:
    """``station_ranks`` plus ``selected`` = among the first ``n``."""
    return station_ranks(obs, keys).withColumn("selected", F.col("station_rank") <= F.lit(n))


def rank_first_seen(per_station: DataFrame, keys: Sequence[str] = ("grid_id",)) -> DataFrame:
    """Rank stations already reduced to one row per (keys, area) with
    ``first_seen``; same order as ``station_ranks``."""
    w = Window.partitionBy(*keys).orderBy(F.col("first_seen"), F.col("area"))
    return per_station.withColumn("station_rank", F.row_number().over(w).cast("int"))


def selected_readings(obs: DataFrame, n: int = 4, measures: Sequence[str] = ("temp", "ws", "humid", "rad"),
                      keys: Sequence[str] = ("grid_id",), ranks: DataFrame | None = None) -> DataFrame:
    """Latest readings of each grid's first ``n`` stations, with ``station_rank``.

    The raw reports are cut to the selected station codes before the
    de-duplicating shuffle, so unselected stations never cross it. The
    selected list holds at most ``n`` rows per grid; Spark broadcasts it when
    its measured size is under the broadcast threshold and falls back to a
    shuffle join otherwise. ``ranks`` (keys, area, station_rank) may be
    given when ``obs`` is only part of the reports, e.g. a few days.
    """
    ranks = (ranks if ranks is not None else station_ranks(obs, keys)).where(F.col("station_rank") <= F.lit(n))
    areas = ranks.select("area").distinct()
    present = obs.where(F.col("area").isNotNull() & F.col("datetime").isNotNull())
    pruned = present.join(areas, "area", "left_semi")
    readings = latest_readings(pruned, measures=measures, extra=tuple(keys))
    return readings.join(ranks.select(*keys, "area", "station_rank"), [*keys, "area"], "inner")


def station_median(readings: DataFrame, measures: Sequence[str], keys: Sequence[str] = ("grid_id",),
                   time: str = "datetime", count_of: str | None = "temp") -> DataFrame:
    """Median across stations per (keys, time) for each measure.

    Exact median of the non-NULL values: the middle value, or the mean of
    the middle two for an even count; a single value passes through; none
    gives NULL. ``n_stations`` counts non-NULL ``count_of`` values.
    """
    aggs = [F.median(m).alias(m) for m in measures]
    if count_of:
        aggs.append(F.count(count_of).cast("int").alias("n_stations"))
    return readings.groupBy(*keys, time).agg(*aggs)


def widen_stations(readings: DataFrame, value: str, n: int, keys: Sequence[str] = ("grid_id",),
                   time: str = "datetime", rank_col: str = "station_rank") -> DataFrame:
    """One row per (keys, time) with ``<value>_s1 .. <value>_s<n>`` by station rank.

    A pivot on the known ranks 1..n (no extra pass to discover them).
    """
    return (readings.groupBy(*keys, time)
            .pivot(rank_col, list(range(1, n + 1)))
            .agg(F.first(value))
            .select(*keys, time, *[F.col(str(k)).alias(f"{value}_s{k}") for k in range(1, n + 1)]))
