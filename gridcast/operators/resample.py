"""Hour-to-day reductions: daily statistics, clipped price statistics and
24-column day profiles. All aggregate the long table directly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions.scalar import (CLIP_HIGH, CLIP_LOW, clip, clip_changed,
                                       price_day, sample_std)


def daily_stats(df: DataFrame, measures: Sequence[str], keys: Sequence[str], time: str = "datetime",
                stats: Sequence[str] = ("max", "min", "mean"), day: str = "date") -> DataFrame:
    """Per (keys, date of ``time``): ``<m>_max``, ``<m>_min``, ``<m>_mean``
    (and ``<m>_std``, sample deviation, if asked) over non-NULL values."""
    fns = {"max": F.max, "min": F.min, "mean": F.avg, "std": sample_std}
    aggs = [fns[s](m).alias(f"{m}_{s}") for m in measures for s in stats]
    return df.groupBy(*keys, F.to_date(F.col(time)).alias(day)).agg(*aggs)


def daily_clipped_stats(df: DataFrame, value: str, keys: Sequence[str], time: str = "datetime",
                        lo: float = CLIP_LOW, hi: float = CLIP_HIGH, day: str = "date") -> DataFrame:
    """Clip each hourly value to [lo, hi], then take daily max, min and mean
    as ``<value>_max_trunc`` etc. The day runs 01:00 to 24:00: a value
    stamped at midnight belongs to the day before. ``n_clipped`` counts
    values the clip changed."""
    v = clip(value, lo, hi)
    return (df.groupBy(*keys, price_day(time).alias(day))
            .agg(F.max(v).alias(f"{value}_max_trunc"),
                 F.min(v).alias(f"{value}_min_trunc"),
                 F.avg(v).alias(f"{value}_mean_trunc"),
                 F.count(F.when(clip_changed(value, lo, hi), 1)).cast("int").alias("n_clipped")))


def day_profile(df: DataFrame, value: str, keys: Sequence[str], day_col, hour_col,
                day: str = "date", prefix: str | None = None) -> DataFrame:
    """One row per (keys, day) with columns ``<prefix>_h0 .. _h23``.

    A pivot on the fixed hours 0..23, so Spark needs no pass to find them.
    """
    prefix = prefix or value
    d = F.col(day_col) if isinstance(day_col, str) else day_col
    h = F.col(hour_col) if isinstance(hour_col, str) else hour_col
    return (df.select(*keys, d.alias(day), h.alias("_hour"), F.col(value))
            .groupBy(*keys, day).pivot("_hour", list(range(24))).agg(F.first(value))
            .select(*keys, day, *[F.col(str(k)).cast("double").alias(f"{prefix}_h{k}") for k in range(24)]))
