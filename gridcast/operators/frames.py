"""Whole-frame helpers: column selection by name or span, per-station
series, period slices, merging and attaching series, null counts, constant
fills, currency conversion, quote and time parsing, and calendars.

These are the building blocks the jobs compose; each is lazy and built from
Spark's own operators.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions.scalar import parse_quote
from gridcast.operators import align, stations
from gridcast.operators.resample import daily_stats


#: Tasks for each core, so that series spread evenly over the cores.
TASKS_PER_CORE = 3


def deal_series(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows with each series in one task, the series spread over all cores.

    For short rows that are about to grow into many, such as a grid's first and
    last day. Adaptive execution counts their bytes before they grow and would
    put all of them into one task, so the number of tasks is given."""
    return df.repartition(TASKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism, *keys)


def select_columns(df: DataFrame, names: Sequence[str] | None = None, span: tuple[str, str] | None = None,
                   drop: Sequence[str] = ()) -> DataFrame:
    """Keep ``names`` and/or the inclusive run of columns from ``span[0]`` to
    ``span[1]`` (in the frame's column order), then drop ``drop``."""
    cols = list(names or [])
    if span is not None:
        first, last = df.columns.index(span[0]), df.columns.index(span[1])
        if last < first:
            raise ValueError(f"span {span} runs backwards")
        cols += [c for c in df.columns[first:last + 1] if c not in cols]
    if not cols:
        cols = list(df.columns)
    return df.select(*[c for c in cols if c not in set(drop)])


def station_series(df: DataFrame, station: str, measures: Sequence[str], station_col: str = "area",
                   keep: Sequence[str] = ("datetime",)) -> DataFrame:
    """One station's rows, its id dropped and measures renamed
    ``<station>_<measure>``."""
    return (df.where(F.col(station_col) == F.lit(station))
            .select(*keep, *[F.col(m).alias(f"{station}_{m}") for m in measures]))


def slice_period(df: DataFrame, time: str, start=None, end=None) -> DataFrame:
    """Rows with ``start <= time <= end``; either end may be left open."""
    out = df
    if start is not None:
        out = out.where(F.col(time) >= F.lit(start))
    if end is not None:
        out = out.where(F.col(time) <= F.lit(end))
    return out


def merge_series(frames: Sequence[DataFrame], keys: Sequence[str], time: str) -> DataFrame:
    """Full outer merge of several series on (keys, time). A value column
    may appear in only one frame; a duplicated (keys, time) multiplies rows,
    as an outer merge does. For many sparse series of one long table, a
    pivot (one shuffle) is cheaper than this chain of joins."""
    on = [*keys, time]
    seen: set[str] = set()
    for f in frames:
        values = set(f.columns) - set(on)
        clash = values & seen
        if clash:
            raise ValueError(f"columns in more than one frame: {sorted(clash)}")
        seen |= values
    return reduce(lambda a, b: a.join(b, on, "full"), frames)


def attach_columns(left: DataFrame, right: DataFrame, cols: Sequence[str], keys: Sequence[str],
                   time: str) -> DataFrame:
    """Every row of ``left`` with ``cols`` taken from ``right`` at the same
    (keys, time); a column of the same name in ``left`` is replaced.
    ``right`` should hold one row per (keys, time)."""
    on = [*keys, time]
    return left.drop(*cols).join(right.select(*on, *cols), on, "left")


def null_counts(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Per group, ``n_rows`` and the number of NULLs in each column (one
    aggregate; NaN counts as a value)."""
    aggs = [F.count(F.lit(1)).alias("n_rows")] + [F.count_if(F.col(c).isNull()).alias(c) for c in cols]
    return df.groupBy(*keys).agg(*aggs)


def fill_constant(df: DataFrame, values: dict[str, float]) -> DataFrame:
    """NULL and NaN in each named column become its constant."""
    return df.withColumns({c: F.coalesce(F.nanvl(F.col(c), F.lit(None).cast("double")), F.lit(v))
                           for c, v in values.items()})


def convert_currency(df: DataFrame, cols: Sequence[str], rate: str, suffix: str = "") -> DataFrame:
    """``col * rate`` for each column, at the same row's rate; NULL on
    either side gives NULL. With a suffix the results are new columns."""
    return df.withColumns({f"{c}{suffix}": F.col(c) * F.col(rate) for c in cols})


def parse_quotes(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Quote texts to numbers (thousands separators dropped); text that is
    not a number becomes NULL."""
    return df.withColumns({c: parse_quote(c) for c in cols})


def parse_time(df: DataFrame, col: str, fmt: str | None = None, as_date: bool = False) -> DataFrame:
    """Text to a naive timestamp (or a date). Text that does not parse is an
    error, as Spark raises it under ANSI mode."""
    c = F.col(col)
    if as_date:
        return df.withColumn(col, F.to_date(c, fmt) if fmt else F.to_date(c))
    return df.withColumn(col, F.to_timestamp_ntz(c, F.lit(fmt)) if fmt else F.to_timestamp_ntz(c))


def time_spine(bounds: DataFrame, keys: Sequence[str], start: str, end: str, step: str = "day",
               name: str | None = None) -> DataFrame:
    """Every step from ``start`` to ``end`` (both included) per row of
    ``bounds``: days of a date range or hours of a timestamp range."""
    if step == "day":
        return align.daily_spine(bounds, keys, start, end, name or "date")
    if step == "hour":
        return align.hourly_spine(bounds, keys, start, end, name or "datetime")
    raise ValueError(f"unknown step {step!r}")


def distinct_stations(df: DataFrame, keys: Sequence[str] = ("grid_id",)) -> DataFrame:
    """Each group's distinct stations in order of first appearance (rank from 1)."""
    return stations.station_ranks(df, keys)


def daily_std(df: DataFrame, measures: Sequence[str], keys: Sequence[str], time: str = "datetime") -> DataFrame:
    """Per (keys, date): sample standard deviation ``<m>_std`` of each measure."""
    return daily_stats(df, measures, keys, time, stats=("std",))
