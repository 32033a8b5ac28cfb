"""Calendars and order-dependent fills: spines, outer alignment, one-step,
forward and linear fills, restamping, circular shifts and row trims.

Every window here is partitioned by the series keys and ordered by time, so
a series is the unit of work; a series is bounded by its time span (one row
per hour or day), not by the size of the raw input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _w(keys: Sequence[str], order) -> Window:
    order = [order] if isinstance(order, (str, Column)) else list(order)
    return Window.partitionBy(*keys).orderBy(*order) if keys else Window.orderBy(*order)


def daily_spine(bounds: DataFrame, keys: Sequence[str], start: str, end: str,
                name: str = "date") -> DataFrame:
    """Every date from ``start`` to ``end`` (both included) per row of ``bounds``."""
    return bounds.select(*keys, F.explode(F.sequence(F.col(start), F.col(end))).alias(name))


def hourly_spine(bounds: DataFrame, keys: Sequence[str], start: str, end: str,
                 name: str = "datetime") -> DataFrame:
    """Every hour from ``start`` to ``end`` (timestamps, both included) per row.

    Days are expanded first and hours second, so no array holds more than
    one series' days or one day's 24 hours.
    """
    days = bounds.select(
        *keys, F.col(start).alias("_s"), F.col(end).alias("_e"),
        F.explode(F.sequence(F.to_date(F.col(start)), F.to_date(F.col(end)))).alias("_d"))
    hours = days.select(*keys, "_s", "_e", "_d", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("_h"))
    ts = F.timestamp_add("HOUR", F.col("_h"), F.col("_d").cast("timestamp_ntz"))
    return (hours.select(*keys, "_s", "_e", ts.alias(name))
            .where((F.col(name) >= F.col("_s")) & (F.col(name) <= F.col("_e")))
            .drop("_s", "_e"))


def align_to_spine(spine: DataFrame, df: DataFrame, keys: Sequence[str], time: str,
                   keep_outside: bool = True) -> DataFrame:
    """Outer alignment: every spine step appears, missing steps become NULL
    rows; rows of ``df`` outside the spine are kept unless ``keep_outside``
    is False."""
    how = "full" if keep_outside else "left"
    return spine.join(df, [*keys, time], how)


def fill_next(df: DataFrame, cols: Sequence[str], keys: Sequence[str], time: str,
              flag: dict[str, str] | None = None) -> DataFrame:
    """A NULL takes the next step's value as it was before filling (one step
    only): in a run of NULLs only the last is filled; the last step stays."""
    w = _w(keys, time)
    out = df
    for c in cols:
        filled = F.coalesce(F.col(c), F.lead(F.col(c)).over(w))
        if flag and c in flag:
            out = out.withColumn(flag[c], F.col(c).isNull() & filled.isNotNull())
        out = out.withColumn(c, filled)
    return out


def fill_forward(df: DataFrame, cols: Sequence[str], keys: Sequence[str], time: str) -> DataFrame:
    """A NULL takes the latest earlier non-NULL value; leading NULLs stay."""
    w = _w(keys, time).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumns({c: F.last(F.col(c), ignorenulls=True).over(w) for c in cols})


def fill_linear(df: DataFrame, cols: Sequence[str], keys: Sequence[str], time: str,
                position: str | None = None, flag: dict[str, str] | None = None) -> DataFrame:
    """Straight-line interpolation by position between the nearest known
    values. Leading NULLs stay NULL; trailing NULLs repeat the last value.

    ``position`` is a numeric column (for a dense spine, the step number);
    by default the row number in time order. The next known value is found
    by looking backwards in descending order, which keeps both frames
    running (a frame ending at the partition end would be quadratic).
    """
    out = df
    pos = position
    if pos is None:
        pos = "_pos"
        out = out.withColumn(pos, F.row_number().over(_w(keys, time)).cast("double"))
    back = _w(keys, F.col(time).asc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ahead = _w(keys, F.col(time).desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for c in cols:
        known_p = F.when(F.col(c).isNotNull(), F.col(pos).cast("double"))
        out = out.withColumns({
            "_pv": F.last(F.col(c), ignorenulls=True).over(back),
            "_pp": F.last(known_p, ignorenulls=True).over(back),
            "_nv": F.last(F.col(c), ignorenulls=True).over(ahead),
            "_np": F.last(known_p, ignorenulls=True).over(ahead),
        })
        p = F.col(pos).cast("double")
        # Known rows divide by zero here; Spark may evaluate this before the choice below.
        interp = F.col("_pv") + F.try_divide((F.col("_nv") - F.col("_pv")) * (p - F.col("_pp")), F.col("_np") - F.col("_pp"))
        value = (F.when(F.col(c).isNotNull(), F.col(c))
                 .when(F.col("_pv").isNull(), F.lit(None).cast("double"))
                 .when(F.col("_nv").isNull(), F.col("_pv"))
                 .otherwise(interp))
        if flag and c in flag:
            out = out.withColumn(flag[c], F.col(c).isNull() & value.isNotNull())
        out = out.withColumn(c, value).drop("_pv", "_pp", "_nv", "_np")
    return out.drop("_pos") if position is None else out


def restamp(df: DataFrame, keys: Sequence[str], order: str, start, step_hours: int = 1,
            name: str = "datetime") -> DataFrame:
    """Row i (from 1, in ``order``) gets ``start + i * step``, whatever stamp it had."""
    i = F.row_number().over(_w(keys, order))
    start_col = F.lit(start).cast("timestamp_ntz") if not isinstance(start, Column) else start
    return df.withColumn(name, F.timestamp_add("HOUR", i * F.lit(step_hours), start_col))


def positions(df: DataFrame, keys: Sequence[str], order, name: str = "pos",
              descending: bool = False) -> DataFrame:
    """0-based position in ``order`` per series."""
    o = [order] if isinstance(order, (str, Column)) else list(order)
    o = [F.col(c) if isinstance(c, str) else c for c in o]
    if descending:
        o = [c.desc() for c in o]
    return df.withColumn(name, (F.row_number().over(_w(keys, o)) - 1).cast("int"))


def trim_rows(df: DataFrame, keys: Sequence[str], order, start: int, stop: int | None) -> DataFrame:
    """Keep 0-based positions in [start, stop) per series; a negative stop
    counts from the end (``stop=-2`` drops the last two rows)."""
    out = positions(df, keys, order, "_p")
    if stop is not None and stop < 0:
        n = F.count(F.lit(1)).over(Window.partitionBy(*keys)) if keys else F.count(F.lit(1)).over(Window.partitionBy())
        out = out.withColumn("_n", n)
        cond = (F.col("_p") >= start) & (F.col("_p") < F.col("_n") + F.lit(stop))
        return out.where(cond).drop("_p", "_n")
    cond = F.col("_p") >= start
    if stop is not None:
        cond = cond & (F.col("_p") < stop)
    return out.where(cond).drop("_p")


def chronological(df: DataFrame, keys: Sequence[str], order, name: str = "pos") -> DataFrame:
    """Reverse a newest-first feed and number it from 0: the greatest
    ``order`` value gets position 0."""
    return positions(df, keys, order, name, descending=True)


def circular_shift(df: DataFrame, value: str, k: int, keys: Sequence[str], time: str,
                   name: str = "shifted") -> DataFrame:
    """``shifted`` at position i is the value at position (i - k) mod n.

    An equi-join of the series with itself on the shifted position, so no
    series has to be gathered into one array.
    """
    pos = positions(df, keys, time, "_i")
    pos = pos.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    src = pos.select(*keys, F.col("_i").alias("_j"), F.col(value).alias(name))
    out = pos.withColumn("_j", F.pmod(F.col("_i") - F.lit(k), F.col("_n")).cast("int"))
    return out.join(src, [*keys, "_j"], "left").drop("_i", "_j", "_n")
