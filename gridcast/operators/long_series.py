"""Windows and fills over series too long for one task.

A window over a series sorts the whole series in one task. Here time is cut
into buckets of equal length, and each bucket gets copies of the few rows
beyond its edges that its own rows look at, so a bucket is the unit of work.
Results equal those of one window. Series have one row per step, as the
spines in ``align`` make them; ``unit`` names the step (DAY or HOUR).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.operators import align

BUCKET = "_bucket"


def steps(time: str, unit: str = "DAY") -> Column:
    """Number of steps since 1970."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_diff(unit, epoch, F.col(time).cast("timestamp_ntz"))


def bucket_at(step: Column, size: int) -> Column:
    return F.floor(step / F.lit(size))


def in_buckets(df: DataFrame, keys: Sequence[str], time: str, size: int, before: int, after: int,
               build: Callable[[DataFrame, list[str]], DataFrame], unit: str = "DAY",
               origin: str | None = None) -> DataFrame:
    """``build(df, keys)`` with every series cut into buckets of ``size`` steps.

    A row of the result may depend on rows up to ``before`` steps earlier and
    ``after`` steps later. ``build`` gets the bucket as a further key, which it
    must keep; ``origin`` is its name for the time column, if it renames it.
    """
    at = steps(time, unit)
    copies = F.sequence(bucket_at(at - after, size), bucket_at(at + before, size))
    out = build(df.withColumn(BUCKET, F.explode(copies)), [*keys, BUCKET])
    return out.where(F.col(BUCKET) == bucket_at(steps(origin or time, unit), size)).drop(BUCKET)


def _carried(placed: DataFrame, cols: Sequence[str], keys: Sequence[str], time: str, ahead: bool) -> DataFrame:
    """Per bucket and column, the nearest row before the bucket (after it, if
    ``ahead``) that has a value: its time and that value, other columns NULL."""
    nearest = F.min if ahead else F.max
    ends = placed.groupBy(*keys, BUCKET).agg(*[
        nearest(F.when(F.col(c).isNotNull(), F.struct(F.col(time).alias("at"), F.col(c).alias("value")))).alias(f"_{c}")
        for c in cols])
    order = F.col(BUCKET).desc() if ahead else F.col(BUCKET)
    others = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    near = ends.withColumns({f"_{c}": F.last(f"_{c}", ignorenulls=True).over(others) for c in cols})
    types = {f.name: f.dataType for f in placed.schema}
    rows = [F.when(F.col(f"_{c}").isNotNull(), F.struct(
        F.col(f"_{c}.at").alias(time),
        *[(F.col(f"_{c}.value") if d == c else F.lit(None).cast(types[d])).alias(d) for d in cols])) for c in cols]
    return near.select(*keys, BUCKET, F.inline(F.array_compact(F.array(*rows))))


def _fill(df: DataFrame, cols: Sequence[str], keys: Sequence[str], time: str, size: int, unit: str,
          sides: Sequence[bool], fill: Callable[[DataFrame, list[str]], DataFrame]) -> DataFrame:
    placed = df.withColumn(BUCKET, bucket_at(steps(time, unit), size))
    rows = placed.withColumn("_own", F.lit(True))
    for ahead in sides:
        carried = _carried(placed, cols, keys, time, ahead).withColumn("_own", F.lit(False))
        rows = rows.unionByName(carried, allowMissingColumns=True)
    return fill(rows, [*keys, BUCKET]).where("_own").select(*df.columns)


def fill_forward(df: DataFrame, cols: Sequence[str], keys: Sequence[str], time: str, size: int,
                 unit: str = "DAY") -> DataFrame:
    """A NULL takes the latest earlier value, from however many buckets before;
    leading NULLs stay."""
    return _fill(df, cols, keys, time, size, unit, [False],
                 lambda rows, by: align.fill_forward(rows, cols, by, time))


def fill_linear(df: DataFrame, cols: Sequence[str], keys: Sequence[str], time: str, size: int,
                unit: str = "DAY") -> DataFrame:
    """Straight-line interpolation between the nearest known values, which may
    lie in other buckets. Leading NULLs stay, trailing ones repeat the last value."""
    return _fill(df, cols, keys, time, size, unit, [False, True],
                 lambda rows, by: align.fill_linear(rows.withColumn("_step", steps(time, unit)), cols, by, time, "_step"))
