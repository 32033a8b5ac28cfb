"""As-of attachment: what was known of one table when a row of another came."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.session import run_name
from gridcast.sources.store import materialise


def attach_known(spark: SparkSession, left: DataFrame, right: DataFrame, keys: Sequence[str], left_time: str, right_time: str,
                 take: Sequence[str], prefer: Sequence[str] = (), within_hours: int | None = None) -> DataFrame:
    """Every row of ``left`` with the columns ``take`` of one row of ``right``.

    Of the rows with the same ``keys`` and ``right_time`` at or before
    ``left_time``, the one greatest by ``prefer`` counts, then by ``right_time``,
    then by ``take``. Without ``prefer`` that is the newest one. If it is older than
    ``within_hours``, or none was known, the columns are NULL. NULL keys and
    times match nothing.

    Both tables are put in one order by key and time and cut into ranges of even
    size. The best row so far is carried from range to range, so a key may have
    any number of rows and no calendar is needed.
    """
    best = F.struct(*prefer, F.col(right_time).alias("known_at"), F.struct(*take).alias("take"))
    row = F.struct(*left.columns)
    events = left.select(*keys, F.col(left_time).alias("_time"), F.lit(1).alias("_side"), row.alias("_row")).unionByName(
        right.dropna(subset=[*keys, right_time]).select(*keys, F.col(right_time).alias("_time"), F.lit(0).alias("_side"), best.alias("_best")),
        allowMissingColumns=True)
    ranged = events.repartitionByRange(*keys, "_time", "_side").withColumn("_range", F.spark_partition_id())
    # Written once, so that both uses see the same ranges.
    ranged = materialise(spark, ranged, run_name("attach_known"), "ranges")

    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranged.groupBy(*keys, "_range").agg(F.max("_best").alias("_best")).select(
        *keys, "_range", F.max("_best").over(earlier).alias("_carried"))
    so_far = F.max("_best").over(Window.partitionBy(*keys, "_range").orderBy("_time", "_side"))
    known = (ranged.join(carried, [*keys, "_range"], "left").withColumn("_known", F.greatest("_carried", so_far))
             .where("_side = 1 and _time is not null").select("_row", "_time", "_known"))
    untimed = ranged.where("_side = 1 and _time is null").select("_row")
    out = known.unionByName(untimed, allowMissingColumns=True)
    found = F.col("_known.take")
    if within_hours is not None:
        found = F.when(F.col("_known.known_at") >= F.timestamp_add("HOUR", F.lit(-within_hours), F.col("_time")), found)
    return out.select("_row", found.alias("_take")).select("_row.*", *[F.col(f"_take.{c}").alias(c) for c in take])
