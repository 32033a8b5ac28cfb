"""Running totals over groups of any size, in two levels."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bucket_bits(rows: int) -> int:
    """Bits that deal ``rows`` into about as many buckets as rows per bucket."""
    return max(1, math.ceil(math.log2(max(rows, 1)) / 2))


def high_bits(key: Column, bits: int) -> Column:
    """The top ``bits`` of a 64-bit hash: buckets in the hash's own order."""
    return F.shiftrightunsigned(key, 64 - bits)


def running_start(df: DataFrame, group: str, bucket: Column, order: list, value: Column, out: str) -> DataFrame:
    """Add ``out``: the total of ``value`` over the earlier rows of the group.

    ``bucket`` must rise with ``order``. Totals per bucket are added up first,
    then each bucket is summed on its own, so no task holds a whole group. Rows
    equal in ``order`` follow each other in any order. ``group`` must not be
    NULL. ``df`` is read twice and should be cheap to read, such as a written table.
    """
    kept = df.columns
    tagged = df.withColumns({"__bucket": bucket, "__value": value})
    earlier = Window.partitionBy(group).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (tagged.groupBy(group, "__bucket").agg(F.sum("__value").alias("__sum"))
               .select(group, "__bucket", F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias("__offset")))
    inside = Window.partitionBy(group, "__bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (tagged.join(offsets, [group, "__bucket"])
            .withColumn(out, F.col("__offset") + F.coalesce(F.sum("__value").over(inside), F.lit(0)))
            .select(*kept, out))
