"""Correlation studies: pairwise Pearson matrices, lagged correlation and
the raw cross-product lag search. All are aggregates over the series rows;
no pair of rows is ever materialised beyond the lag explode."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.scalar import pearson


def corr_matrix(df: DataFrame, cols: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair (a, b) of ``cols`` per series, each
    pair over the rows where both are non-NULL, with its pair count ``n``.

    Every row is stacked into one (a, b, x, y) row per unordered pair and the
    pairs are aggregated by key, which keeps the plan small however many columns
    there are. The mirror rows are added afterwards, so r(a, b) = r(b, a) holds
    exactly.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y"))
                                for i, a in enumerate(cols) for b in cols[i:]]))
    both = F.col("p.x").isNotNull() & F.col("p.y").isNotNull()
    found = (df.select(*keys, pairs.alias("p")).groupBy(*keys, F.col("p.a").alias("a"), F.col("p.b").alias("b"))
             .agg(pearson("p.x", "p.y").alias("r"), F.count(F.when(both, 1)).alias("n")))
    mirrored = F.when(F.col("a") == F.col("b"), F.array(F.struct("a", "b"))).otherwise(
        F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    return found.select(*keys, F.explode(mirrored).alias("p"), "r", "n").select(*keys, "p.a", "p.b", "r", "n")


def lagged_corr(df: DataFrame, xs: Sequence[str], y: str, lags: Sequence[int], keys: Sequence[str],
                time: str, name: str = "instrument") -> DataFrame:
    """Pearson r of ``y[t]`` with ``x[t - k]`` (k steps back in time order)
    per series, x and k; the first k steps have no partner."""
    w = Window.partitionBy(*keys).orderBy(time)
    shifted = df.select(*keys, time, y, *[F.lag(x, k).over(w).alias(f"{x}__{k}") for x in xs for k in lags])
    aggs = []
    for x in xs:
        for k in lags:
            c = f"{x}__{k}"
            both = F.col(c).isNotNull() & F.col(y).isNotNull()
            aggs += [pearson(c, y).alias(f"r_{c}"), F.count(F.when(both, 1)).alias(f"n_{c}")]
    wide = shifted.groupBy(*keys).agg(*aggs)
    entries = [f"'{x}', {k}, r_{x}__{k}, n_{x}__{k}" for x in xs for k in lags]
    return wide.selectExpr(*keys, f"stack({len(entries)}, {', '.join(entries)}) as ({name}, k, r, n)") \
        .withColumn("k", F.col("k").cast("int"))


def best_lag(df: DataFrame, xs: Sequence[str], y: str, max_lag: int, keys: Sequence[str],
             time: str, name: str = "instrument") -> DataFrame:
    """Per series and x, the lag k in [-max_lag, max_lag] maximising the raw
    sum of ``x[t - k] * y[t]`` (neither centred nor scaled), ties taking the
    largest k; NULL when no k has a pair.

    Each non-NULL y row is exploded over the 2 * max_lag + 1 lags and
    equi-joined with the x rows at date t - k, then summed per (series, x,
    k); the work is linear in rows times lags.
    """
    ys = (df.where(F.col(y).isNotNull())
          .select(*keys, F.col(time).alias("_t"), F.col(y).alias("_y"),
                  F.explode(F.sequence(F.lit(-max_lag), F.lit(max_lag))).alias("k"))
          .withColumn(time, F.date_sub(F.col("_t"), F.col("k"))))
    stack = ", ".join(f"'{x}', {x}" for x in xs)
    xl = (df.selectExpr(*keys, time, f"stack({len(xs)}, {stack}) as ({name}, _x)")
          .where(F.col("_x").isNotNull()))
    scores = (xl.join(ys, [*keys, time], "inner")
              .groupBy(*keys, name, "k")
              .agg(F.sum(F.col("_x") * F.col("_y")).alias("score")))
    best = scores.groupBy(*keys, name).agg(F.max(F.struct("score", "k")).alias("_b"))
    found = best.select(*keys, name, F.col("_b.k").cast("int").alias("best_lag"), F.col("_b.score").alias("score"))
    names = df.select(*keys).distinct().select(
        *keys, F.explode(F.array(*[F.lit(x) for x in xs])).alias(name))
    return names.join(found, [*keys, name], "left")
