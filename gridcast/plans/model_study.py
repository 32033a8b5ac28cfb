"""Studies of the forecasting ensembles: how well they would have done from
past days, and which features their models rest on."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.operators import metrics
from gridcast.plans.daily import load_daily_inputs
from gridcast.plans.forecasting import SPECS, EnsembleSpec, build_model_table, ensemble_forecast
from gridcast.plans.scoring import TARGETS, last_dates, long_targets
from gridcast.session import run_name
from gridcast.sources.store import materialise
from gridcast.sources.tables import read_table

#: Days from the last target date back to the latest origin, days between
#: origins, and how many there are.
LAST_ORIGIN_DAYS, ORIGIN_STEP_DAYS, N_ORIGINS = 34, 28, 3


# ---- backtests ----

def until(df: DataFrame, origins: DataFrame, day: str) -> DataFrame:
    """Rows of every grid whose ``day`` is not after its origin."""
    return df.join(origins, "grid_id").where(F.to_date(day) <= F.col("origin")).select(*df.columns)


def forecasts_from(spark: SparkSession, data_dir: str, origins: DataFrame, specs: Sequence[EnsembleSpec], job: str,
                   inputs: tuple[DataFrame, DataFrame, DataFrame, DataFrame] | None = None,
                   parallelism: int | None = None) -> DataFrame:
    """Forecasts as each grid would have had them on its ``origin``: (grid_id,
    target, origin, date, p).

    The raw targets, reports and prices (``inputs``, with quotes last) are cut
    before anything is derived, so nothing dated later enters features, fills,
    weights, folds or losses. Quotes are attached to days up to the origin. A
    horizon for which a grid has fewer samples than there are folds is left out.
    """
    targets, obs, prices, quotes = inputs or (*load_daily_inputs(spark, data_dir), read_table(spark, data_dir, "market_quotes"))
    known = until(targets, origins, "date").join(origins.withColumnRenamed("origin", "date"), ["grid_id", "date"], "full")
    table = build_model_table(spark, known.select(*targets.columns), until(obs, origins, "datetime"),
                              until(prices, origins, "trade_date"), quotes, job)
    days = table.groupBy("grid_id").agg(F.count("*").alias("n"))
    parts = []
    for spec in specs:
        depth = max(d for _, d in spec.window)
        made = ensemble_forecast(spark, data_dir, spec, f"{job}/{spec.target}", parallelism, table=table)
        enough = F.least(F.col("n") - F.col("horizon") - depth, F.lit(spec.recent)) >= spec.folds
        parts.append(made.join(days, "grid_id").where(enough).join(origins, "grid_id").select(
            "grid_id", F.lit(spec.target).alias("target"), "origin", F.col("target_date").alias("date"), F.col("prediction").alias("p")))
    return materialise(spark, reduce(DataFrame.unionByName, parts), job, "forecasts")


def score_forecasts(forecasts: DataFrame, targets: DataFrame, weights: DataFrame, origins: DataFrame) -> DataFrame:
    """RMSSE of every grid, target and origin, scaled by the history up to the
    origin, and the weighted sum over a grid's targets."""
    keys = ["grid_id", "target", "origin"]
    truth = long_targets(targets)
    wanted = origins.select("grid_id", "origin", F.explode(F.array(*map(F.lit, TARGETS))).alias("target"))
    history = wanted.join(truth, ["grid_id", "target"]).where("date <= origin")
    pairs = wanted.join(forecasts.join(truth, ["grid_id", "target", "date"]), keys, "left")
    each = metrics.rmsse(pairs, metrics.one_step_scale(history, keys), keys)
    by_origin = weights.select("grid_id", "target", "weight").join(origins, "grid_id")
    total = metrics.weighted_rmsse(each, by_origin, ["grid_id", "origin"], len(TARGETS))
    return each.join(total, ["grid_id", "origin"]).select(*keys, "n", "mse", "scale", "rmsse", "wrmsse")


def rolling_origin_backtest(spark: SparkSession, data_dir: str, specs: Sequence[EnsembleSpec] = tuple(SPECS.values()),
                            n_origins: int = N_ORIGINS, parallelism: int | None = None) -> DataFrame:
    """Score ensembles from several past origins. Other ``specs`` are scored on
    the same origins, so configurations can be compared; the single forecasts
    are written beside the scores."""
    job = run_name("rolling_origin_backtest")
    targets, weights = read_table(spark, data_dir, "grid_targets"), read_table(spark, data_dir, "score_weights")
    scores = []
    for k in range(n_origins):
        origins = last_dates(targets).select("grid_id", F.date_sub("last_date", LAST_ORIGIN_DAYS + k * ORIGIN_STEP_DAYS).alias("origin"))
        made = forecasts_from(spark, data_dir, origins, specs, f"{job}/origin_{k}", parallelism=parallelism)
        scores.append(score_forecasts(made, targets, weights, origins))
    return materialise(spark, reduce(DataFrame.unionByName, scores), job, "scores")


# ---- feature importance ----

def split_shares(spark: SparkSession, models: str) -> DataFrame:
    """Share of every feature in the error reduction of every model saved as
    ``<models>/seed=s/horizon=h/fold=f``: (seed, horizon, fold, j, share).

    Reads the models' node tables with Spark. A split reduces the error by its
    gain times the weight of the rows that reach it."""
    nodes = spark.read.option("basePath", models).parquet(posixpath.join(models, "seed=*", "horizon=*", "fold=*", "data"))
    model = ["seed", "horizon", "fold"]
    splits = nodes.where("nodeData.leftChild >= 0").groupBy(*model, F.col("nodeData.split.featureIndex").alias("j")).agg(
        F.sum(F.col("nodeData.gain") * F.col("nodeData.impurityStats")[0]).alias("gain"))
    total = splits.groupBy(*model).agg(F.sum("gain").alias("total"))
    return splits.join(total, model).select(*model, "j", F.try_divide("gain", "total").alias("share"))


def feature_importance(spark: SparkSession, models: str, spec: EnsembleSpec) -> DataFrame:
    """Mean share of every window entry over the folds and seeds of an ensemble
    saved below ``models``: (target, horizon, feature, days_back, importance).
    Entries that no model splits on have 0."""
    entries = [F.struct(F.lit(c).alias("feature"), F.lit(back).alias("days_back"))
               for c, depth in spec.window for back in range(depth, -1, -1)]
    rows = (spark.createDataFrame([(h,) for h in spec.horizons], "horizon int")
            .select("horizon", F.posexplode(F.array(*entries)).alias("j", "entry")))
    n_models = len(spec.seeds) * spec.folds
    mean = split_shares(spark, models).groupBy("horizon", "j").agg((F.sum("share") / n_models).alias("importance"))
    return rows.join(mean, ["horizon", "j"], "left").select(
        F.lit(spec.target).alias("target"), "horizon", "entry.feature", "entry.days_back", F.coalesce("importance", F.lit(0.0)).alias("importance"))
