"""Boosted-tree forecasting.

Every model is trained on the samples of all series together (one
distributed fit per target, seed, horizon and fold); series with large
values do not dominate because each sample is weighted by 1 / scale of its
series, which makes the squared loss a mean squared *scaled* error.

Models stopped on the pooled loss of their validation samples grow side by
side (``fit_together``). Others are MLlib fits of their own, submitted from a
small thread pool, whose jobs Spark interleaves.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

import numpy as np
from pyspark import SparkContext
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.operators.boosting import Ensemble, Fit, as_mllib, grow

# LightGBM-style trial settings and how they map onto MLlib's GBTRegressor.
SUPPORTED_PARAMS = {"learning_rate", "max_depth", "max_bin", "colsample_bynode", "objective",
                    "num_leaves", "seed"}
LOSS_OF_OBJECTIVE = {"regression": "squared", "l2": "squared", "mse": "squared",
                     "regression_l1": "absolute", "l1": "absolute", "mae": "absolute"}
MAX_DEPTH_LIMIT = 30
# Memory for the split histograms of one fit (MLlib splits a tree level
# into several passes when it needs more).
HISTOGRAM_MB = 128


@dataclass(frozen=True)
class BoostParams:
    """Settings of one boosted-tree fit."""
    step_size: float = 0.1
    max_depth: int = 5
    max_bins: int = 32
    feature_subset: str = "all"
    loss: str = "squared"
    max_rounds: int = 1000
    patience: int = 5
    seed: int = 0
    exact_patience: bool = True

    def with_seed(self, seed: int) -> "BoostParams":
        return replace(self, seed=seed)


def params_from_trial(settings: dict[str, str] | None, base: BoostParams = BoostParams()) -> BoostParams:
    """Map saved trial settings (text values) onto ``BoostParams``.

    Unknown settings raise, so a trial is never fitted with silently
    different meaning, and so does a depth above MLlib's limit. MLlib grows
    trees level by level, so ``num_leaves`` bounds the depth: that many leaves
    need ceil(log2(num_leaves)) levels. A depth of 0 or less means no bound.
    """
    if not settings:
        return base
    unknown = set(settings) - SUPPORTED_PARAMS
    if unknown:
        raise ValueError(f"unsupported learner settings: {sorted(unknown)}")
    out = base
    if "learning_rate" in settings:
        out = replace(out, step_size=float(settings["learning_rate"]))
    if "max_depth" in settings:
        d = int(float(settings["max_depth"]))
        if d > MAX_DEPTH_LIMIT:
            raise ValueError(f"max_depth {d} is above the learner's limit of {MAX_DEPTH_LIMIT}")
        out = replace(out, max_depth=MAX_DEPTH_LIMIT if d <= 0 else d)
    if "num_leaves" in settings:
        levels = math.ceil(math.log2(max(2, int(float(settings["num_leaves"])))))
        out = replace(out, max_depth=min(out.max_depth, levels))
    if "max_bin" in settings:
        out = replace(out, max_bins=max(2, int(float(settings["max_bin"]))))
    if "colsample_bynode" in settings:
        frac = float(settings["colsample_bynode"])
        out = replace(out, feature_subset="all" if frac >= 1.0 else repr(max(frac, 1e-6)))
    if "objective" in settings:
        obj = settings["objective"].strip().lower()
        if obj not in LOSS_OF_OBJECTIVE:
            raise ValueError(f"unsupported objective: {obj}")
        out = replace(out, loss=LOSS_OF_OBJECTIVE[obj])
    if "seed" in settings:
        out = replace(out, seed=int(float(settings["seed"])))
    return out


def vectorise(df: DataFrame, features: str = "features", name: str = "vec") -> DataFrame:
    """``array<double>`` to an MLlib vector; a NULL entry becomes 0.0."""
    filled = F.transform(F.col(features), lambda x: F.coalesce(x, F.lit(0.0)))
    return df.withColumn(name, array_to_vector(filled))


def _regressor(p: BoostParams, rounds: int, weight_col: str | None, validation_col: str | None) -> GBTRegressor:
    kw = dict(featuresCol="vec", labelCol="label", predictionCol="prediction", maxIter=rounds,
              stepSize=p.step_size, maxDepth=p.max_depth, maxBins=p.max_bins,
              featureSubsetStrategy=p.feature_subset, lossType=p.loss, seed=p.seed, cacheNodeIds=False,
              maxMemoryInMB=HISTOGRAM_MB)
    if weight_col:
        kw["weightCol"] = weight_col
    if validation_col:
        kw["validationIndicatorCol"] = validation_col
        kw["validationTol"] = 0.0
    return GBTRegressor(**kw)


def patience_stop(curve: Sequence[float], patience: int) -> tuple[int, int]:
    """(s, r): s = the first round that is ``patience`` rounds past the
    lowest loss so far (else the last round); r = the round of lowest loss
    among rounds 1..s, the earlier on ties. Rounds count from 1."""
    best, best_round, stop = math.inf, 0, len(curve)
    for i, loss in enumerate(curve, start=1):
        if loss < best:
            best, best_round = loss, i
        elif i - best_round >= patience:
            stop = i
            break
    window = curve[:stop]
    r = min(range(len(window)), key=lambda i: (window[i], i)) + 1
    return stop, r


@dataclass
class FitResult:
    """A fitted ensemble and the number of its leading trees to use.

    ``n_trees`` is the best round; ``model`` may hold more trees (grown to
    see that later rounds did not help). ``curve`` is the weighted mean
    validation loss after every round of ``model``.
    """
    model: GBTRegressionModel | Ensemble
    n_trees: int
    curve: list[float] | None = None


#: Aggregates one series' (label, prediction, weight) to its error, lower being better.
Metric = Callable[[Column, Column, Column], Column]


def series_rmsse(label: Column, prediction: Column, weight: Column) -> Column:
    """Root mean squared scaled error of a series whose weight is 1 / scale."""
    return F.sqrt(F.avg(weight * (label - prediction) * (label - prediction)))


def initial_rounds(params: BoostParams) -> int:
    """Rounds grown first: enough to see ``patience`` rounds past an early
    best round; grown further (doubling) only when the curve still improves."""
    return min(max(8, 2 * params.patience + 2), params.max_rounds)


def fit_together(samples: DataFrame, fits: Sequence[Fit]) -> list[FitResult | None]:
    """Fit boosted trees for every one of ``fits`` on ``samples`` (frame, fold,
    vec, label, weight), each stopped with true patience on its own fold. All of
    them grow at once, round by round, and none grows further than its patience
    asks for. ``None`` for a fit without training or validation samples."""
    grown = grow(samples, fits, lambda fit, curve: np.isnan(curve[-1]) or len(curve) - patience_stop(curve, fit.params.patience)[1] >= fit.params.patience)
    return [FitResult(e, patience_stop(e.curve(), f.params.patience)[1], e.curve()) if e.trees and e.valid[0][3] else None
            for e, f in zip(grown, fits, strict=True)]


def fit_boosted(train: DataFrame, valid: DataFrame | None, params: BoostParams,
                weight_col: str | None = "weight", first_rounds: int | None = None,
                metric: Metric | None = None, series: Sequence[str] = ()) -> FitResult:
    """Fit boosted trees on ``train``, stopped on ``valid``.

    With ``exact_patience`` (the default) fitting stops once the validation
    curve shows ``patience`` rounds without a new lowest loss, and the model
    keeps its trees up to the best round. Without it, MLlib's own rule stops at
    the first round that does not improve validation loss.

    With a ``metric``, patience follows its mean over the ``series`` of
    ``valid`` instead of the pooled loss that the trees minimise. The curve is
    then read from a finished fit, which is repeated with twice the rounds while
    it still improves. ``first_rounds`` is a guess at the rounds needed, which
    saves refits; it changes no result.
    """
    if valid is None:
        model = _regressor(params, params.max_rounds, weight_col, None).fit(train)
        return FitResult(model, model.getNumTrees)
    if not params.exact_patience:
        both = train.withColumn("_is_valid", F.lit(False)).unionByName(valid.withColumn("_is_valid", F.lit(True)))
        model = _regressor(params, params.max_rounds, weight_col, "_is_valid").fit(both)
        return FitResult(model, model.getNumTrees)
    if metric is None:
        weight = F.col(weight_col) if weight_col else F.lit(1.0)
        parts = [df.select(F.lit(0).alias("frame"), F.lit(fold).alias("fold"), "vec", "label", weight.alias("weight"))
                 for fold, df in enumerate((train, valid))]
        fit = fit_together(parts[0].unionByName(parts[1]), [Fit(0, 1, params)])[0]
        if fit is None:
            raise ValueError("no samples to train on or to stop on")
        return fit
    rounds = min(max(first_rounds or initial_rounds(params), params.patience + 1), params.max_rounds)
    while True:
        model = _regressor(params, rounds, weight_col, None).fit(train)
        curve = series_curve(model, valid, series, metric)
        stop, best = patience_stop(curve, params.patience)
        if stop - best >= params.patience or rounds >= params.max_rounds:
            return FitResult(model, best)
        rounds = min(rounds * 2, params.max_rounds)


def cut_model(fit: FitResult) -> GBTRegressionModel:
    """The fitted model with its first ``fit.n_trees`` trees only."""
    model = fit.model
    if isinstance(model, Ensemble):
        return as_mllib(model, fit.n_trees)
    if fit.n_trees >= model.getNumTrees:
        return model
    jvm = SparkContext._active_spark_context._jvm
    gateway = SparkContext._active_spark_context._gateway
    trees = gateway.new_array(jvm.org.apache.spark.ml.regression.DecisionTreeRegressionModel, fit.n_trees)
    weights = gateway.new_array(gateway.jvm.double, fit.n_trees)
    for i, tree in enumerate(model._java_obj.trees()[:fit.n_trees]):
        trees[i], weights[i] = tree, float(model.treeWeights[i])
    cut = GBTRegressionModel(jvm.org.apache.spark.ml.regression.GBTRegressionModel(f"{model.uid}_cut", trees, weights))
    return cut.setFeaturesCol("vec").setPredictionCol("prediction")


def predict(fit: FitResult, df: DataFrame) -> DataFrame:
    """Add ``prediction`` of the first ``fit.n_trees`` trees, from ``vec``."""
    return cut_model(fit).transform(df.drop("prediction"))


def save_fit(fit: FitResult, path: str) -> None:
    """Save the model, cut to the trees in use, under ``path``."""
    cut_model(fit).write().overwrite().save(path)


def load_fit(path: str) -> FitResult:
    model = GBTRegressionModel.load(path)
    return FitResult(model, model.getNumTrees)


def validation_curve(model: GBTRegressionModel, df: DataFrame, loss: str = "squared") -> list[float]:
    """Weighted mean loss of every prefix of the ensemble (round 1..n)."""
    return list(model.evaluateEachIteration(df, loss))


def round_predictions(model: GBTRegressionModel, df: DataFrame, name: str = "by_round") -> DataFrame:
    """Add what the ensemble predicts after each of its rounds, as an array.

    Rows are read once: the model says which leaf a row reaches in every tree,
    and the leaves' values, read from the trees' description, are added up.
    """
    leaves = [np.array(re.findall(r"Predict: (\S+)", tree.toDebugString), dtype=float) for tree in model.trees]
    values = F.lit(np.concatenate([w * v for w, v in zip(model.treeWeights, leaves)]))
    starts = F.lit(np.cumsum([0, *map(len, leaves[:-1])], dtype="int32"))
    out = model.transform(df.drop("prediction"), {model.leafCol: "_leaf"}).drop("prediction")
    parts = F.transform(vector_to_array("_leaf"), lambda leaf, i: F.get(values, F.get(starts, i) + leaf.cast("int")))
    sums = F.aggregate(parts, F.array(F.lit(0.0)), lambda sums, x: F.concat(sums, F.array(F.element_at(sums, -1) + x)))
    return out.withColumn(name, F.slice(sums, 2, len(leaves))).drop("_leaf")


def series_curve(model: GBTRegressionModel, df: DataFrame, series: Sequence[str], metric: Metric) -> list[float]:
    """Mean over the series of ``metric``, after every round (one number a round)."""
    rounds = round_predictions(model, df).select(*series, "label", "weight", F.posexplode("by_round").alias("round", "p"))
    each = rounds.groupBy(*series, "round").agg(metric(F.col("label"), F.col("p"), F.col("weight")).alias("error"))
    return [r["error"] for r in each.groupBy("round").agg(F.avg("error").alias("error")).orderBy("round").collect()]


def weight_factor(df: DataFrame, weight_col: str = "weight") -> float:
    """Mean weight of a sample set; MLlib's weighted mean loss times this is
    the plain mean of weight * loss (one small aggregate reaches the driver)."""
    return float(df.agg(F.avg(weight_col)).first()[0] or 1.0)


def scaled_loss(curve: list[float], rounds: int, mean_weight: float) -> float:
    """Root of the mean of weight * squared error after ``rounds`` trees:
    the RMSSE pooled over series when the weight is 1 / scale."""
    return math.sqrt(max(curve[rounds - 1], 0.0) * mean_weight)


def known_losses(fit: FitResult) -> tuple[float, float]:
    """(train_loss, valid_loss) at the kept round of a fit that grew with others."""
    return tuple(fit.model.scaled(sums)[fit.n_trees - 1] for sums in (fit.model.train, fit.model.valid))


def fit_losses(fit: FitResult, train: DataFrame, valid: DataFrame, weight_col: str = "weight",
               loss: str = "squared") -> tuple[float, float]:
    """(train_loss, valid_loss) at the kept round, from the per-round curves."""
    if isinstance(fit.model, Ensemble):
        return known_losses(fit)
    valid_curve = fit.curve or validation_curve(fit.model, valid, loss)
    train_curve = validation_curve(fit.model, train, loss)
    return (scaled_loss(train_curve, fit.n_trees, weight_factor(train, weight_col)),
            scaled_loss(valid_curve, fit.n_trees, weight_factor(valid, weight_col)))


FIT_PARALLELISM_CONF = "spark.gridcast.fitParallelism"


def fit_parallelism(spark, requested: int | None = None) -> int:
    """How many fits to run at once: ``requested``, else the session setting
    ``spark.gridcast.fitParallelism``, else 8. On a single machine all of them
    share the driver's memory, about half a GB each."""
    return requested or int(spark.conf.get(FIT_PARALLELISM_CONF, "8"))


def run_parallel(tasks: Iterable[Callable[[], object]], parallelism: int = 8) -> list:
    """Run independent fits concurrently; Spark schedules their jobs side by side."""
    tasks = list(tasks)
    if parallelism <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return list(pool.map(lambda t: t(), tasks))


def trial_settings(trials: DataFrame, ranks: Sequence[int]) -> dict[tuple[str, int], dict[str, str]]:
    """Settings of the trials at ``ranks`` (0 = best) of every study, keyed
    by (study, rank). One ranked query; only those trials reach the driver
    (at most ``len(ranks)`` per study)."""
    from gridcast.operators.ensemble import rank_trials
    rows = (rank_trials(trials).where(F.col("trial_rank").isin(list(ranks)))
            .select("study", "trial_rank", "params").collect())
    return {(r["study"], r["trial_rank"]): dict(r["params"]) for r in rows}


def study_settings(chosen: dict[tuple[str, int], dict[str, str]], target: str, horizon: int | None,
                   rank: int) -> dict[str, str] | None:
    """Settings for a (target, horizon) from ``trial_settings``: the
    per-horizon study ``<target>_hNN`` if it has the rank, else the target's own
    study, else that of the nearest tuned horizon, the lower of two; then the
    same with the best trial. ``None`` when the target has no study at all."""
    names = ([f"{target}_h{horizon:02d}"] if horizon is not None else []) + [target]
    tuned = {int(s.rsplit("_h", 1)[1]) for s, _ in chosen if s.rsplit("_h", 1)[0] == target and s.rsplit("_h", 1)[-1].isdigit()}
    names += [f"{target}_h{h:02d}" for h in sorted(tuned, key=lambda h: (abs(h - (horizon or 0)), h))]
    for r in (rank, 0):
        for name in names:
            if (name, r) in chosen:
                return chosen[(name, r)]
    return None
