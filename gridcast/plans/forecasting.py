"""Forecasting jobs: boosted-tree fits on the daily and market tables.

Model inputs are the daily table (targets, calendar, weather, clipped
prices) joined with the market table (quotes filled forward), on each
grid's dense daily calendar. Window features are taken from a
forward-filled copy of the columns (MLlib trees take no missing values);
labels stay as recorded and samples without a label are not trained on.

All fits for a job share one written sample table and grow side by side.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.operators import align, ensemble, features, splits
from gridcast.operators.boosting import Fit, predictions
from gridcast.operators.forecast import (BoostParams, FitResult, Metric, fit_boosted, fit_losses, fit_parallelism, fit_together,
                                         known_losses, params_from_trial, patience_stop, predict, run_parallel, save_fit,
                                         study_settings, trial_settings, vectorise)
from gridcast.operators.metrics import one_step_scale
from gridcast.plans.daily import build_daily_table, daily_table_frame, load_daily_inputs, targets_of
from gridcast.plans.market import INSTRUMENTS, build_market_table, parsed_quotes
from gridcast.plans.scoring import TARGETS, last_dates
from gridcast.plans.supervised import daily_spine_table
from gridcast.session import run_name, work_path
from gridcast.sources.sinks import write_partitioned
from gridcast.sources.store import materialise
from gridcast.sources.tables import read_table

KEYS = ["grid_id"]
HORIZONS = list(range(7, 35))
#: Numbers of the sample frames of one target, above any horizon.
FRAMES = 1000
CALENDAR = [("year", 0), ("month", 0), ("day", 0), ("dayofweek", 0)]
TEMPS = ["temp_min", "temp_max", "temp_mean"]
PRICES = ["smp_mean", "smp_min", "smp_max"]
FILLED = ["supply", *TEMPS, *PRICES, *INSTRUMENTS]
DRIVERS = ["supply", "temp_max", "temp_min", "temp_mean"]
FORECAST_SCHEMA = "grid_id bigint, horizon int, target_date date, prediction double"


def window_spec(cols: list[str], depth: int) -> list[tuple[str, int]]:
    """``cols[0]`` at ``depth``, the calendar parts at depth 0, then the rest."""
    return [(cols[0], depth), *CALENDAR, *[(c, depth) for c in cols[1:]]]


@dataclass(frozen=True)
class EnsembleSpec:
    """How one target is forecast: window columns and depth, samples kept,
    folds, seeds, patience and where the learner settings come from. With a
    ``metric``, patience follows its mean over the grids."""
    target: str
    window: list[tuple[str, int]]
    recent: int | None
    folds: int
    seeds: list[int]
    patience: int
    trial_rank: int | None = None
    fixed: dict[str, str] = field(default_factory=dict)
    horizons: list[int] = field(default_factory=lambda: list(HORIZONS))
    metric: Metric | None = None


SPECS = {
    "supply": EnsembleSpec("supply", window_spec(["supply", *TEMPS], 27), None, 10, [0, 2, 4, 5, 7, 9], 5,
                           trial_rank=19),
    "smp_mean": EnsembleSpec("smp_mean", window_spec(["supply", *TEMPS, *PRICES, *INSTRUMENTS], 1), 157, 5, [0], 5,
                             fixed={"learning_rate": "0.1"}),
    "smp_max": EnsembleSpec("smp_max", window_spec(["supply", *TEMPS, *PRICES], 27), None, 10, list(range(10)), 10,
                            trial_rank=0),
    "smp_min": EnsembleSpec("smp_min", window_spec(["supply", *TEMPS, *PRICES, *INSTRUMENTS], 2), 157, 5, [0], 5,
                            fixed={"learning_rate": "0.1"}),
}


# ---- inputs ----

def model_table(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    """The model table of the input tables in ``data_dir``."""
    return build_model_table(spark, *load_daily_inputs(spark, data_dir), read_table(spark, data_dir, "market_quotes"), job)


def build_model_table(spark: SparkSession, targets: DataFrame, obs: DataFrame, prices: DataFrame, quotes: DataFrame,
                      job: str) -> DataFrame:
    """Daily table with market quotes on each grid's dense daily calendar,
    written once per job (so every fit starts from files, not lineage)."""
    daily = daily_spine_table(build_daily_table(targets, obs, prices))
    market = build_market_table(parsed_quotes(quotes), targets)
    table = daily.join(market.select("grid_id", "date", *INSTRUMENTS), ["grid_id", "date"], "left")
    raw = table.select("grid_id", "date", *[F.col(c).alias(f"raw_{c}") for c in FILLED], *[c for c, _ in CALENDAR])
    filled = align.fill_forward(table.select("grid_id", "date", *FILLED), FILLED, KEYS, "date")
    out = raw.join(filled, ["grid_id", "date"], "inner")
    return materialise(spark, out, job, "model_table", partition_cols=None).cache()


def series_weights(table: DataFrame, target: str, held_out: int = 0) -> DataFrame:
    """Per grid, weight = 1 / one-step scale of the target over its history
    without the last ``held_out`` days. A flat or empty series has no scale and
    gets the median weight of the others."""
    hist = splits.descending_rank(table.select("grid_id", "date", F.col(f"raw_{target}").alias("y")), KEYS, "date")
    scale = one_step_scale(hist.where(F.col("r") > held_out).drop("r"), KEYS, "y", "date")
    known = scale.select("grid_id", F.try_divide(F.lit(1.0), F.when(F.col("scale") > 0, F.col("scale"))).alias("weight"))
    typical = known.agg(F.percentile_approx("weight", 0.5)).first()[0] or 1.0
    return table.select("grid_id").distinct().join(known, KEYS, "left").fillna({"weight": typical})


def samples_for(table: DataFrame, window, target: str, horizons: list[int]) -> DataFrame:
    """Supervised samples (features from filled columns, label as recorded).
    Those without a label take part in splits and are dropped afterwards."""
    df = table.withColumn("_label", F.col(f"raw_{target}"))
    return features.supervised_frame(df, window, "_label", horizons, KEYS, "date")


def with_weights(samples: DataFrame, weights: DataFrame) -> DataFrame:
    """Labelled samples with their series' weight and the feature vector. A
    sample from before a feature's first value is left out, not taken as 0. There
    is one weight for hundreds of wide samples, so the weights are sent to them:
    Spark takes an array for a few bytes and would send the samples instead."""
    complete = F.col("label").isNotNull() & ~F.exists("features", lambda x: x.isNull())
    return vectorise(samples.where(complete).join(F.broadcast(weights), KEYS))


def scoring_rows(table: DataFrame, window) -> DataFrame:
    return vectorise(features.latest_features(table, window, KEYS, "date"))


def _settings(spec: EnsembleSpec, chosen: dict, horizon: int) -> dict[str, str] | None:
    if spec.trial_rank is None:
        return dict(spec.fixed)
    return study_settings(chosen, spec.target, horizon, spec.trial_rank)


def horizon_frames(samples: DataFrame, horizons: list[int]) -> dict[int, DataFrame]:
    """One cached frame per horizon of a table written partitioned by
    horizon. Each reads only its horizon's files, so the fits of a horizon
    (every seed and fold) share one small cached frame instead of filtering
    a cache of all horizons in every job."""
    return {h: samples.where(F.col("horizon") == h).drop("horizon").cache() for h in horizons}


def finished_fits(spark: SparkSession, root: str, parts: list[str]) -> set[tuple]:
    """Partition values (one tuple per fit) already written below ``root``;
    empty when nothing is. At most one small row per fit reaches the driver."""
    from gridcast.streaming.batches import read_store
    written = read_store(spark, root)
    if written is None:
        return set()
    return {tuple(int(v) for v in r) for r in written.select(*parts).distinct().collect()}


def _write_one(df: DataFrame, root: str, **parts) -> None:
    path = posixpath.join(root, *[f"{k}={v}" for k, v in parts.items()])
    df.write.mode("overwrite").parquet(path)


def predict_each(spark: SparkSession, fits: dict[tuple, FitResult], names: list[str], scoring: DataFrame) -> DataFrame:
    """Rows of ``scoring`` with the ``prediction`` of every fit, whose key is
    given in the columns ``names``."""
    keys = spark.createDataFrame([(k, *key) for k, key in enumerate(fits)], ["_fit", *names])
    each = scoring.select("*", F.posexplode(predictions([(f.model, f.n_trees) for f in fits.values()])).alias("_fit", "prediction"))
    return each.join(F.broadcast(keys), "_fit").drop("_fit", "vec")


# ---- fold-bagged, seed-averaged ensembles ----

def ensemble_forecast(spark: SparkSession, data_dir: str, spec: EnsembleSpec, job: str | None = None,
                      parallelism: int | None = None, save_models: bool = False,
                      table: DataFrame | None = None) -> DataFrame:
    """Forecast ``spec.target`` for every horizon: per (seed, horizon, fold)
    one model trained on the other folds and stopped on its own, predicting
    from the latest window; the forecast is the mean over seeds of the mean
    over folds. Fold losses and their summary are written beside it. A horizon
    that leaves a fold without samples has no rows.

    Passing the ``job`` folder of an earlier, stopped run resumes it: the fits
    of a seed grow together and write their losses after their predictions, so
    fits whose loss is already written are not repeated."""
    job = job or run_name(f"ensemble_forecast_{spec.target}")
    table = table if table is not None else model_table(spark, data_dir, job)
    trials = read_table(spark, data_dir, "tuning_trials").dropDuplicates(["trial_id"])
    samples = samples_for(table, spec.window, spec.target, spec.horizons)
    if spec.recent:
        samples = splits.last_n(samples, spec.recent, ["grid_id", "horizon"]).drop("r")
    samples = splits.kfold_blocks(samples, spec.folds, ["grid_id", "horizon"])
    samples = with_weights(samples, series_weights(table, spec.target))
    samples = materialise(spark, samples.select("grid_id", "origin", "horizon", "fold", "vec", "label", "weight"),
                          job, "samples", partition_cols=["horizon"])
    folds_of = samples.groupBy("horizon").agg(F.count_distinct("fold").alias("n")).where(F.col("n") == spec.folds)
    trained = {r["horizon"] for r in folds_of.collect()}
    horizons = [h for h in spec.horizons if h in trained]
    if not horizons:
        return spark.createDataFrame([], FORECAST_SCHEMA)
    by_horizon = horizon_frames(samples, horizons) if spec.metric else {}
    shared = samples.withColumnRenamed("horizon", "frame").cache()
    scoring = scoring_rows(table, spec.window).select("grid_id", "origin", "vec").cache()
    pred_root, loss_root = work_path(spark, job, "predictions"), work_path(spark, job, "losses")
    model_root = work_path(spark, job, "models")
    chosen = trial_settings(trials, [spec.trial_rank, 0]) if spec.trial_rank is not None else {}
    settings = {h: _settings(spec, chosen, h) for h in horizons}

    rounds: dict[int, int] = {}  # grown last for a neighbouring fit

    def task(seed: int, h: int, fold: int):
        def run():
            params = params_from_trial(settings[h], BoostParams(patience=spec.patience)).with_seed(seed)
            rows = by_horizon[h]
            train, valid = rows.where(F.col("fold") != fold), rows.where(F.col("fold") == fold)
            fit = fit_boosted(train, valid, params, first_rounds=rounds.get(h) or rounds.get(h - 1),
                              metric=spec.metric, series=KEYS)
            rounds[h] = fit.n_trees + spec.patience
            pred = predict(fit, scoring).select(
                "grid_id", F.date_add("origin", h).alias("target_date"), "prediction")
            _write_one(pred, pred_root, seed=seed, horizon=h, fold=fold)
            train_loss, valid_loss = fit_losses(fit, train, valid, loss=params.loss)
            loss = spark.createDataFrame([(train_loss, valid_loss, fit.n_trees)],
                                         "train_loss double, valid_loss double, n_trees int")
            _write_one(loss, loss_root, seed=seed, horizon=h, fold=fold)
            if save_models:
                save_fit(fit, posixpath.join(model_root, f"seed={seed}", f"horizon={h}",
                                                                  f"fold={fold}"))
        return run

    def together(keys: list[tuple[int, int, int]]) -> None:
        params = {h: params_from_trial(settings[h], BoostParams(patience=spec.patience)) for h in horizons}
        found = fit_together(shared, [Fit(h, fold, params[h].with_seed(seed)) for seed, h, fold in keys])
        fits, parts = dict(zip(keys, found, strict=True)), ["seed", "horizon", "fold"]
        pred = predict_each(spark, fits, parts, scoring).select(
            "grid_id", F.date_add("origin", F.col("horizon").cast("int")).alias("target_date"), "prediction", *parts)
        write_partitioned(pred, pred_root, parts, replace_all=False)
        losses = spark.createDataFrame([(*known_losses(fit), fit.n_trees, *key) for key, fit in fits.items()],
                                       "train_loss double, valid_loss double, n_trees int, seed int, horizon int, fold int")
        write_partitioned(losses, loss_root, parts, replace_all=False)
        if save_models:
            run_parallel([lambda fit=fit, key=key: save_fit(fit, posixpath.join(model_root, *[f"{n}={v}" for n, v in zip(parts, key)]))
                          for key, fit in fits.items()], fit_parallelism(spark, parallelism))

    done = finished_fits(spark, loss_root, ["seed", "horizon", "fold"])
    for seed in spec.seeds:
        missing = [(seed, h, f) for h in horizons for f in range(spec.folds) if (seed, h, f) not in done]
        if spec.metric:
            run_parallel([task(*key) for key in missing], fit_parallelism(spark, parallelism))
        elif missing:
            together(missing)
    for frame in (scoring, shared, *by_horizon.values()):
        frame.unpersist()
    preds = spark.read.parquet(pred_root)
    forecast = ensemble.ensemble_mean(preds, ["grid_id", "horizon", "target_date"], ["fold", "seed"],
                                      sizes=[spec.folds, len(spec.seeds)])
    losses = spark.read.parquet(loss_root).withColumn("target", F.lit(spec.target)).select(
        "target", F.col("seed").cast("int"), F.col("horizon").cast("int"), F.col("fold").cast("int"),
        "train_loss", "valid_loss", "n_trees")
    materialise(spark, losses, job, "fold_losses")
    materialise(spark, ensemble.cv_loss_summary(losses, ["target"]), job, "cv_loss_summary")
    return forecast.select("grid_id", F.col("horizon").cast("int"), "target_date", "prediction")


def ensemble_forecast_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold-bagged, seed-averaged supply forecast, horizons 7 to 34."""
    return ensemble_forecast(spark, data_dir, SPECS["supply"])


def ensemble_forecast_smp_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold-bagged forecast of the daily mean price, horizons 7 to 34."""
    return ensemble_forecast(spark, data_dir, SPECS["smp_mean"])


def ensemble_forecast_smp_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold-bagged, seed-averaged forecast of the daily highest price."""
    return ensemble_forecast(spark, data_dir, SPECS["smp_max"])


def ensemble_forecast_smp_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold-bagged forecast of the daily lowest price."""
    return ensemble_forecast(spark, data_dir, SPECS["smp_min"])


def forecast_sheet(spark: SparkSession, data_dir: str, parallelism: int | None = None) -> DataFrame:
    """The filled forecast sheet: 28 days of actuals, then the four targets
    forecast 7 to 34 days ahead by their ensembles. Written as CSV with a
    header; fold losses and the trained models are kept."""
    job = run_name("forecast_sheet")
    table = model_table(spark, data_dir, job)
    parts = []
    for target, spec in SPECS.items():
        f = ensemble_forecast(spark, data_dir, spec, job=f"{job}/{target}", parallelism=parallelism,
                              save_models=True, table=table)
        parts.append(f.select("grid_id", F.col("target_date").alias("date"), F.lit(target).alias("target"),
                              "prediction"))
    forecasts = parts[0]
    for p in parts[1:]:
        forecasts = forecasts.unionByName(p)
    wide = forecasts.groupBy("grid_id", "date").pivot("target", TARGETS).agg(F.first("prediction"))
    targets = read_table(spark, data_dir, "grid_targets")
    template = read_table(spark, data_dir, "forecast_template").select("grid_id", "date").distinct() \
        .join(last_dates(targets), "grid_id", "left")
    actual = (template.where(F.col("date") <= F.col("last_date"))
              .join(targets_of(targets), ["grid_id", "date"], "left")
              .select("grid_id", "date", F.lit("actual").alias("kind"), *TARGETS))
    future = (template.where(~(F.col("date") <= F.col("last_date")) | F.col("last_date").isNull())
              .join(wide, ["grid_id", "date"], "left")
              .select("grid_id", "date", F.lit("forecast").alias("kind"), *TARGETS))
    sheet = ensemble.append_forecast(actual, future)
    sheet = materialise(spark, sheet, job, "sheet")
    sheet.orderBy("grid_id", "date").write.mode("overwrite").option("header", True).csv(
        work_path(spark, job, "sheet_csv"))
    return sheet


# ---- single fits ----

SUPPLY_WINDOW = window_spec(["supply", *TEMPS], 27)


def _holdout_samples(table: DataFrame, target: str, horizons: list[int], past: int = 27,
                     n_valid: int = 30) -> DataFrame:
    s = splits.holdout_split(samples_for(table, SUPPLY_WINDOW, target, horizons), n_valid, past, ["grid_id", "horizon"])
    return with_weights(s, series_weights(table, target, held_out=n_valid))


def fit_boosted_supply(spark: SparkSession, data_dir: str, horizon: int = 7, job: str | None = None,
                       max_rounds: int = 1000, patience: int = 5):
    """One supply model at one horizon on all grids, stopped with true
    patience on the holdout; returns (fit, train, valid)."""
    table = model_table(spark, data_dir, job or run_name("fit_boosted"))
    s = _holdout_samples(table, "supply", [horizon]).cache()
    train, valid = s.where(F.col("role") == "train"), s.where(F.col("role") == "valid")
    params = BoostParams(max_rounds=max_rounds, patience=patience)
    return fit_boosted(train, valid, params), train, valid


def fit_boosted_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the h = 7 supply model with patience 5; report its losses and save it."""
    fit, train, valid = fit_boosted_supply(spark, data_dir)
    save_fit(fit, work_path(spark, run_name("fit_boosted"), "model"))
    train_loss, valid_loss = fit_losses(fit, train, valid)
    return spark.createDataFrame(
        [("supply", 0, 7, 0, train_loss, valid_loss, fit.n_trees)],
        "target string, seed int, horizon int, fold int, train_loss double, valid_loss double, n_trees int")


def patience_round_choice(spark: SparkSession, data_dir: str, rounds: int = 1000, patience: int = 5) -> DataFrame:
    """The full validation curve of the h = 7 supply model, the round chosen
    with true patience marked; the model is refitted to that length."""
    job = run_name("patience_round_choice")
    table = model_table(spark, data_dir, job)
    s = _holdout_samples(table, "supply", [7]).cache()
    train, valid = s.where(F.col("role") == "train"), s.where(F.col("role") == "valid")
    params = BoostParams(max_rounds=rounds, patience=patience)
    grown = fit_boosted(train, valid, replace(params, patience=rounds)).model
    v, t = grown.scaled(grown.valid), grown.scaled(grown.train)
    _, best = patience_stop(v, patience)
    refit = fit_boosted(train, valid, replace(params, max_rounds=best, patience=best))
    save_fit(refit, work_path(spark, job, "model"))
    rows = [(i + 1, t[i], v[i], i + 1 == best) for i in range(len(v))]
    return spark.createDataFrame(rows, "round_no int, train_loss double, valid_loss double, chosen boolean")


def cv_bagged_fit(spark: SparkSession, data_dir: str, horizon: int = 7, k: int = 10) -> DataFrame:
    """Ten contiguous-fold models for supply at h = 7, each stopped on its own
    fold with patience 5; the forecast is the mean of the fold models (no
    refit). One row per (grid, fold) and one per grid with fold NULL."""
    job = run_name("cv_bagged_fit")
    table = model_table(spark, data_dir, job)
    s = samples_for(table, SUPPLY_WINDOW, "supply", [horizon])
    s = splits.kfold_blocks(s, k, ["grid_id", "horizon"])
    s = with_weights(s, series_weights(table, "supply"))
    s = materialise(spark, s.select("grid_id", "origin", "fold", "vec", "label", "weight"), job, "samples").cache()
    scoring = scoring_rows(table, SUPPLY_WINDOW).select("grid_id", "origin", "vec").cache()
    fits = fit_together(s.withColumn("frame", F.lit(horizon)), [Fit(horizon, fold, BoostParams(patience=5)) for fold in range(k)])
    made = predict_each(spark, {(fold,): fit for fold, fit in enumerate(fits) if fit}, ["fold"], scoring)
    preds = materialise(spark, made.select("grid_id", F.date_add("origin", horizon).alias("target_date"), "prediction",
                                           F.col("fold").cast("int").alias("fold")), job, "predictions")
    mean = ensemble.ensemble_mean(preds, ["grid_id", "target_date"], ["fold"], sizes=[k]).withColumn(
        "fold", F.lit(None).cast("int"))
    return preds.select("grid_id", "fold", "target_date", "prediction").unionByName(
        mean.select("grid_id", "fold", "target_date", "prediction"))


def direct_models(spark: SparkSession, data_dir: str, table: DataFrame, targets: list[str], job: str,
                  patience: int = 5, trial_rank: int | None = 0) -> DataFrame:
    """One model per (target, horizon) on the 28-day windows, trained on the
    holdout 'train' origins and stopped on the last 30 'valid' origins;
    each predicts from the latest window. Returns (grid_id, target,
    horizon, target_date, prediction, valid_mae) and writes the
    per-horizon validation losses. Every grid has a row per target and horizon;
    the prediction is NULL where the history is too short to train the horizon,
    or the grid's own too short for a window."""
    trials = read_table(spark, data_dir, "tuning_trials").dropDuplicates(["trial_id"])
    scoring = scoring_rows(table, SUPPLY_WINDOW).select("grid_id", "origin", "vec").cache()
    samples = []
    for i, target in enumerate(targets):
        s = _holdout_samples(table, target, HORIZONS).where(F.col("role") != "discard")
        written = materialise(spark, s.select("grid_id", "origin", "horizon", "role", "vec", "label", "weight"),
                              job, f"samples/target={target}", partition_cols=["horizon"])
        samples.append(written.select((F.lit(i * FRAMES) + F.col("horizon")).alias("frame"),
                                      (F.col("role") == "valid").cast("int").alias("fold"), "vec", "label", "weight"))
    chosen = trial_settings(trials, [trial_rank, 0]) if trial_rank is not None else {}
    keys = [(t, h) for t in targets for h in HORIZONS]
    params = [params_from_trial(study_settings(chosen, t, h, trial_rank) if trial_rank is not None else None,
                                BoostParams(patience=patience)) for t, h in keys]
    found = fit_together(reduce(DataFrame.unionByName, samples),
                         [Fit(targets.index(t) * FRAMES + h, 1, p) for (t, h), p in zip(keys, params)])
    fits = {key: fit for key, fit in zip(keys, found) if fit}
    ends = table.groupBy("grid_id").agg(F.max("date").alias("origin"))
    wanted = (ends.select("grid_id", "origin", F.explode(F.array(*map(F.lit, targets))).alias("target"))
              .select("*", F.explode(F.array(*map(F.lit, HORIZONS))).alias("horizon"))
              .select("grid_id", "target", "horizon", F.date_add("origin", F.col("horizon")).alias("target_date")))
    if not fits:
        missing = F.lit(None).cast("double")
        return wanted.select("*", missing.alias("prediction"), missing.alias("valid_mae"))
    preds = materialise(spark, predict_each(spark, fits, ["target", "horizon"], scoring), job, "predictions")
    maes = [(t, h, fit.model.mean_error(fit.n_trees), fit.n_trees) for (t, h), fit in fits.items()]
    losses = materialise(spark, spark.createDataFrame(maes, "target string, horizon int, valid_mae double, n_trees int"),
                         job, "validation_losses")
    return (wanted.join(preds.drop("origin"), ["grid_id", "target", "horizon"], "left")
            .join(losses.select("target", "horizon", "valid_mae"), ["target", "horizon"], "left")
            .select("grid_id", "target", "horizon", "target_date", "prediction", "valid_mae"))


def direct_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supply and the three daily temperatures, each horizon 7..34 by its own model."""
    job = run_name("direct_forecast")
    return direct_models(spark, data_dir, model_table(spark, data_dir, job), DRIVERS, job, patience=10)


def single_model_all_horizons(spark: SparkSession, data_dir: str) -> DataFrame:
    """One supply model for all horizons with the horizon as a feature,
    weighted by 1 / scale per grid, stopped on the holdout 'valid' origins."""
    job = run_name("single_model_all_horizons")
    table = model_table(spark, data_dir, job)
    s = _holdout_samples(table, "supply", HORIZONS).where(F.col("role") != "discard")
    frame = s.withColumn("features", F.concat("features", F.array(F.col("horizon").cast("double"))))
    frame = materialise(spark, vectorise(frame).select("role", "vec", "label", "weight"), job, "samples").cache()
    fit = fit_boosted(frame.where(F.col("role") == "train"), frame.where(F.col("role") == "valid"), BoostParams())
    save_fit(fit, work_path(spark, job, "model"))
    latest = features.latest_features(table, SUPPLY_WINDOW, KEYS, "date")
    scoring = latest.select("grid_id", "origin", "features", F.explode(F.array(*[F.lit(h) for h in HORIZONS]))
                            .alias("horizon"))
    scoring = scoring.withColumn("features", F.concat("features", F.array(F.col("horizon").cast("double"))))
    pred = predict(fit, vectorise(scoring))
    return pred.select("grid_id", F.col("horizon").cast("int"), F.date_add("origin", F.col("horizon")).alias(
        "target_date"), "prediction")


STAGE_TWO_FEATURES = ["supply", "temp_max", "temp_min", "temp_mean", "year", "month", "day", "dayofweek"]


def two_stage_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage one forecasts supply and the three temperatures per horizon;
    stage two learns the three daily price statistics from same-day actual
    drivers and calendar parts (five seeded shuffled folds, averaged) and
    applies them to the stage-one forecasts of each future date; a date without
    all four of them gets no prices. Writes the filled template."""
    from gridcast.functions.scalar import calendar_columns
    job = run_name("two_stage_forecast")
    table = model_table(spark, data_dir, job)
    stage1 = direct_models(spark, data_dir, table, DRIVERS, f"{job}/stage1")
    drivers = (stage1.groupBy("grid_id", F.col("target_date").alias("date"))
               .pivot("target", DRIVERS).agg(F.first("prediction")))
    targets = read_table(spark, data_dir, "grid_targets")
    template = read_table(spark, data_dir, "forecast_template").select("grid_id", "date").distinct()
    future = template.join(last_dates(targets), "grid_id", "inner").where(F.col("date") > F.col("last_date"))
    future = future.join(drivers, ["grid_id", "date"], "left").withColumns(calendar_columns("date"))
    future = future.withColumn("features", F.array(*[F.col(c).cast("double") for c in STAGE_TWO_FEATURES]))
    future = vectorise(future).select("grid_id", "date", *DRIVERS, "vec").cache()
    driven = future.dropna(subset=DRIVERS)
    daily = daily_table_frame(spark, data_dir)
    need = [*DRIVERS, *PRICES]
    complete = daily.where(F.size(F.array_compact(F.array(*[F.col(c) for c in need]))) == len(need))
    complete = splits.kfold_shuffled(complete, 5, 0, KEYS, ["date"])
    complete = complete.withColumn("features", F.array(*[F.col(c).cast("double") for c in STAGE_TWO_FEATURES]))
    complete = materialise(spark, vectorise(complete).select("grid_id", "date", "fold", "vec", *PRICES),
                           job, "stage2_samples").cache()
    labels = F.posexplode(F.array(*PRICES)).alias("frame", "label")
    keys = [(target, fold) for target in PRICES for fold in range(5)]
    found = fit_together(complete.select("fold", "vec", F.lit(1.0).alias("weight"), labels),
                         [Fit(PRICES.index(target), fold, BoostParams()) for target, fold in keys])
    fits = {key: fit for key, fit in zip(keys, found) if fit}
    preds = materialise(spark, predict_each(spark, fits, ["target", "fold"], driven.select("grid_id", "date", "vec")), job, "stage2_predictions")
    mean = ensemble.ensemble_mean(preds, ["grid_id", "date", "target"], ["fold"], sizes=[5])
    prices = mean.groupBy("grid_id", "date").pivot("target", PRICES).agg(F.first("prediction"))
    out = future.select("grid_id", "date", *DRIVERS).join(prices, ["grid_id", "date"], "left").select(
        "grid_id", "date", "supply", "temp_max", "temp_min", "temp_mean", "smp_max", "smp_min", "smp_mean")
    return materialise(spark, out, job, "filled_template")
