"""Boosted-tree fitting on MLlib: the patience rule, cutting an ensemble at
its best round, trial settings, and learning a planted weekly signal."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from gridcast.operators import features
from gridcast.operators.forecast import (BoostParams, FitResult, _regressor, fit_boosted, params_from_trial,
                                         patience_stop, predict, round_predictions, series_rmsse, vectorise)


def test_patience_stop_picks_best_before_stop():
    curve = [5.0, 4.0, 3.0, 3.5, 3.0, 3.2, 3.3, 3.4, 1.0]
    # lowest so far is round 3; rounds 4..8 bring nothing new, so stop at 8
    assert patience_stop(curve, 5) == (8, 3)
    assert patience_stop([3.0, 2.0, 1.0], 5) == (3, 3)
    assert patience_stop([1.0, 1.0, 1.0, 1.0], 2) == (3, 1)


def test_params_from_trial_reads_text_and_rejects_unknown():
    p = params_from_trial({"learning_rate": "5e-02", "max_depth": "11", "max_bin": "255",
                           "colsample_bynode": "0.33", "objective": "regression", "num_leaves": "74"})
    assert (p.step_size, p.max_depth, p.max_bins, p.loss) == (0.05, 7, 255, "squared")
    assert float(p.feature_subset) == pytest.approx(0.33)
    with pytest.raises(ValueError):
        params_from_trial({"reg_alpha": "1"})


def _weekly(spark, n_series=4, days=220, noise=0.5, seed=3):
    """A made-up daily series per grid: a weekly wave plus noise."""
    rnd = random.Random(seed)
    d0 = dt.date(2021, 1, 4)
    rows = []
    for s in range(n_series):
        base = 100.0 * (s + 1)
        for t in range(days):
            y = base + 20.0 * math.sin(2 * math.pi * t / 7) + rnd.gauss(0, noise)
            rows.append((s, d0 + dt.timedelta(days=t), y))
    return spark.createDataFrame(rows, "grid_id int, date date, y double")


def _samples(spark):
    df = _weekly(spark)
    frame = features.supervised_frame(df, [("y", 13)], "y", [3], ["grid_id"], "date")
    frame = frame.withColumn("last", F.element_at("features", -1)).withColumn("weight", F.lit(1.0))
    cut = dt.date(2021, 1, 4) + dt.timedelta(days=170)
    frame = vectorise(frame)
    return frame.where(F.col("origin") < cut).cache(), frame.where(F.col("origin") >= cut).cache()


def test_cutting_at_best_round_equals_refit(spark):
    train, valid = _samples(spark)
    p = BoostParams(step_size=0.3, max_depth=3, max_rounds=12, patience=3)
    full = _regressor(p, 12, "weight", None).fit(train)
    cut = predict(FitResult(full, 5), valid).select("grid_id", "origin", "prediction")
    refit = _regressor(p, 5, "weight", None).fit(train).transform(valid).select("grid_id", "origin", "prediction")
    a = {(r[0], r[1]): r[2] for r in cut.collect()}
    b = {(r[0], r[1]): r[2] for r in refit.collect()}
    assert a.keys() == b.keys() and all(a[k] == pytest.approx(b[k], rel=1e-9) for k in a)


def test_learns_planted_weekly_signal_better_than_last_value(spark):
    train, valid = _samples(spark)
    fit = fit_boosted(train, valid, BoostParams(step_size=0.3, max_depth=4, max_rounds=60, patience=5))
    out = predict(fit, valid)
    err = out.agg(F.sqrt(F.avg((F.col("prediction") - F.col("label")) ** 2)).alias("model"),
                  F.sqrt(F.avg((F.col("last") - F.col("label")) ** 2)).alias("last")).collect()[0]
    assert err["model"] < 0.5 * err["last"]
    assert 1 <= fit.n_trees <= fit.model.getNumTrees


def test_ensemble_resumes_without_refitting(spark, data_root, monkeypatch):
    import posixpath

    from gridcast.plans import forecasting
    from gridcast.session import run_name

    d = posixpath.join(data_root, "sf0.001")
    spec = forecasting.EnsembleSpec("smp_mean", forecasting.window_spec(["supply", "smp_mean"], 1), 60, 2, [0], 3,
                                    fixed={"learning_rate": "0.3"}, horizons=[7, 8])
    job = run_name("ensemble_resume_test")
    first = sorted(tuple(r) for r in forecasting.ensemble_forecast(spark, d, spec, job=job).collect())

    def refuse(*args, **kwargs):
        raise AssertionError("a finished fit was repeated")

    monkeypatch.setattr(forecasting, "fit_boosted", refuse)
    again = sorted(tuple(r) for r in forecasting.ensemble_forecast(spark, d, spec, job=job).collect())
    assert again == first and len(first) > 0


def test_trial_settings_resolve_by_horizon_then_target_then_best(spark):
    from gridcast.operators.forecast import study_settings, trial_settings

    rows = [("supply_h07", 1, 0.5, {"max_depth": "3"}), ("supply_h07", 2, 0.1, {"max_depth": "4"}),
            ("supply_h07", 3, float("nan"), {"max_depth": "9"}), ("supply", 4, 0.2, {"max_depth": "6"}),
            ("supply", 5, 0.3, {"max_depth": "7"})]
    trials = spark.createDataFrame(rows, "study string, trial_id long, loss double, params map<string,string>")
    chosen = trial_settings(trials, [1, 0])
    assert study_settings(chosen, "supply", 7, 0) == {"max_depth": "4"}
    assert study_settings(chosen, "supply", 7, 1) == {"max_depth": "3"}
    assert study_settings(chosen, "supply", 8, 1) == {"max_depth": "7"}
    assert study_settings(chosen, "supply", 8, 19) == {"max_depth": "6"}
    assert study_settings(chosen, "smp_max", 7, 0) is None


def _two_effects(spark, with_b: bool, grid: int, n: int, weight: float):
    """Made-up rows whose label follows input a strongly and, if asked, b weakly."""
    rows = [(grid, [float(i % 2), float(i // 2 % 2)], 10.0 * (i % 2) + (2.0 * (i // 2 % 2) if with_b else 1.0), weight)
            for i in range(n)]
    return vectorise(spark.createDataFrame(rows, "grid_id int, features array<double>, label double, weight double"))


def test_predictions_after_every_round(spark):
    train = _two_effects(spark, True, 1, 40, 1.0)
    model = _regressor(BoostParams(step_size=0.3, max_depth=2, max_bins=8), 4, "weight", None).fit(train)
    by_round = [r["by_round"] for r in round_predictions(model, train).orderBy("features", "label").collect()]
    for n in range(1, 5):
        cut = [r["prediction"] for r in predict(FitResult(model, n), train).orderBy("features", "label").collect()]
        assert [p[n - 1] for p in by_round] == pytest.approx(cut)


def test_metric_per_series_can_stop_earlier_than_the_pooled_loss(spark):
    train = _two_effects(spark, True, 1, 80, 1.0).cache()
    # Input b helps the long series and harms the short one, whose errors weigh more.
    valid = _two_effects(spark, True, 1, 88, 1.0).union(_two_effects(spark, False, 2, 8, 4.0)).cache()
    params = BoostParams(step_size=0.3, max_depth=1, max_rounds=12, patience=3)
    pooled = fit_boosted(train, valid, params)
    each = fit_boosted(train, valid, params, metric=series_rmsse, series=["grid_id"])
    assert each.n_trees == 1 < pooled.n_trees
