"""Backtests see nothing of later days, and importance finds what models use."""

import posixpath

import pytest
from pyspark.sql import functions as F

from gridcast.operators.forecast import BoostParams, fit_boosted, save_fit, series_rmsse, vectorise
from gridcast.plans import model_study
from gridcast.plans.forecasting import EnsembleSpec, ensemble_forecast, window_spec
from gridcast.session import run_name, work_path

SMALL = EnsembleSpec("smp_mean", window_spec(["supply", "smp_mean"], 1), 60, 2, [0], 2,
                     fixed={"learning_rate": "0.3", "max_depth": "2"}, horizons=[7], metric=series_rmsse)


@pytest.fixture(scope="module")
def data(data_root):
    return posixpath.join(data_root, "sf0.001")


def test_planted_feature_wins(spark):
    rows = [([float(i % 5), float(i % 3), float(i % 2)], 9.0 * (i % 3) + i % 2, 1.0) for i in range(120)]
    samples = vectorise(spark.createDataFrame(rows, "features array<double>, label double, weight double"))
    flat = samples.withColumn("label", F.lit(1.0))
    models = work_path(spark, run_name("importance_test"))
    for fold, frame in enumerate((samples, samples, flat)):
        fit = fit_boosted(frame, None, BoostParams(max_rounds=3, max_depth=3))
        save_fit(fit, posixpath.join(models, "seed=0", "horizon=7", f"fold={fold}"))
    spec = EnsembleSpec("y", [("a", 0), ("b", 1)], None, 3, [0], 5, horizons=[7])
    found = {(r["feature"], r["days_back"]): r["importance"] for r in model_study.feature_importance(spark, models, spec).collect()}
    assert found.keys() == {("a", 0), ("b", 1), ("b", 0)}
    # One of the three models has no split and counts as 0.
    assert sum(found.values()) == pytest.approx(2 / 3)
    assert found[("b", 1)] > 0.6 and min(found.values()) >= 0


def test_importance_of_a_saved_ensemble(spark, data):
    job = run_name("importance_test")
    ensemble_forecast(spark, data, SMALL, job, save_models=True)
    rows = model_study.feature_importance(spark, work_path(spark, job, "models"), SMALL).collect()
    assert len(rows) == 8 and sum(r["importance"] for r in rows) == pytest.approx(1.0)
