"""Grids with less history than a feature window, and the patience of direct forecasts."""

import datetime as dt

from pyspark.sql import functions as F

from gridcast.operators import features
from gridcast.plans import forecasting


def days(spark, sizes):
    rows = [(grid, dt.date(2021, 1, 1) + dt.timedelta(days=t), float(t)) for grid, n in sizes.items() for t in range(n)]
    return spark.createDataFrame(rows, "grid_id long, date date, y double")


def test_latest_features_equal_the_last_lag_features(spark):
    table = days(spark, {1: 20, 2: 28, 3: 40})
    latest = features.latest_features(table, [("y", 27)], ["grid_id"], "date")
    every = features.lag_features(table, [("y", 27)], ["grid_id"], "date")
    last = every.groupBy("grid_id").agg(F.max("origin").alias("origin"))
    assert sorted(latest.collect()) == sorted(every.join(last, ["grid_id", "origin"]).select(*latest.columns).collect())
    assert {r["grid_id"] for r in latest.collect()} == {2, 3}


def test_samples_from_before_a_first_value_are_left_out(spark):
    samples = spark.createDataFrame([(1, [1.0, 2.0], 5.0), (1, [None, 2.0], 5.0), (1, [1.0, 2.0], None)], "grid_id long, features array<double>, label double")
    weights = spark.createDataFrame([(1, 1.0)], "grid_id long, weight double")
    assert forecasting.with_weights(samples, weights).count() == 1


def test_direct_forecast_waits_ten_rounds(monkeypatch):
    seen = {}
    monkeypatch.setattr(forecasting, "model_table", lambda *a: None)
    monkeypatch.setattr(forecasting, "direct_models", lambda *a, **k: seen.update(k))
    forecasting.direct_forecast(None, "")
    assert seen["patience"] == 10
