"""Ensembles that grow side by side."""

import uuid
from dataclasses import replace

import pytest
from gridcast.operators.forecast import BoostParams, predict, vectorise
from gridcast.plans import forecasting

PARAMS = BoostParams(step_size=0.3, max_depth=3, max_rounds=8, patience=3)


def samples(spark, frames=2, n=120):
    """Made-up samples with five folds; every frame has its own label."""
    rows = [(frame, i % 5, [float(i % 7), float(i * 37 % 11)], (frame + 1.0) * (i % 7) + i * 37 % 11 / 5, 1.0 + i % 3)
            for frame in range(frames) for i in range(n)]
    return vectorise(spark.createDataFrame(rows, "frame int, fold int, features array<double>, label double, weight double")).cache()


def jobs(spark, run):
    group = f"counted-{uuid.uuid4()}"
    spark.sparkContext.setJobGroup(group, "counted")
    try:
        run()
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_wide_samples_stay_where_they_are(spark):
    wide = spark.createDataFrame([(1, [1.0, 2.0], 5.0)], "grid_id long, features array<double>, label double")
    weights = spark.createDataFrame([(1, 2.0)], "grid_id long, weight double")
    plan = forecasting.with_weights(wide, weights)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "BuildRight" in plan
