"""Days without reports, grids that start late, single-grid rewrites and reruns."""

import datetime as dt
import posixpath
import tempfile

import pytest
from pyspark.sql import functions as F

from gridcast.functions.scalar import pearson, sample_std
from gridcast.operators.forecast import params_from_trial
from gridcast.plans.daily import daily_table, rewrite_grids
from gridcast.plans.forecasting import series_weights
from gridcast.plans.market import build_market_table
from gridcast.sources.tables import GRID_TARGETS_SCHEMA

DAY = dt.date(2021, 3, 1)


def test_grid_that_starts_after_the_last_quote_gets_it(spark):
    quotes = spark.createDataFrame([("brent", DAY, 10.0), ("brent", DAY + dt.timedelta(days=2), 12.0)], "instrument string, quote_date date, value double")
    targets = spark.createDataFrame([(1, DAY + dt.timedelta(days=d), 1.0, 1.0, 2.0, 3.0) for d in (9, 11)], GRID_TARGETS_SCHEMA)
    assert [r["brent"] for r in build_market_table(quotes, targets).collect()] == [12.0] * 3


def test_rewriting_one_grid_keeps_the_others_and_runs_stay_apart(spark, data_root):
    small, odd = (posixpath.join(data_root, d) for d in ("sf0.001", "odd"))
    table = daily_table(spark, small)
    before = table.count()
    assert daily_table(spark, odd).count() > 0 and table.count() == before
    grids = [r["grid_id"] for r in table.select("grid_id").distinct().orderBy("grid_id").limit(2).collect()]
    path = posixpath.join(tempfile.mkdtemp(prefix="grids-", dir="/tmp"), "t")
    table.withColumn("supply", F.lit(-1.0)).write.partitionBy("grid_id").parquet(path)
    rewrite_grids(spark, small, path, grids[:1])
    after = spark.read.parquet(path)
    assert after.count() == before
    assert after.where((F.col("grid_id") == grids[0]) & (F.col("supply") == -1)).count() == 0
    assert after.where((F.col("grid_id") != grids[0]) & ((F.col("supply") != -1) | F.col("supply").isNull())).count() == 0


def test_deviation_and_correlation_of_nearly_constant_values(spark):
    df = spark.range(24).select((97_000 + F.col("id") / 1000).alias("x"), (5 - F.col("id") / 1000).alias("y"), F.lit(3.0).alias("c"))
    std, r, flat = df.agg(sample_std("x"), pearson("x", "y"), pearson("x", "c")).first()
    assert std == pytest.approx(0.00707107, rel=1e-5) and r == pytest.approx(-1, abs=1e-6) and flat is None


def test_trial_depths():
    assert params_from_trial({"max_depth": "11", "num_leaves": "122"}).max_depth == 7
    assert params_from_trial({"max_depth": "-1", "num_leaves": "16"}).max_depth == 4
    with pytest.raises(ValueError, match="max_depth"):
        params_from_trial({"max_depth": "31"})


def test_flat_series_get_a_typical_weight(spark):
    # Made-up supply of three grids: steps of 10, steps of 10 with a wild held-out end, and a flat one.
    rows = [(g, DAY + dt.timedelta(days=d), 50.0 if g == 3 else 10.0 * (d % 2) + (1000.0 * d if g == 2 and d >= 20 else 0)) for g in (1, 2, 3) for d in range(25)]
    table = spark.createDataFrame(rows, "grid_id long, date date, raw_supply double")
    weights = {r["grid_id"]: r["weight"] for r in series_weights(table, "supply", held_out=5).collect()}
    assert weights == pytest.approx({1: 0.01, 2: 0.01, 3: 0.01})
