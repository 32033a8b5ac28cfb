"""Properties of the jobs on the smallest tables: results do not depend on
partitioning or row order, series do not affect one another, and lag
windows see no later data."""

import posixpath

from pyspark.sql import functions as F

from gridcast.operators import features
from gridcast.plans.daily import build_daily_table, load_daily_inputs
from gridcast.plans.supervised import SUPPLY_SPEC, daily_spine_table


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_daily_table_ignores_partitioning_and_order(spark, data_root):
    targets, obs, prices = load_daily_inputs(spark, posixpath.join(data_root, "sf0.001"))
    a = build_daily_table(targets, obs, prices)
    b = build_daily_table(targets.repartition(5), obs.repartition(7, "received_at").orderBy(F.rand(1)),
                          prices.repartition(3))
    assert _rows(a) == _rows(b)


def test_a_series_does_not_change_another(spark, data_root):
    targets, obs, prices = load_daily_inputs(spark, posixpath.join(data_root, "sf0.001"))
    one = targets.select("grid_id").distinct().orderBy("grid_id").first()[0]
    alone = build_daily_table(targets.where(F.col("grid_id") == one), obs.where(F.col("grid_id") == one),
                              prices.where(F.col("grid_id") == one))
    together = build_daily_table(targets, obs, prices).where(F.col("grid_id") == one)
    assert _rows(alone) == _rows(together)


def test_lag_window_at_t_ignores_later_rows(spark, data_root):
    daily = daily_spine_table(build_daily_table(*load_daily_inputs(spark, posixpath.join(data_root, "sf0.001"))))
    cut = daily.agg(F.date_add(F.min("date"), 60)).first()[0]
    full = features.lag_features(daily, SUPPLY_SPEC, ["grid_id"], "date").where(F.col("origin") <= cut)
    changed = daily.withColumn("supply", F.when(F.col("date") > cut, F.lit(-1.0)).otherwise(F.col("supply")))
    early = features.lag_features(changed, SUPPLY_SPEC, ["grid_id"], "date").where(F.col("origin") <= cut)
    assert _rows(full) == _rows(early)
