"""Supervised data for the supply model: lag windows over the daily table,
horizon labels, the scoring input and the validation splits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.scalar import calendar_columns
from gridcast.operators import align, features, splits
from gridcast.operators.frames import deal_series
from gridcast.plans.daily import daily_table_frame

KEYS = ["grid_id"]
HORIZONS = list(range(7, 35))
# Window columns of the supply model and their depths (28-day windows; the
# calendar parts describe the origin day only).
SUPPLY_SPEC = [("supply", 27), ("year", 0), ("month", 0), ("day", 0), ("dayofweek", 0),
               ("temp_min", 27), ("temp_max", 27), ("temp_mean", 27)]
PAST = 27
N_RECENT = 157
N_VALID = 30


def daily_spine_table(daily: DataFrame) -> DataFrame:
    """The daily table on a dense per-grid calendar from its first to its
    last date; missing dates get NULL values and the date's calendar parts.
    Grids are spread over all cores, as samples take many rows for each day."""
    bounds = daily.groupBy(*KEYS).agg(F.min("date").alias("_s"), F.max("date").alias("_e"))
    spine = align.daily_spine(deal_series(bounds, KEYS), KEYS, "_s", "_e", "date")
    cal = list(calendar_columns("date"))
    out = deal_series(spine.join(daily.drop(*cal), [*KEYS, "date"], "left"), KEYS)
    return out.withColumns(calendar_columns("date"))


def supply_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """(grid_id, origin, horizon, target_date, features, label) for supply."""
    daily = daily_spine_table(daily_table_frame(spark, data_dir))
    return features.supervised_frame(daily, SUPPLY_SPEC, "supply", HORIZONS, KEYS, "date")


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grid and origin, the 116-value window of supply, calendar parts and temperatures."""
    daily = daily_spine_table(daily_table_frame(spark, data_dir))
    lf = features.lag_features(daily, SUPPLY_SPEC, KEYS, "date")
    return features.explode_vector(lf).select("grid_id", "origin", "j", "value")


def latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grid, the window at the last day of history."""
    daily = daily_spine_table(daily_table_frame(spark, data_dir))
    lf = features.latest_features(daily, SUPPLY_SPEC, KEYS, "date")
    return features.explode_vector(lf).select("grid_id", "origin", "j", "value")


def horizon_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grid, origin and horizon 7..34, supply h days ahead."""
    daily = daily_spine_table(daily_table_frame(spark, data_dir))
    return features.horizon_labels(daily, "supply", HORIZONS, KEYS, "date")


def supervised_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows for supply, one row per vector entry with the row's label."""
    frame = supply_frame(spark, data_dir)
    return features.explode_vector(frame.drop("target_date")).select(
        "grid_id", "origin", "horizon", "j", "value", "label")


def _samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return supply_frame(spark, data_dir).select("grid_id", "horizon", "origin")


def recent_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest 157 samples per grid and horizon."""
    return splits.last_n(_samples(spark, data_dir), N_RECENT, ["grid_id", "horizon"]).select(
        "grid_id", "horizon", "origin", "r")


def kfold_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten contiguous validation blocks per grid and horizon."""
    return splits.kfold_blocks(_samples(spark, data_dir), 10, ["grid_id", "horizon"]).select(
        "grid_id", "horizon", "origin", "fold")


def kfold_shuffled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five seeded random folds of the complete daily rows per grid."""
    need = ["supply", "temp_max", "temp_min", "temp_mean", "smp_max", "smp_min", "smp_mean"]
    daily = daily_table_frame(spark, data_dir)
    complete = daily.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in need]))
    return splits.kfold_shuffled(complete.select("grid_id", "date"), 5, 0, KEYS, ["date"]).select(
        "grid_id", "date", "fold")


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, discarded gap and the last 30 validation origins per grid and horizon."""
    return splits.holdout_split(_samples(spark, data_dir), N_VALID, PAST, ["grid_id", "horizon"]).select(
        "grid_id", "horizon", "origin", "role")
