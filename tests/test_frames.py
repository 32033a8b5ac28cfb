"""Whole-frame helpers on small hand-built frames."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridcast.operators import frames


def test_select_columns_span_is_inclusive(spark):
    df = spark.createDataFrame([(1, 2, 3, 4, 5)], "a int, b int, c int, d int, e int")
    assert frames.select_columns(df, ["a"], span=("c", "e"), drop=["d"]).columns == ["a", "c", "e"]
    with pytest.raises(ValueError):
        frames.select_columns(df, span=("d", "b"))


def test_station_series_renames(spark):
    df = spark.createDataFrame([("001", 1, 5.0), ("002", 1, 6.0)], "area string, datetime int, temp double")
    out = frames.station_series(df, "001", ["temp"])
    assert out.columns == ["datetime", "001_temp"] and out.collect()[0][1] == 5.0


def test_slice_period_open_ends(spark):
    df = spark.createDataFrame([(dt.date(2021, 1, d),) for d in range(1, 6)], "date date")
    assert frames.slice_period(df, "date", dt.date(2021, 1, 2), dt.date(2021, 1, 4)).count() == 3
    assert frames.slice_period(df, "date", end=dt.date(2021, 1, 2)).count() == 2


def test_merge_series_outer_and_rejects_clash(spark):
    a = spark.createDataFrame([(1, 1.0), (2, 2.0)], "date int, x double")
    b = spark.createDataFrame([(2, 20.0), (3, 30.0)], "date int, y double")
    out = sorted(tuple(r) for r in frames.merge_series([a, b], [], "date").collect())
    assert out == [(1, 1.0, None), (2, 2.0, 20.0), (3, None, 30.0)]
    with pytest.raises(ValueError):
        frames.merge_series([a, a], [], "date")


def test_attach_columns_replaces_and_keeps_left_rows(spark):
    left = spark.createDataFrame([(1, 9.0), (2, 9.0)], "date int, x double")
    right = spark.createDataFrame([(1, 1.0), (5, 5.0)], "date int, x double")
    out = sorted(tuple(r) for r in frames.attach_columns(left, right, ["x"], [], "date").collect())
    assert out == [(1, 1.0), (2, None)]


def test_null_counts_and_fill_constant(spark):
    df = spark.createDataFrame([("g", None, 1.0), ("g", float("nan"), None)], "k string, rad double, t double")
    counts = frames.null_counts(df, ["rad", "t"], ["k"]).collect()[0]
    assert (counts["n_rows"], counts["rad"], counts["t"]) == (2, 1, 1)
    filled = [r["rad"] for r in frames.fill_constant(df, {"rad": 0.0}).collect()]
    assert filled == [0.0, 0.0]


def test_convert_currency_and_parse_quotes(spark):
    df = spark.createDataFrame([("1,200.5", 2.0), ("n/a", 3.0)], "lng string, usd double")
    out = frames.convert_currency(frames.parse_quotes(df, ["lng"]), ["lng"], "usd", "_local").collect()
    assert out[0]["lng_local"] == pytest.approx(2401.0) and out[1]["lng_local"] is None


def test_parse_time_and_spines(spark):
    df = spark.createDataFrame([("2021-02-01 05:00:00",)], "t string")
    assert frames.parse_time(df, "t").collect()[0][0] == dt.datetime(2021, 2, 1, 5)
    b = spark.createDataFrame([(dt.date(2021, 1, 30), dt.date(2021, 2, 2))], "s date, e date")
    assert frames.time_spine(b, [], "s", "e").count() == 4


def test_daily_std_is_sample_deviation(spark):
    df = spark.createDataFrame([("g", dt.datetime(2021, 1, 1, h), float(v)) for h, v in enumerate([1, 2, 3])],
                               "k string, datetime timestamp_ntz, temp double")
    assert frames.daily_std(df, ["temp"], ["k"]).collect()[0]["temp_std"] == pytest.approx(1.0)
    one = df.where(F.col("temp") == 1.0)
    assert frames.daily_std(one, ["temp"], ["k"]).collect()[0]["temp_std"] is None


def test_calendar_spreads_grids_over_tasks(spark):
    from gridcast.plans.supervised import daily_spine_table
    days = spark.createDataFrame([(g, dt.date(2021, 1, d), float(g)) for g in range(40) for d in (1, 4)], "grid_id long, date date, supply double")
    rows = [tuple(r) for r in daily_spine_table(days).select("grid_id", F.dayofmonth("date"), "supply", F.spark_partition_id()).collect()]
    assert sorted(r[:2] for r in rows) == [(g, d) for g in range(40) for d in range(1, 5)]
    assert {r[0] for r in rows if r[2] == r[0]} == set(range(40))
    tasks = {g: {r[3] for r in rows if r[0] == g} for g in range(40)}
    assert all(len(t) == 1 for t in tasks.values()) and len(set.union(*tasks.values())) > 1
