"""Metrics, scalar functions and aggregates on worked examples."""

import datetime as dt
import math

import pytest

from gridcast.functions import scalar
from gridcast.operators import correlate, stations


def _scored(spark, hist, truth, pred):
    d0 = dt.date(2021, 1, 1)
    h = spark.createDataFrame([("g", d0 + dt.timedelta(days=i), v) for i, v in enumerate(hist)],
                              "k string, date date, y double")
    s = spark.createDataFrame([("g", d0 + dt.timedelta(days=len(hist) + i), y, p)
                               for i, (y, p) in enumerate(zip(truth, pred))], "k string, date date, y double, p double")
    return h, s


def test_clip_keeps_null_and_bounds(spark):
    df = spark.createDataFrame([(None,), (10.0,), (100.0,), (500.0,)], "v double")
    got = [r[0] for r in df.select(scalar.clip("v")).collect()]
    assert got == [None, 52.0, 100.0, 235.0]


def test_calendar_monday_is_zero(spark):
    df = spark.createDataFrame([(dt.date(2021, 2, 1),), (dt.date(2021, 2, 7),)], "date date")
    got = [r["dayofweek"] for r in df.select(*[c.alias(k) for k, c in scalar.calendar_columns().items()]).collect()]
    assert got == [0, 6]


def test_hour_ending_24_is_next_midnight_and_belongs_to_trade_date(spark):
    df = spark.createDataFrame([(dt.date(2021, 2, 1), 24), (dt.date(2021, 2, 1), 1)], "d date, h int")
    out = df.select(scalar.hour_end_stamp("d", "h").alias("ts")).select("ts", scalar.price_day("ts").alias("day"))
    rows = out.collect()
    assert rows[0]["ts"] == dt.datetime(2021, 2, 2, 0) and rows[0]["day"] == dt.date(2021, 2, 1)
    assert rows[1]["ts"] == dt.datetime(2021, 2, 1, 1) and rows[1]["day"] == dt.date(2021, 2, 1)


def test_parse_quote_text(spark):
    df = spark.createDataFrame([("1,234.50",), (" 12 ",), ("-",), ("n/a",), ("",), ("Source: exchange",)], "q string")
    assert [r[0] for r in df.select(scalar.parse_quote("q")).collect()] == [1234.5, 12.0, None, None, None, None]


def test_pearson_constant_side_is_null_and_pairs_skip_nulls(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.0, 5.0), (3.0, None, 5.0), (4.0, 8.0, 5.0)],
                               "x double, y double, c double")
    r = df.agg(scalar.pearson("x", "y").alias("r"), scalar.pearson("x", "c").alias("rc")).collect()[0]
    assert r["r"] == pytest.approx(1.0) and r["rc"] is None


def test_sample_and_population_std(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (None,)], "v double")
    r = df.agg(scalar.sample_std("v").alias("s"), scalar.population_std("v").alias("p")).collect()[0]
    assert r["s"] == pytest.approx(1.0) and r["p"] == pytest.approx(math.sqrt(2 / 3))


def test_median_across_stations_even_odd_and_single(spark):
    rows = [("g", 1, 1.0), ("g", 1, 3.0), ("g", 1, None), ("g", 2, 5.0), ("g", 3, 1.0), ("g", 3, 2.0),
            ("g", 3, 9.0)]
    df = spark.createDataFrame(rows, "grid_id string, t int, temp double")
    out = {r["t"]: r["temp"] for r in stations.station_median(df, ["temp"], ["grid_id"], "t").collect()}
    assert out == {1: 2.0, 2: 5.0, 3: 2.0}


def test_latest_per_key_prefers_later_receipt_then_greater_value(spark):
    rows = [("a", 1, 1, 10.0), ("a", 1, 2, 5.0), ("a", 1, 2, 7.0), ("b", 1, 1, None), ("b", 1, 1, 3.0)]
    df = spark.createDataFrame(rows, "area string, t int, received int, temp double")
    out = stations.latest_per_key(df, ["area", "t"], ["received", "temp"], ["temp"], count_as="n")
    got = {r["area"]: (r["temp"], r["n"]) for r in out.collect()}
    assert got == {"a": (7.0, 3), "b": (3.0, 2)}


def test_best_lag_finds_planted_shift(spark):
    xs = [0.0, 1.0, 0.0, 0.0, 5.0, 0.0, 0.0, 2.0, 0.0, 0.0]
    k = 3
    ys = [xs[t - k] if t >= k else 0.0 for t in range(len(xs))]
    d0 = dt.date(2021, 1, 1)
    df = spark.createDataFrame([("g", d0 + dt.timedelta(days=t), xs[t], ys[t]) for t in range(len(xs))],
                               "series string, date date, x double, y double")
    out = correlate.best_lag(df, ["x"], "y", 5, ["series"], "date").collect()[0]
    assert out["best_lag"] == k and out["score"] == pytest.approx(26.0)
