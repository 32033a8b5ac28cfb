"""Order-dependent operators on small hand-built series, including odd
rows (NULLs, a one-row series, a constant series)."""

import datetime as dt

from pyspark.sql import functions as F

from gridcast.operators import align, features


def _series(spark, rows, schema="k string, t int, v double"):
    return spark.createDataFrame(rows, schema)


def _by(df, keys=("k", "t")):
    return [tuple(r) for r in df.orderBy(*keys).collect()]


def test_fill_next_fills_one_step_only(spark):
    df = _series(spark, [("a", 1, 1.0), ("a", 2, None), ("a", 3, None), ("a", 4, 4.0), ("a", 5, None),
                         ("b", 1, None)])
    out = align.fill_next(df, ["v"], ["k"], "t")
    assert [r[2] for r in _by(out)] == [1.0, None, 4.0, 4.0, None, None]


def test_fill_forward_keeps_leading_gap(spark):
    df = _series(spark, [("a", 1, None), ("a", 2, 2.0), ("a", 3, None), ("a", 4, None), ("b", 1, 7.0)])
    out = align.fill_forward(df, ["v"], ["k"], "t")
    assert [r[2] for r in _by(out)] == [None, 2.0, 2.0, 2.0, 7.0]


def test_fill_linear_interpolates_by_position(spark):
    df = _series(spark, [("a", 1, None), ("a", 2, 2.0), ("a", 3, None), ("a", 5, 8.0), ("a", 6, None)])
    df = df.withColumn("p", F.col("t").cast("double"))
    out = align.fill_linear(df, ["v"], ["k"], "t", position="p", flag={"v": "filled"})
    got = [(r["t"], r["v"], r["filled"]) for r in out.orderBy("t").collect()]
    assert got == [(1, None, False), (2, 2.0, False), (3, 4.0, True), (5, 8.0, False), (6, 8.0, True)]


def test_trim_rows_and_chronological(spark):
    df = _series(spark, [("a", t, float(t)) for t in range(10)])
    kept = align.trim_rows(df, ["k"], "t", 4, -2)
    assert [r["t"] for r in kept.orderBy("t").collect()] == [4, 5, 6, 7]
    chrono = align.chronological(df, ["k"], "t")
    assert {(r["t"], r["pos"]) for r in chrono.collect()} == {(t, 9 - t) for t in range(10)}


def test_circular_shift_rolls_forward(spark):
    df = _series(spark, [("a", t, float(t)) for t in range(5)] + [("b", 0, 9.0)])
    out = align.circular_shift(df, "v", 2, ["k"], "t")
    got = {(r["k"], r["t"]): r["shifted"] for r in out.collect()}
    assert [got[("a", t)] for t in range(5)] == [3.0, 4.0, 0.0, 1.0, 2.0]
    assert got[("b", 0)] == 9.0


def test_hourly_spine_covers_both_ends(spark):
    b = spark.createDataFrame([("a", dt.datetime(2021, 2, 1, 22), dt.datetime(2021, 2, 2, 1))],
                              "k string, s timestamp_ntz, e timestamp_ntz")
    out = align.hourly_spine(b, ["k"], "s", "e")
    assert [r["datetime"].hour for r in out.orderBy("datetime").collect()] == [22, 23, 0, 1]


def test_lag_windows_oldest_first_and_dropped_by_position(spark):
    df = _series(spark, [("a", t, None if t == 1 else float(t)) for t in range(5)])
    out = features.lag_features(df, [("v", 2)], ["k"], "t")
    got = {r["origin"]: list(r["features"]) for r in out.collect()}
    # origins 0 and 1 lack a full window; NULL values stay inside windows
    assert got == {2: [0.0, None, 2.0], 3: [None, 2.0, 3.0], 4: [2.0, 3.0, 4.0]}


def test_supervised_frame_keeps_labels_inside_range(spark):
    days = [dt.date(2021, 1, 1) + dt.timedelta(days=i) for i in range(10)]
    df = spark.createDataFrame([("a", d, float(i)) for i, d in enumerate(days)], "k string, date date, v double")
    out = features.supervised_frame(df, [("v", 1)], "v", [2, 3], ["k"], "date")
    rows = [(r["origin"], r["horizon"], r["label"], list(r["features"])) for r in out.collect()]
    assert all(o >= days[1] and lab == (o - days[0]).days + h for o, h, lab, _ in rows)
    assert max(lab for _, _, lab, _ in rows) == 9.0
    assert len(rows) == (10 - 1 - 2) + (10 - 1 - 3)
