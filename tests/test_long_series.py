"""Series cut into time buckets give the rows of one window over the whole series."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from gridcast.operators import align, features, long_series


@pytest.fixture(scope="module")
def series(spark):
    """Made-up daily values with long gaps, for two grids, one without a key
    and one without any value."""
    rnd = random.Random(5)
    rows = []
    for grid, days in ((1, 200), (2, 35), (None, 90), (4, 40)):
        for t in range(days):
            known = grid != 4 and rnd.random() < 0.2 and not 60 < t < 130
            rows.append((grid, dt.date(1969, 11, 20) + dt.timedelta(days=t), float(rnd.randint(0, 99)) if known else None,
                         rnd.random() if rnd.random() < 0.5 else None))
    return spark.createDataFrame(rows, "grid_id int, date date, y double, z double").cache()


def _rows(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("size", [1, 10, 1000])
def test_fills_reach_over_buckets(series, size):
    for long, whole in ((long_series.fill_forward, align.fill_forward), (long_series.fill_linear, align.fill_linear)):
        assert _rows(long(series, ["y", "z"], ["grid_id"], "date", size)) == _rows(whole(series, ["y", "z"], ["grid_id"], "date"))


def test_samples_equal_those_of_one_window(series):
    largest = []

    def build(rows, keys):
        largest.append(rows.groupBy(*keys).count().agg(F.max("count")).first()[0])
        return features.supervised_frame(rows, [("y", 5), ("z", 0)], "y", [3, 8], keys, "date")

    cut = long_series.in_buckets(series, ["grid_id"], "date", 10, 5, 8, build, origin="origin")
    whole = features.supervised_frame(series, [("y", 5), ("z", 0)], "y", [3, 8], ["grid_id"], "date")
    assert _rows(cut) == _rows(whole)
    assert largest == [10 + 5 + 8]


def test_empty_table(series):
    none = series.limit(0)
    assert long_series.fill_linear(none, ["y"], ["grid_id"], "date", 10).collect() == []
