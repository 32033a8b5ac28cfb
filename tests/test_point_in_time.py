"""Features as they were known equal the daily table built from what had arrived by then."""

import datetime as dt
import posixpath

import pytest
from pyspark.sql import functions as F

from gridcast.plans.daily import PRICE_STATS, WEATHER, build_daily_table, load_daily_inputs
from gridcast.plans.modelling import features_as_known

COLUMNS = ["grid_id", "date", *WEATHER, *PRICE_STATS]


def _rounded(df):
    return sorted(tuple(round(v, 8) if isinstance(v, float) else v for v in r) for r in df.select(*COLUMNS).collect())


@pytest.mark.parametrize("after", [0, 1, 40])
def test_equals_the_daily_table_built_at_that_time(spark, data_root, after):
    targets, obs, prices = load_daily_inputs(spark, posixpath.join(data_root, "sf0.001"))
    date = targets.agg(F.min("date")).first()[0] + dt.timedelta(days=after)
    then = F.lit(dt.datetime.combine(date + dt.timedelta(days=2), dt.time())).cast("timestamp_ntz")
    want = build_daily_table(targets.where(F.col("date") == date), obs.where(F.col("received_at") < then), prices.where(F.col("published_at") < then))
    got = _rounded(features_as_known(targets, obs, prices).where(F.col("date") == date))
    assert got and repr(got) == repr(_rounded(want))
