"""Streaming jobs on small hand-built reports and prices: the streamed
result equals the batch computation over all rows, whatever the batch
sizes, and replaying a batch changes nothing."""

import datetime as dt
import posixpath
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from gridcast.plans.prices import daily_prices
from gridcast.sources.tables import HOURLY_SMP_SCHEMA, STATION_OBS_SCHEMA
from gridcast.streaming.price_daily import PriceDailyJob
from gridcast.streaming.station_daily import StationDailyJob, mark_counted, summarise_days

D0 = dt.datetime(2021, 3, 1)


def _rows(spark, rows):
    """Station reports; unspecified measures are NULL."""
    full = []
    for area, grid, hour, recv_h, temp in rows:
        t = D0 + dt.timedelta(hours=hour)
        r = {f.name: None for f in STATION_OBS_SCHEMA.fields}
        r.update(area=area, grid_id=grid, datetime=t, received_at=t + dt.timedelta(hours=recv_h), temp=temp,
                 humid=50.0, ws=2.0)
        full.append(tuple(r[f.name] for f in STATION_OBS_SCHEMA.fields))
    return spark.createDataFrame(full, STATION_OBS_SCHEMA)


# Station reports and prices below are made up for the test.
REPORTS = [
    ("001", 1, 0, 1, 5.0), ("001", 1, 1, 1, 6.0), ("001", 1, 2, 1, float("nan")), ("001", 1, 3, 1, -99.9),
    ("001", 1, 1, 5, 7.0),            # revision of hour 1, received later: wins
    ("001", 1, 0, 1, 5.0),            # exact repeat
    ("001", 1, 4, 80, 30.0),          # 80 hours late: dropped
    ("002", 1, 0, 2, 1.0), ("002", 1, 25, 1, 2.0), ("002", 1, 26, 60, 3.0),   # 26 h + 60 h is inside the window
    ("003", 2, 30, 200, 9.0),         # the only report of its day, dropped
]


def _land(spark, df, folder, n_files):
    """Cut a small test frame into ``n_files`` files in arrival order."""
    order = "received_at" if "received_at" in df.columns else "published_at"
    parts = df.withColumn("_k", F.ntile(n_files).over(Window.orderBy(order)))
    for i in range(1, n_files + 1):
        parts.where(F.col("_k") == i).drop("_k").coalesce(1).write.mode("append").parquet(folder)


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("files_per_batch", [1, 3])
def test_station_stream_equals_batch(spark, files_per_batch):
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    reports = _rows(spark, REPORTS)
    _land(spark, reports, posixpath.join(root, "in"), 4)
    job = StationDailyJob(spark, posixpath.join(root, "job"))
    src = spark.readStream.schema(STATION_OBS_SCHEMA).option("maxFilesPerTrigger", files_per_batch) \
        .parquet(posixpath.join(root, "in"))
    job.start(src).awaitTermination()
    got = job.result()
    want = summarise_days(mark_counted(reports.select("area", "grid_id", "datetime", "received_at", "temp")))
    assert _sorted(got) == _sorted(want.select(*got.columns))
    day0 = {r["area"]: r for r in got.where(F.col("date") == D0.date()).collect()}
    assert day0["001"]["temp_max"] == 7.0 and day0["001"]["n_hours"] == 4 and day0["001"]["n_dropped"] == 1
    only_dropped = got.where(F.col("area") == "003").collect()[0]
    assert only_dropped["n_hours"] == 0 and only_dropped["temp_max"] is None and only_dropped["grid_id"] == 2
    # Every day whose window closed before the last arrival is emitted exactly once.
    closed = spark.read.parquet(posixpath.join(root, "job", "closed"))
    assert closed.count() == closed.select("area", "date").distinct().count() > 0
    last = reports.agg(F.max("received_at")).first()[0]
    due = {(r["area"], r["date"]) for r in got.collect()
           if dt.datetime.combine(r["date"], dt.time()) + dt.timedelta(hours=72) <= last}
    assert {(r["area"], r["date"]) for r in closed.collect()} == due


def test_station_batch_replay_is_idempotent(spark):
    root = tempfile.mkdtemp(prefix="replay-", dir="/tmp")
    job = StationDailyJob(spark, root)
    reports = _rows(spark, REPORTS)
    job.process_batch(reports, 0)
    first = _sorted(job.result())
    job.process_batch(reports, 0)
    assert _sorted(job.result()) == first
    assert spark.read.parquet(posixpath.join(root, "reports")).count() == reports.count()


def _prices(spark):
    rows = []
    for d in range(3):
        day = dt.date(2021, 3, 1) + dt.timedelta(days=d)
        for h in range(1, 25):
            rows.append((7, day, h, 40.0 + 10 * h, dt.datetime(2021, 3, 5)))
    rows += [(7, dt.date(2021, 3, 1), 24, 300.0, dt.datetime(2021, 3, 6)),   # correction, later: wins
             (7, dt.date(2021, 3, 2), 5, None, dt.datetime(2021, 3, 6)),     # correction to NULL
             (7, dt.date(2021, 3, 2), 6, 90.0, dt.datetime(2021, 3, 5))]     # exact repeat
    return spark.createDataFrame(rows, HOURLY_SMP_SCHEMA)


def test_price_stream_equals_batch(spark):
    root = tempfile.mkdtemp(prefix="prices-", dir="/tmp")
    prices = _prices(spark)
    _land(spark, prices, posixpath.join(root, "in"), 3)
    job = PriceDailyJob(spark, posixpath.join(root, "job"))
    src = spark.readStream.schema(HOURLY_SMP_SCHEMA).option("maxFilesPerTrigger", 1).parquet(posixpath.join(root, "in"))
    job.start(src).awaitTermination()
    got = job.result()
    assert _sorted(got) == _sorted(daily_prices(prices).select(*got.columns))
    assert got.where(F.col("date") == dt.date(2021, 3, 1)).collect()[0]["smp_max_trunc"] == 235.0
