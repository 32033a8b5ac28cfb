"""Counts of repeated reports and of stations that shuffle and hold little."""

import posixpath
import tempfile

from pyspark.sql import functions as F

from gridcast.plans import quality
from gridcast.sources.csv_ingest import ingest_csv
from gridcast.sources.tables import STATION_OBS_SCHEMA


def reports(spark, rows):
    """A folder with made-up reports, given as (area, temp, prec, note)."""
    folder = tempfile.mkdtemp(prefix="gridcast-reports-", dir="/tmp")
    df = spark.createDataFrame(rows, "area string, temp double, prec double, note string")
    df = df.withColumns({"grid_id": F.lit(1), "datetime": F.lit("2021-02-01 00:00:00"), "received_at": F.lit("2021-02-01 01:00:00")})
    cols = [(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in STATION_OBS_SCHEMA]
    df.select(*cols).write.parquet(posixpath.join(folder, "station_obs.parquet"))
    return folder


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_repeats_are_counted_without_shuffling_notes(spark):
    folder = reports(spark, [("a", 1.0, None, "x"), ("a", 1.0, None, "x"), ("a", None, 1.0, "x"), ("b", 2.0, 0.0, "x"), ("b", 2.0, -0.0, "y")])
    counts = quality.duplicate_report_counts(spark, folder)
    assert [tuple(r) for r in counts.collect()] == [(1, 5, 1, 2, 2, 1)]
    assert not any("Aggregate" in line and "note" in line.split("functions=")[0] for line in plan(counts).splitlines())


def test_a_sketch_of_few_stations_is_small(spark):
    stations = quality.approx_distinct_stations(spark, reports(spark, [(a, 1.0, 1.0, None) for a in ("", "a", "b", "b")]))
    assert [(r["n_stations"], r["n_rows"]) for r in stations.collect()] == [(3, 4)]
    assert "approx_count_distinct" not in plan(stations) and "hll_sketch_agg" in plan(stations)


def test_csv_lines_are_written_by_the_tasks_that_read_them(spark):
    folder = tempfile.mkdtemp(prefix="gridcast-csv-", dir="/tmp")
    for i in range(3):
        spark.createDataFrame([("a,b",), (f"{i},1",), ("damaged",)], "value string").coalesce(1).write.mode("append").text(folder)
    tracker, context = spark.sparkContext.statusTracker(), spark.sparkContext
    context.setJobGroup("csv-ingest", "counted")
    good, damaged = ingest_csv(spark, folder, spark.createDataFrame([], "a int, b int").schema, "csv_test")
    stages = [len(tracker.getJobInfo(j).stageIds) for j in tracker.getJobIdsForGroup("csv-ingest")]
    context.setLocalProperty("spark.jobGroup.id", None)
    assert max(stages) == 1 and good.count() == 3 and damaged.count() == 3
