"""Sinks: a rewritten table holds only the new rows; CSV keeps a header."""

import posixpath
import tempfile

from gridcast.sources.sinks import write_csv, write_partitioned
from gridcast.sources.store import materialise
from gridcast.sources.tables import read_csv_typed
from pyspark.sql import types as T


def test_rewriting_a_partitioned_table_drops_old_partitions(spark):
    first = spark.createDataFrame([(1, 1.0), (2, 2.0)], "grid_id long, v double")
    again = spark.createDataFrame([(2, 5.0)], "grid_id long, v double")
    materialise(spark, first, "sink_test", "t", partition_cols=["grid_id"])
    out = materialise(spark, again, "sink_test", "t", partition_cols=["grid_id"])
    assert sorted(tuple(r) for r in out.collect()) == [(2, 5.0)]


def test_partition_update_keeps_other_partitions(spark):
    path = posixpath.join(tempfile.mkdtemp(prefix="sink-", dir="/tmp"), "t")
    write_partitioned(spark.createDataFrame([(1, 1.0), (2, 2.0)], "g long, v double"), path, ["g"])
    write_partitioned(spark.createDataFrame([(2, 5.0)], "g long, v double"), path, ["g"], replace_all=False)
    assert sorted(tuple(r) for r in spark.read.parquet(path).select("g", "v").collect()) == [(1, 1.0), (2, 5.0)]


def test_csv_round_trip_keeps_leading_zeros(spark):
    path = posixpath.join(tempfile.mkdtemp(prefix="csv-", dir="/tmp"), "c")
    df = spark.createDataFrame([("000016", 1.5), ("000200", None)], "area string, temp double")
    write_csv(df, path)
    back = read_csv_typed(spark, path, {"area": T.StringType()})
    assert sorted(tuple(r) for r in back.collect()) == [("000016", 1.5), ("000200", None)]
