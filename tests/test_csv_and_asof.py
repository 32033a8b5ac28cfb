"""CSV files with damaged lines, and as-of attachment against a plain search."""

import datetime as dt
import random

import pytest
from pyspark.sql import types as T

from gridcast.operators.asof import attach_known
from gridcast.sources.csv_ingest import ingest_csv

SCHEMA = T.StructType([T.StructField("code", T.StringType()), T.StructField("n", T.LongType()), T.StructField("at", T.TimestampNTZType()),
                       T.StructField("x", T.DoubleType()), T.StructField("note", T.StringType())])
#: Made-up file: awkward text, exact numbers and times, and lines damaged on purpose.
GOOD = [
    ('000016,7,2021-02-01 03:04:05.123456,0.1234567890123457,"a, ""b"" \n c\\"', ("000016", 7, dt.datetime(2021, 2, 1, 3, 4, 5, 123456), 0.1234567890123457, 'a, "b" \n c\\')),
    ("  Ab ,-9,2021-02-01 00:00:00,1.0E-5,  outer  ", ("  Ab ", -9, dt.datetime(2021, 2, 1), 1e-5, "  outer  ")),
    (',,,,""', (None, None, None, None, None)),
    ("b,9007199254740993,2021-02-01 00:00:00.5,-3.0,NaN", ("b", 9007199254740993, dt.datetime(2021, 2, 1, 0, 0, 0, 500000), -3.0, "NaN")),
]
DAMAGED = ["x,1", "x,1,unknown,,", "x,1,2021-02-01 00:00:00,cold,", "x,one,2021-02-01 00:00:00,1,", "x,1,2021-02-01 00:00:00,1,text,more", "no fields"]


@pytest.fixture
def files(tmp_path):
    head = ",".join(SCHEMA.names) + "\n"
    lines = [line for line, _ in GOOD] + DAMAGED + ["x,1"]
    random.Random(5).shuffle(lines)
    (tmp_path / "a.csv").write_text(head + "\n".join(lines[:4]) + "\n")
    (tmp_path / "b.csv").write_text(head + "\n".join(lines[4:]))
    (tmp_path / "c.csv").write_text(head)
    return str(tmp_path)


def test_good_rows_and_damaged_lines(spark, files):
    good, damaged = ingest_csv(spark, files, SCHEMA, "csv_test")
    assert good.schema == SCHEMA
    assert sorted(map(tuple, good.collect()), key=repr) == sorted((values for _, values in GOOD), key=repr)
    assert sorted(r["bad_line"] for r in damaged.collect()) == sorted([*DAMAGED, "x,1"])


def test_nan_stays_nan_and_nothing_damaged(spark, tmp_path):
    (tmp_path / "a.csv").write_text(",".join(SCHEMA.names) + "\na,1,2021-02-01 00:00:00,NaN,\n")
    good, damaged = ingest_csv(spark, str(tmp_path), SCHEMA, "csv_test")
    assert str(good.first()["x"]) == "nan" and damaged.count() == 0


def time_of(minute):
    return None if minute is None else dt.datetime(2024, 1, 1) + dt.timedelta(minutes=minute)


@pytest.mark.parametrize("within_hours", [None, 2])
@pytest.mark.parametrize("prefer", [[], ["hour"]])
def test_known_rows_match_a_plain_search(spark, within_hours, prefer):
    rng = random.Random(3)
    key = lambda: rng.choice(["hot", "hot", "hot", "a", "b", None])
    left = [(key(), rng.choice([None, *range(0, 3000, 7)]), i) for i in range(600)]
    right = [(key(), rng.choice([None, *range(0, 3000, 14)]), rng.randint(0, 9), rng.randint(0, 99)) for _ in range(300)]
    right += right[:20]

    def expected(k, at):
        known = [r for r in right if k is not None and at is not None and r[0] == k and r[1] is not None and r[1] <= at]
        best = max(known, key=lambda r: ((r[2],) if prefer else ()) + (r[1], r[3]), default=None)
        if best is None or within_hours is not None and best[1] < at - 60 * within_hours:
            return None
        return best[3]

    a = spark.createDataFrame([(k, time_of(t), i) for k, t, i in left], "k string, came timestamp_ntz, id int")
    b = spark.createDataFrame([(k, time_of(t), h, v) for k, t, h, v in right], "k string, published timestamp_ntz, hour int, value int")
    found = attach_known(spark, a, b, ["k"], "came", "published", ["value"], prefer=prefer, within_hours=within_hours)
    assert found.columns == ["k", "came", "id", "value"]
    assert sorted((r["id"], r["value"]) for r in found.collect()) == [(i, expected(k, t)) for k, t, i in left]


def test_nothing_known(spark):
    a = spark.createDataFrame([("x", time_of(1))], "k string, came timestamp_ntz")
    b = spark.createDataFrame([], "k string, published timestamp_ntz, value int")
    assert [tuple(r) for r in attach_known(spark, a, b, ["k"], "came", "published", ["value"]).collect()] == [("x", time_of(1), None)]
    assert attach_known(spark, a.limit(0), b, ["k"], "came", "published", ["value"]).count() == 0
