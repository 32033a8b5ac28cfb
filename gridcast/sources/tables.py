"""Typed readers for the input tables.

Every table is read with an explicit schema, so a station code such as
``000016`` stays text and timestamps stay naive local time
(``TIMESTAMP_NTZ``). Parquet scans keep column pruning and filter pushdown:
callers select only the columns they need and Catalyst pushes both into the
scan.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Measures of a station report, in table order.
MEASURES = ["temp", "prec", "ws", "wd", "humid", "landP", "seaP", "suntime", "rad", "sfctemp"]
# Measures that carry a free-text quality flag column named <measure>_QCFlag.
FLAGGED_MEASURES = ["temp", "prec", "ws", "wd", "humid", "landP", "seaP", "suntime", "sfctemp"]


def _station_obs_schema() -> T.StructType:
    fields = [T.StructField("area", T.StringType()),
              T.StructField("grid_id", T.LongType()),
              T.StructField("datetime", T.TimestampNTZType())]
    for m in MEASURES:
        fields.append(T.StructField(m, T.DoubleType()))
        if m in FLAGGED_MEASURES:
            fields.append(T.StructField(f"{m}_QCFlag", T.StringType()))
    fields += [T.StructField("note", T.StringType()),
               T.StructField("received_at", T.TimestampNTZType())]
    return T.StructType(fields)


STATION_OBS_SCHEMA = _station_obs_schema()

HOURLY_SMP_SCHEMA = T.StructType([
    T.StructField("grid_id", T.LongType()),
    T.StructField("trade_date", T.DateType()),
    T.StructField("hour_ending", T.IntegerType()),
    T.StructField("smp", T.DoubleType()),
    T.StructField("published_at", T.TimestampNTZType()),
])

_DAILY_FIELDS = [
    T.StructField("grid_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("supply", T.DoubleType()),
    T.StructField("smp_max", T.DoubleType()),
    T.StructField("smp_min", T.DoubleType()),
    T.StructField("smp_mean", T.DoubleType()),
]
GRID_TARGETS_SCHEMA = T.StructType(_DAILY_FIELDS)
FORECAST_TEMPLATE_SCHEMA = T.StructType(_DAILY_FIELDS)
PEER_FORECAST_SCHEMA = T.StructType(_DAILY_FIELDS)

SCORE_WEIGHTS_SCHEMA = T.StructType([
    T.StructField("grid_id", T.LongType()),
    T.StructField("target", T.StringType()),
    T.StructField("weight", T.DoubleType()),
])

MARKET_QUOTES_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("quote_date", T.DateType()),
    T.StructField("instrument", T.StringType()),
    T.StructField("quote", T.StringType()),
])

TUNING_TRIALS_SCHEMA = T.StructType([
    T.StructField("study", T.StringType()),
    T.StructField("trial_id", T.LongType()),
    T.StructField("loss", T.DoubleType()),
    T.StructField("params", T.MapType(T.StringType(), T.StringType())),
])

SCHEMAS = {
    "station_obs": STATION_OBS_SCHEMA,
    "hourly_smp": HOURLY_SMP_SCHEMA,
    "grid_targets": GRID_TARGETS_SCHEMA,
    "forecast_template": FORECAST_TEMPLATE_SCHEMA,
    "peer_forecast": PEER_FORECAST_SCHEMA,
    "score_weights": SCORE_WEIGHTS_SCHEMA,
    "market_quotes": MARKET_QUOTES_SCHEMA,
    "tuning_trials": TUNING_TRIALS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``<data_dir>/<name>.parquet`` with its schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_csv_typed(spark: SparkSession, path: str, overrides: dict[str, T.DataType]) -> DataFrame:
    """Read a CSV with a header, inferring types except for the named columns.

    The schema is inferred once, patched with ``overrides`` and then applied
    to the real read, so a forced string column such as a station code keeps
    its leading zeros (casting after an inferred read would lose them).
    """
    inferred = spark.read.csv(path, header=True, inferSchema=True).schema
    fields = [T.StructField(f.name, overrides.get(f.name, f.dataType), True) for f in inferred]
    unknown = set(overrides) - {f.name for f in inferred}
    if unknown:
        raise ValueError(f"override for columns not in the file: {sorted(unknown)}")
    return spark.read.schema(T.StructType(fields)).csv(path, header=True)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV with a header and inferred types; an empty field is NULL."""
    return spark.read.csv(path, header=True, inferSchema=True)
