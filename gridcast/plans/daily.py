"""The central daily table per grid: targets, calendar parts, daily weather
and daily statistics of clipped hourly prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.scalar import calendar_columns
from gridcast.plans.prices import daily_prices
from gridcast.plans.weather import daily_temperature, hourly_filled
from gridcast.session import run_name
from gridcast.sources.sinks import write_partitioned
from gridcast.sources.store import materialise
from gridcast.sources.tables import read_table

TARGETS = ["supply", "smp_max", "smp_min", "smp_mean"]
CALENDAR = ["year", "month", "day", "dayofweek"]
WEATHER = ["temp_max", "temp_min", "temp_mean"]
PRICE_STATS = ["smp_max_trunc", "smp_min_trunc", "smp_mean_trunc"]
DAILY_COLUMNS = ["grid_id", "date", *TARGETS, *CALENDAR, *WEATHER, *PRICE_STATS]


def targets_of(raw: DataFrame) -> DataFrame:
    """Daily targets, one row per (grid_id, date)."""
    return raw.dropDuplicates(["grid_id", "date"])


def build_daily_table(targets: DataFrame, obs: DataFrame, prices: DataFrame,
                      ranks: DataFrame | None = None, span: DataFrame | None = None) -> DataFrame:
    """Targets with calendar parts (Monday 0), daily weather of the station
    medians and clipped daily price statistics, one row per target row.

    ``ranks`` (grid_id, area, station_rank) is given when ``obs`` holds only
    some days' reports, so the station choice still reflects all reports;
    ``span`` then gives the hours that each grid's series covers."""
    weather = daily_temperature(hourly_filled(obs, ranks=ranks, span=span)).select("grid_id", "date", *WEATHER)
    price = daily_prices(prices).select("grid_id", "date", *PRICE_STATS)
    base = targets_of(targets).withColumns(calendar_columns("date"))
    out = base.join(weather, ["grid_id", "date"], "left").join(price, ["grid_id", "date"], "left")
    return out.select(*DAILY_COLUMNS)


def load_daily_inputs(spark: SparkSession, data_dir: str):
    return (read_table(spark, data_dir, "grid_targets"), read_table(spark, data_dir, "station_obs"),
            read_table(spark, data_dir, "hourly_smp"))


def daily_table_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily table as a lazy frame (not written)."""
    return build_daily_table(*load_daily_inputs(spark, data_dir))


def daily_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily table and write it partitioned by grid, each run to a
    folder of its own."""
    return materialise(spark, daily_table_frame(spark, data_dir), run_name("daily_table"), "table",
                       partition_cols=["grid_id"])


def rewrite_grids(spark: SparkSession, data_dir: str, path: str, grids: list[int]) -> None:
    """Rebuild the rows of ``grids`` in the daily table at ``path``, partitioned
    by grid; the rows of other grids stay."""
    chosen = [df.where(F.col("grid_id").isin(grids)) for df in load_daily_inputs(spark, data_dir)]
    write_partitioned(build_daily_table(*chosen), path, ["grid_id"], replace_all=False)


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar parts of every target and template date per grid (Monday 0)."""
    targets = read_table(spark, data_dir, "grid_targets").select("grid_id", "date", F.lit(False).alias("t"))
    template = read_table(spark, data_dir, "forecast_template").select("grid_id", "date", F.lit(True).alias("t"))
    dates = targets.unionByName(template).groupBy("grid_id", "date").agg(F.max("t").alias("in_template"))
    return dates.select("grid_id", "date", *[v.alias(k) for k, v in calendar_columns("date").items()],
                        "in_template")
