"""Tables that models learn from: everything known per grid and day, and the
daily features as they stood one day later."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.functions.scalar import calendar_columns, missing_temp_to_null
from gridcast.operators.stations import latest_per_key, rank_first_seen
from gridcast.plans.daily import PRICE_STATS, TARGETS, WEATHER, load_daily_inputs
from gridcast.plans.forecasting import SPECS, EnsembleSpec
from gridcast.plans.market import INSTRUMENTS, market_table_frame
from gridcast.plans.prices import daily_prices
from gridcast.plans.quality import off_hour
from gridcast.plans.weather import N_STATIONS, daily_weather_features
from gridcast.session import run_name, work_path
from gridcast.sources.sinks import write_csv

KEY = ["grid_id", "date"]


def write_modelling_table(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Write targets, quotes, calendar and weather per grid and day to ``path``
    as CSV with a header, replacing what is there, and return the table as read
    back. NULL is an empty field and NaN the text NaN, so both survive."""
    weather = daily_weather_features(spark, data_dir).select(*KEY, *WEATHER)
    table = market_table_frame(spark, data_dir).withColumns(calendar_columns("date")).join(weather, KEY, "left")
    table = table.select(*KEY, *TARGETS, *INSTRUMENTS, *calendar_columns("date"), *WEATHER)
    write_csv(table, path)
    return spark.read.schema(table.schema).csv(path, header=True)


def _known_from(published: str) -> Column:
    """The first date whose features may rest on a row published then: features
    of a date are taken at the end of the following day."""
    return F.date_sub(F.to_date(published), 1)


def stations_as_of(obs: DataFrame, last: DataFrame, n: int = N_STATIONS) -> DataFrame:
    """The first ``n`` stations of every grid as known for each date up to its
    ``last`` (grid_id, last): grid_id, area, date, and ``start``, the first
    date that any of them had reported on."""
    firsts = obs.groupBy("grid_id", "area", _known_from("received_at").alias("known")).agg(F.min("datetime").alias("first_seen"))
    w = Window.partitionBy("grid_id", "area").orderBy("known")
    steps = (firsts.withColumns({"first_seen": F.min("first_seen").over(w), "following": F.date_sub(F.lead("known").over(w), 1)})
             .join(last, "grid_id").withColumn("until", F.least("following", "last")).where("known <= until"))
    daily = steps.select("grid_id", "area", "first_seen", F.explode(F.sequence("known", "until")).alias("date"))
    chosen = rank_first_seen(daily, KEY).where(F.col("station_rank") <= n)
    return chosen.select(*KEY, "area", F.to_date(F.min("first_seen").over(Window.partitionBy(*KEY))).alias("start"))


def features_as_known(targets: DataFrame, obs: DataFrame, prices: DataFrame) -> DataFrame:
    """Weather and price features of every target row as the daily table would
    have shown them at the end of the following day.

    Reports and corrections that arrive later change nothing, be it the choice
    of stations, the latest report of an hour or the fill from the next hour.
    """
    dates = targets.select(*KEY).distinct()
    obs = obs.select("grid_id", "area", "datetime", "received_at", "temp").dropna(subset=["grid_id", "area", "datetime", "received_at"])
    chosen = stations_as_of(obs, dates.groupBy("grid_id").agg(F.max("date").alias("last")))

    # A midnight report also belongs to the day before, whose last hour it may fill.
    day = F.to_date("datetime")
    days = F.when(F.hour("datetime") == 0, F.array(day, F.date_sub(day, 1))).otherwise(F.array(day))
    known = obs.where(~off_hour()).withColumn("date", F.explode(days)).where(F.col("date") >= _known_from("received_at"))
    latest = latest_per_key(known, ["area", "datetime", "date"], ["received_at", "temp"], ["temp", "grid_id"])
    hourly = (latest.withColumn("temp", missing_temp_to_null("temp")).join(chosen, [*KEY, "area"]).where("date >= start")
              .groupBy(*KEY, F.expr("timestampdiff(HOUR, cast(date as timestamp_ntz), datetime)").cast("int").alias("hour"))
              .agg(F.median("temp").alias("temp")))
    # An hour's value stands for itself and, where that is missing, for the hour before.
    offers = hourly.select(*KEY, F.explode(F.array(F.struct("hour", F.lit(1).alias("own")), F.struct((F.col("hour") - 1).alias("hour"), F.lit(0).alias("own")))).alias("o"), "temp")
    filled = (offers.where("temp is not null and o.hour between 0 and 23").groupBy(*KEY, "o.hour")
              .agg(F.max(F.struct("o.own", "temp"))["temp"].alias("temp")))
    weather = filled.groupBy(*KEY).agg(F.max("temp").alias("temp_max"), F.min("temp").alias("temp_min"), F.avg("temp").alias("temp_mean"))

    price = daily_prices(prices.where(F.col("trade_date") >= _known_from("published_at"))).select(*KEY, *PRICE_STATS)
    return dates.join(weather, KEY, "left").join(price, KEY, "left").select(*KEY, *WEATHER, *PRICE_STATS)


def sample_audit(table: DataFrame, specs: list[EnsembleSpec]) -> DataFrame:
    """How many training samples every grid offers per target and horizon, and
    how many of them a missing value spoils.

    ``table`` has a row per grid and day. A sample is an origin with a full
    window behind it and a day ``horizon`` days ahead; ``latest_complete`` is
    about the window that forecasts start from.
    """
    days = Window.partitionBy("grid_id").orderBy("date")
    missing = lambda c: F.col(c).isNull() | F.isnan(c)
    placed = table.withColumns({"pos": F.row_number().over(days) - 1, "n": F.count("*").over(Window.partitionBy("grid_id"))})
    each, gaps, labels = [], {}, {}
    for i, spec in enumerate(specs):
        depth = max(d for _, d in spec.window)
        gap = F.greatest(*[missing(c) for c, d in spec.window if d == depth])
        gaps[f"gap_{i}"] = F.max(gap).over(days.rowsBetween(-depth, 0))
        labels[f"ahead_{i}"] = F.array(*[F.struct(F.lit(h).alias("horizon"), F.lead(missing(spec.target), h).over(days).alias("unlabelled")) for h in spec.horizons])
        each.append(F.struct(F.lit(spec.target).alias("target"), F.lit(depth).alias("depth"), F.lit(spec.recent).cast("int").alias("recent"),
                             F.col(f"gap_{i}").alias("gap"), F.col(f"ahead_{i}").alias("ahead")))
    rows = placed.withColumns(gaps | labels).select("grid_id", "pos", "n", F.explode(F.array(*each)).alias("s")).select(
        "grid_id", "pos", "n", "s.target", "s.depth", "s.recent", "s.gap", F.explode("s.ahead").alias("ahead"))
    full, last = F.col("pos") >= F.col("depth"), F.col("n") - F.col("ahead.horizon")
    sample = full & (F.col("pos") < last) & (F.col("recent").isNull() | (F.col("pos") >= last - F.col("recent")))
    spoilt = F.col("ahead.unlabelled")
    return rows.groupBy("grid_id", "target", F.col("ahead.horizon")).agg(
        F.count_if(sample).alias("n_samples"), F.count_if(sample & spoilt).alias("n_unlabelled"),
        F.count_if(sample & ~spoilt & F.col("gap")).alias("n_incomplete"), F.count_if(sample & ~spoilt & ~F.col("gap")).alias("n_usable"),
        F.max((F.col("pos") == F.col("n") - 1) & full & ~F.col("gap")).alias("latest_complete"))


# ---- query jobs ----

def training_sample_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training samples that each grid, target and horizon offers to the ensembles."""
    table = write_modelling_table(spark, data_dir, work_path(spark, run_name("training_sample_audit"), "csv"))
    return sample_audit(table, list(SPECS.values()))


def modelling_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table that forecasts learn from, exchanged as CSV without loss. Every
    input folder has one output folder, which a rerun replaces."""
    source = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return write_modelling_table(spark, data_dir, work_path(spark, "modelling_table", source, "csv"))


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily weather and price features as they were known one day later."""
    return features_as_known(*load_daily_inputs(spark, data_dir))
