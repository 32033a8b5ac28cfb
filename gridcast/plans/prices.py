"""Price jobs: clean hour-ending prices, daily clipped statistics, day
profiles and spike counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.functions.scalar import CLIP_HIGH, CLIP_LOW, hour_end_stamp, nan_to_null
from gridcast.operators import align, long_series
from gridcast.operators.asof import attach_known
from gridcast.operators.resample import daily_clipped_stats, day_profile
from gridcast.operators.stations import latest_per_key
from gridcast.session import run_name
from gridcast.sources.store import materialise
from gridcast.sources.tables import read_table

KEYS = ["grid_id"]


def valid_hour(raw: DataFrame):
    return F.col("trade_date").isNotNull() & F.col("hour_ending").between(1, 24)


def clean_prices(raw: DataFrame) -> DataFrame:
    """Latest published price per (grid, trade date, hour ending), stamped at
    the hour's end (hour 24 is the next midnight).

    Ties on ``published_at`` keep the greatest price. ``n_versions`` counts
    the key's rows, exact repeats included. Missing hours are not invented.
    """
    ok = raw.where(valid_hour(raw))
    latest = latest_per_key(ok, ["grid_id", "trade_date", "hour_ending"], ["published_at", "smp"],
                            ["smp", "published_at"], count_as="n_versions")
    return latest.select(
        "grid_id", hour_end_stamp("trade_date", "hour_ending").alias("datetime"),
        F.col("trade_date").alias("price_date"), nan_to_null("smp").alias("smp"),
        "published_at", "n_versions", "hour_ending")


def daily_prices(raw: DataFrame, lo: float = CLIP_LOW, hi: float = CLIP_HIGH) -> DataFrame:
    """Per grid and price day (01:00 to 24:00): max, min and mean of clipped prices."""
    return daily_clipped_stats(clean_prices(raw), "smp", KEYS, "datetime", lo, hi, day="date")


def hourly_smp_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean hourly price table and a quarantine of rows with an
    invalid hour; return the clean table."""
    raw = read_table(spark, data_dir, "hourly_smp")
    quarantine = raw.where(~valid_hour(raw) | valid_hour(raw).isNull()).withColumn(
        "reason", F.when(F.col("trade_date").isNull(), "null_trade_date").otherwise("invalid_hour_ending"))
    job = run_name("hourly_smp_ingest")
    materialise(spark, quarantine, job, "quarantine")
    clean = clean_prices(raw).drop("hour_ending")
    return materialise(spark, clean, job, "clean")


def daily_clipped_smp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grid and price day, max, min and mean of hourly prices clipped to [52, 235]."""
    return daily_prices(read_table(spark, data_dir, "hourly_smp"))


def smp_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grid and price day, the 24 hour-ending prices as smp_h0..smp_h23."""
    prices = clean_prices(read_table(spark, data_dir, "hourly_smp"))
    return day_profile(prices, "smp", KEYS, "price_date", F.col("hour_ending") - 1, day="price_date")


def price_spike_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grid and month: prices above or below the clip range, negative prices, extremes."""
    prices = clean_prices(read_table(spark, data_dir, "hourly_smp")).where(F.col("smp").isNotNull())
    return (prices.groupBy("grid_id", F.trunc("price_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count(F.when(F.col("smp") > CLIP_HIGH, 1)).alias("n_above"),
                 F.count(F.when(F.col("smp") < CLIP_LOW, 1)).alias("n_below"),
                 F.count(F.when(F.col("smp") < 0, 1)).alias("n_negative"),
                 F.max("smp").alias("smp_max"), F.min("smp").alias("smp_min")))


def usable_prices(raw: DataFrame) -> DataFrame:
    """Published prices of a valid hour that are numbers."""
    return raw.where(valid_hour(raw)).withColumn("smp", nan_to_null("smp")).where(F.col("smp").isNotNull())


def reconcile_targets(targets: DataFrame, raw: DataFrame) -> DataFrame:
    """Official daily price targets beside the hourly prices behind them.

    Per grid and date: hours with a price, hours whose first and latest price
    differ, statistics of the latest prices, and a status: ``current`` if the
    target agrees with the latest prices, ``outdated`` if only with the first
    ones, ``unexplained`` if with neither, ``incomplete`` under 24 hours, and
    ``no_target``. Means are compared within the rounding of the targets to cents.
    """
    usable = valid_hour(raw) & nan_to_null("smp").isNotNull()
    when = F.when(usable, F.struct("published_at", "smp"))
    earliest = F.when(usable, F.struct("published_at", -F.col("smp")))
    hours = raw.groupBy("grid_id", F.col("trade_date").alias("date"), "hour_ending").agg(
        F.min_by("smp", earliest).alias("first"), F.max_by("smp", when).alias("latest"))
    stats = lambda c: [F.max(c).alias(f"{c}_max"), F.min(c).alias(f"{c}_min"), F.avg(c).alias(f"{c}_mean")]
    days = hours.groupBy("grid_id", "date").agg(
        F.count("latest").cast("int").alias("n_hours"), F.count_if(F.col("first") != F.col("latest")).cast("int").alias("n_corrected"),
        *stats("latest"), *stats("first")).where(F.col("date").isNotNull())
    official = targets.select("grid_id", "date", "smp_max", "smp_min", "smp_mean", F.lit(True).alias("official")).dropDuplicates(["grid_id", "date"])

    def agrees(c: str):
        return ((F.col(f"{c}_max") == F.col("smp_max")) & (F.col(f"{c}_min") == F.col("smp_min"))
                & (F.abs(F.col(f"{c}_mean") - F.col("smp_mean")) < 0.006))

    n_hours = F.coalesce("n_hours", F.lit(0))
    status = (F.when(F.col("official").isNull(), "no_target").when(n_hours < 24, "incomplete").when(agrees("latest"), "current")
              .when(agrees("first"), "outdated").otherwise("unexplained"))
    return days.join(official, ["grid_id", "date"], "full").select(
        "grid_id", "date", n_hours.alias("n_hours"), F.coalesce("n_corrected", F.lit(0)).alias("n_corrected"),
        "latest_max", "latest_min", "latest_mean", status.alias("status"))


def target_price_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days whose official price targets no longer agree with the hourly prices."""
    return reconcile_targets(read_table(spark, data_dir, "grid_targets"), read_table(spark, data_dir, "hourly_smp"))


def station_price_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station report with the newest hourly price of its grid that was
    known when the report arrived; a correction of an older hour never replaces
    a newer hour's price."""
    reports = read_table(spark, data_dir, "station_obs").select("area", "grid_id", "datetime", "received_at", "temp")
    prices = usable_prices(read_table(spark, data_dir, "hourly_smp")).withColumn("price_hour", hour_end_stamp("trade_date", "hour_ending"))
    return attach_known(spark, reports, prices, ["grid_id"], "received_at", "published_at", ["price_hour", "published_at", "smp"], prefer=["price_hour"])


#: Hours of history behind a day-ahead sample, and hours that one task works on.
WEEK_HOURS, BUCKET_HOURS = 168, 2160


def day_ahead_samples(clean: DataFrame) -> DataFrame:
    """One training sample per grid and hour for the price 24 hours later, from
    ``clean`` prices (grid_id, datetime, smp): the latest known price, its mean
    over the past week and the price at the predicted hour a week earlier.

    Hours without a price take the latest earlier one, except as a label.
    """
    bounds = clean.groupBy(*KEYS).agg(F.min("datetime").alias("_s"), F.max("datetime").alias("_e"))
    hourly = align.hourly_spine(bounds, KEYS, "_s", "_e").join(clean.select(*KEYS, "datetime", "smp"), [*KEYS, "datetime"], "left")
    filled = long_series.fill_forward(hourly.withColumn("price", F.col("smp")), ["price"], KEYS, "datetime", BUCKET_HOURS, "HOUR")

    def samples(rows: DataFrame, keys: list[str]) -> DataFrame:
        w = Window.partitionBy(*keys).orderBy("datetime")
        return rows.select(
            *keys, F.col("datetime").alias("origin"), "price",
            F.avg("price").over(w.rowsBetween(1 - WEEK_HOURS, 0)).alias("week_mean"),
            F.lag("price", WEEK_HOURS - 24).over(w).alias("same_hour_last_week"),
            F.lead("smp", 24).over(w).alias("label"), F.row_number().over(w).alias("_n"),
        ).where((F.col("_n") >= WEEK_HOURS) & F.col("label").isNotNull()).drop("_n")

    return long_series.in_buckets(filled, KEYS, "datetime", BUCKET_HOURS, WEEK_HOURS - 1, 24, samples, "HOUR", "origin")


def day_ahead_price_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training samples for a day-ahead forecast of every hourly price."""
    return day_ahead_samples(clean_prices(read_table(spark, data_dir, "hourly_smp")))
