"""How far each grid's weather can be trusted: how many of its stations report,
and which of them read warmer or colder than their neighbours."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.functions.scalar import missing_temp_to_null
from gridcast.operators.stations import station_ranks
from gridcast.plans.quality import off_hour
from gridcast.plans.weather import N_STATIONS
from gridcast.sources.tables import read_table


def _reports(spark: SparkSession, data_dir: str) -> DataFrame:
    obs = read_table(spark, data_dir, "station_obs").select("grid_id", "area", "datetime", "received_at", "temp")
    return obs.where(F.col("datetime").isNotNull()).withColumn("temp", missing_temp_to_null("temp"))


def _latest_temp() -> Column:
    """The greatest known temperature among a group's rows received last."""
    return F.max(F.struct("received_at", "temp"))["temp"]


def station_coverage(reports: DataFrame, n: int = N_STATIONS) -> DataFrame:
    """Per grid and day, the share of station hours that its first ``n`` stations reported.

    Silent days between the first and the last report have a row with zeros.
    ``min_stations`` is the fewest stations with a temperature in any hour.
    """
    ranks = station_ranks(reports.select("grid_id", "area", "datetime")).where(F.col("station_rank") <= n)
    expected = ranks.select("grid_id", "area", F.count("*").over(Window.partitionBy("grid_id")).cast("int").alias("n_stations"))
    pairs = (reports.join(expected, ["grid_id", "area"])
             .groupBy("grid_id", "n_stations", "area", "datetime").agg(_latest_temp().alias("temp")))
    hours = (pairs.groupBy("grid_id", "n_stations", "datetime")
             .agg(F.count("*").alias("reported"), F.count("temp").alias("usable")))
    full = lambda c: F.when(~off_hour(), F.col(c))
    days = hours.groupBy("grid_id", "n_stations", F.to_date("datetime").alias("day")).agg(
        F.coalesce(F.sum(full("reported")), F.lit(0)).alias("n_reported"),
        F.coalesce(F.sum(full("usable")), F.lit(0)).alias("n_with_temp"),
        F.when(F.count(full("usable")) == 24, F.min(full("usable"))).otherwise(0).alias("min_stations"))
    # Every day also stands for the silent days up to the next one.
    following = F.lead("day").over(Window.partitionBy("grid_id").orderBy("day"))
    spread = days.withColumn("last", F.coalesce(F.date_sub(following, 1), "day")).withColumn("date", F.explode(F.sequence("day", "last")))
    value = lambda c: F.when(F.col("date") == F.col("day"), F.col(c)).otherwise(0).cast("int").alias(c)
    out = spread.select("grid_id", "date", "n_stations", *map(value, ("n_reported", "n_with_temp", "min_stations")))
    return out.withColumn("coverage", F.col("n_reported") / (24.0 * F.col("n_stations")))


def station_bias(reports: DataFrame) -> DataFrame:
    """Per station and month, its mean temperature beside the median of the
    grid's other stations in the same hours.

    An hour's temperatures are sorted once; leaving one out then moves the
    middle by at most one place, so no pairs of stations are formed.
    """
    temps = (reports.where(~off_hour()).groupBy("grid_id", "area", "datetime").agg(_latest_temp().alias("temp"))
             .where(F.col("temp").isNotNull()))
    hours = (temps.groupBy("grid_id", "datetime").agg(F.sort_array(F.collect_list(F.struct("temp", "area"))).alias("sorted"))
             .where(F.size("sorted") > 1))
    each = hours.select("grid_id", "datetime", F.col("sorted.temp").alias("temps"), F.posexplode("sorted").alias("at", "station"))
    others = F.size("temps") - 1

    def without_own(i: Column) -> Column:
        return F.get("temps", F.when(i < F.col("at"), i).otherwise(i + 1))

    middle = (without_own(F.floor((others - 1) / 2).cast("int")) + without_own(F.floor(others / 2).cast("int"))) / 2
    paired = each.select("grid_id", F.col("station.area").alias("area"), F.trunc(F.to_date("datetime"), "month").alias("month"),
                         F.col("station.temp").alias("temp"), middle.alias("others"))
    return paired.groupBy("grid_id", "area", "month").agg(
        F.count("*").alias("n_hours"), F.avg("temp").alias("station_mean"), F.avg("others").alias("others_mean"),
        F.avg(F.abs(F.col("temp") - F.col("others"))).alias("mean_abs_diff"))


# ---- query jobs ----

def station_coverage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of expected station hours reported per grid and day."""
    return station_coverage(_reports(spark, data_dir))


def station_bias_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations against the other stations of their grid, month by month."""
    return station_bias(_reports(spark, data_dir))
