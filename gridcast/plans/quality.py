"""Data quality of the raw station reports: validated ingest with a
quarantine, check counts, arrival delays, revisions, repeats, outages and
approximate profiles."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.functions.scalar import TEMP_SENTINEL, nan_to_null
from gridcast.operators.stations import latest_per_key, latest_readings
from gridcast.session import run_name
from gridcast.sources.csv_ingest import ingest_csv
from gridcast.sources.store import materialise
from gridcast.sources.tables import MEASURES, STATION_OBS_SCHEMA, read_table

TEMP_RANGE = (-60.0, 60.0)
HUMID_RANGE = (0.0, 100.0)
WD_RANGE = (0.0, 360.0)
QUANTILES = [0.05, 0.5, 0.95]


def _obs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "station_obs")


def _outside(c: str, lo: float, hi: float):
    v = F.col(c)
    return ~F.isnan(v) & ((v < lo) | (v > hi))


def off_hour():
    return F.date_trunc("HOUR", F.col("datetime")).cast("timestamp_ntz") != F.col("datetime")


def rejection_reason():
    """Why a report is quarantined, or NULL when it is accepted."""
    t = F.col("temp")
    return (F.when(off_hour(), "off_hour")
            .when(t == F.lit(TEMP_SENTINEL), "sentinel_temp")
            .when(_outside("temp", *TEMP_RANGE), "temp_out_of_range"))


def clean_readings(obs: DataFrame) -> DataFrame:
    """Accepted reports, one per (area, datetime): the latest received wins
    (ties: greatest temp); NaN becomes NULL, NULL radiation becomes 0;
    ``n_reports`` counts the key's accepted rows."""
    accepted = obs.where(rejection_reason().isNull())
    values = ["grid_id", *MEASURES, "received_at"]
    latest = latest_per_key(accepted, ["area", "datetime"], ["received_at", "temp"], values, count_as="n_reports")
    out = latest.withColumns({m: nan_to_null(m) for m in MEASURES})
    out = out.withColumn("rad", F.coalesce(F.col("rad"), F.lit(0.0)))
    return out.select("area", "grid_id", "datetime", *MEASURES, "received_at", "n_reports")


def station_obs_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw reports; write the clean readings partitioned by date
    and the rejected rows with their reason. Every run writes a folder of its
    own, so a rerun after a stop never leaves duplicates."""
    obs = _obs(spark, data_dir)
    quarantine = obs.withColumn("reason", rejection_reason()).where(F.col("reason").isNotNull())
    job = run_name("station_obs_ingest")
    materialise(spark, quarantine, job, "quarantine")
    clean = clean_readings(obs).withColumn("date", F.to_date("datetime"))
    return materialise(spark, clean, job, "readings", partition_cols=["date"]).drop("date")


def station_csv_ingest(spark: SparkSession, path: str) -> DataFrame:
    """Raw station reports from the CSV files below ``path``, written as a typed
    table with damaged lines in a quarantine; returns both, the damaged lines as
    ``bad_line``."""
    good, damaged = ingest_csv(spark, path, STATION_OBS_SCHEMA, "station_csv_ingest")
    return good.unionByName(damaged, allowMissingColumns=True)


def checks() -> dict:
    """Named data-quality checks; each is true where a raw report fails it."""
    return {
    "nan_temp": F.isnan("temp"),
    "sentinel_temp": F.col("temp") == F.lit(TEMP_SENTINEL),
    "temp_out_of_range": _outside("temp", *TEMP_RANGE),
    "humid_out_of_range": _outside("humid", *HUMID_RANGE),
    "wd_out_of_range": _outside("wd", *WD_RANGE),
    "off_hour": off_hour(),
    "received_before_observed": F.col("received_at") < F.col("datetime"),
    "null_temp": F.col("temp").isNull(),
    }


def station_obs_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grid and check, how many raw reports fail it (zeros included)."""
    obs = _obs(spark, data_dir)
    named = checks()
    aggs = [F.count(F.lit(1)).alias("n_rows")] + [F.count(F.when(c, 1)).alias(n) for n, c in named.items()]
    per_grid = obs.groupBy("grid_id").agg(*aggs)
    stack = ", ".join(f"'{n}', {n}" for n in named)
    return per_grid.selectExpr("grid_id", f"stack({len(named)}, {stack}) as (check_name, n_failed)", "n_rows")


def late_report_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grid and day: reports on time, late, very late and early, and the worst delay."""
    obs = _obs(spark, data_dir).select("grid_id", "datetime", "received_at")
    us = F.expr("timestampdiff(MICROSECOND, datetime, received_at)")
    hour = 3_600_000_000
    d = obs.withColumn("_d", us)
    return (d.groupBy("grid_id", F.to_date("datetime").alias("date"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count(F.when((F.col("_d") >= 0) & (F.col("_d") <= hour), 1)).alias("n_on_time"),
                 F.count(F.when((F.col("_d") > hour) & (F.col("_d") <= 72 * hour), 1)).alias("n_late"),
                 F.count(F.when(F.col("_d") > 72 * hour, 1)).alias("n_very_late"),
                 F.count(F.when(F.col("_d") < 0, 1)).alias("n_early"),
                 F.floor(F.max("_d") / F.lit(60_000_000)).cast("bigint").alias("max_delay_minutes")))


def _measure_tuple():
    return F.struct(*[F.col(m) for m in MEASURES])


def revision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station hours whose report was revised, with first and last temperature received.

    One aggregate per (area, datetime), partial on the map side, so many
    copies of one report collapse before the shuffle instead of gathering
    in one task. The first report is the earliest received (ties: greatest
    temperature, NaN above numbers, NULL last); the last is the latest
    received (same ties).
    """
    obs = _obs(spark, data_dir).select("area", "datetime", "received_at", *MEASURES)
    key = ["area", "datetime"]
    t = F.col("temp")
    earliest = F.struct(F.col("received_at"), t.isNull(), ~F.isnan(t), -t, t.alias("temp"))
    latest = F.struct(F.col("received_at"), t.alias("temp"))
    out = obs.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(_measure_tuple()).alias("n_versions"),
        F.min(earliest).alias("_first"),
        F.max(latest).alias("_last"))
    return out.where(F.col("n_versions") >= 2).select(
        *key, "n_rows", "n_versions", F.col("_first.temp").alias("first_temp"),
        F.col("_last.temp").alias("last_temp"), F.col("_first.received_at").alias("first_received"),
        F.col("_last.received_at").alias("last_received"))


def _digest(cols: list[str]):
    """A hash that is equal for equal values; NULLs, which it would pass over, count by their place."""
    return F.xxhash64(*[x for c in cols for x in (F.col(c).isNull(), F.col(c))])


def duplicate_report_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grid: exact repeat rows, station hours, hours with several reports, revised hours.

    Every step is an aggregate with a map-side partial stage, so exact
    copies collapse where they are read, before any shuffle; each later
    step works on already reduced rows. The few reports of a station
    hour are told apart by 64-bit hashes, so their values and notes aren't shuffled.
    """
    obs = _obs(spark, data_dir)
    key = ["grid_id", "area", "datetime"]
    hashed = obs.select(*key, _digest(MEASURES).alias("_measures"), _digest(obs.columns).alias("_row"))
    distinct_rows = hashed.groupBy(*key, "_measures", "_row").agg(F.count(F.lit(1)).alias("_c"))
    tuples = distinct_rows.groupBy(*key, "_measures").agg(F.sum("_c").alias("_c"), F.count(F.lit(1)).alias("_d"))
    keys = tuples.groupBy(*key).agg(F.sum("_c").alias("_rows"), F.sum("_d").alias("_distinct"),
                                    F.count(F.lit(1)).alias("_versions"))
    return (keys.groupBy("grid_id")
            .agg(F.sum("_rows").alias("n_rows"),
                 (F.sum("_rows") - F.sum("_distinct")).alias("n_exact_repeats"),
                 F.count(F.lit(1)).alias("n_keys"),
                 F.count(F.when(F.col("_rows") > 1, 1)).alias("n_multi_keys"),
                 F.count(F.when(F.col("_versions") > 1, 1)).alias("n_revised_keys"))
            .select("grid_id", F.col("n_rows").cast("bigint"), F.col("n_exact_repeats").cast("bigint"),
                    "n_keys", "n_multi_keys", "n_revised_keys"))


def station_outages(spark: SparkSession, data_dir: str, min_hours: int = 24) -> DataFrame:
    """Runs of at least ``min_hours`` consecutive hours without a report,
    between each station's first and last report.

    Found from the gaps between consecutive reported hours, so no hourly
    spine is built.
    """
    obs = _obs(spark, data_dir).select("area", "grid_id", "datetime", "received_at")
    hours = obs.select("area", F.date_trunc("HOUR", "datetime").cast("timestamp_ntz").alias("h")).distinct()
    w = Window.partitionBy("area").orderBy("h")
    gaps = hours.withColumn("_prev", F.lag("h").over(w)).withColumn(
        "n_hours", (F.expr("timestampdiff(HOUR, _prev, h)") - 1).cast("int"))
    gaps = gaps.where(F.col("n_hours") >= min_hours)
    grid = obs.groupBy("area").agg(F.max(F.struct("received_at", "grid_id")).getField("grid_id").alias("grid_id"))
    return gaps.join(grid, "area", "left").select(
        "area", F.timestamp_add("HOUR", F.lit(1), F.col("_prev")).alias("gap_start"),
        F.timestamp_add("HOUR", F.lit(-1), F.col("h")).alias("gap_end"), "n_hours", "grid_id")


def approx_temp_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of hourly temperature per
    grid and month over de-duplicated readings, with the exact count.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    n / accuracy), so a hot grid costs memory independent of its rows.
    """
    obs = _obs(spark, data_dir).select("area", "grid_id", "datetime", "received_at", "temp")
    readings = latest_readings(obs, measures=("temp",), extra=("grid_id",)).where(F.col("temp").isNotNull())
    per = readings.groupBy("grid_id", F.trunc(F.to_date("datetime"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("temp", QUANTILES, accuracy).alias("_v"))
    return per.select("grid_id", "month", F.posexplode("_v").alias("_i", "value"), "n").select(
        "grid_id", "month", F.element_at(F.array(*[F.lit(q) for q in QUANTILES]), F.col("_i") + 1).alias("q"),
        "n", "value")


def approx_distinct_stations(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct reporting stations per grid and day (HyperLogLog), exact row count.

    The sketch of a day takes as much memory as it has stations, up to the size
    that ``rsd`` asks for, so a task can hold those of many grids and days.
    """
    bits = min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))
    obs = _obs(spark, data_dir).select("grid_id", "area", "datetime")
    return obs.groupBy("grid_id", F.to_date("datetime").alias("date")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("area"), bits)).alias("n_stations"), F.count(F.lit(1)).alias("n_rows"))


__all__ = ["station_obs_ingest", "station_obs_validation_report", "late_report_audit", "revision_audit",
           "duplicate_report_counts", "station_outages", "approx_temp_quantiles", "approx_distinct_stations",
           "clean_readings"]
