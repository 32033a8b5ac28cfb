"""Weather jobs: from raw station reports to each grid's hourly median
series and its daily temperature features.

The chain is: rank stations per grid -> keep the latest report of the first
four per hour -> median across them per grid and hour -> put it on a dense
hourly spine -> fill one-step gaps from the next hour -> reduce to days.

Only three narrow columns of the full report table feed the ranking; the
measures are read once more for the selected stations only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.scalar import nan_to_null, sample_std
from gridcast.operators import align, stations
from gridcast.operators.resample import day_profile
from gridcast.sources.tables import read_table

KEYS = ["grid_id"]
HOURLY_MEASURES = ["temp", "humid", "ws", "rad"]
N_STATIONS = 4


def _obs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "station_obs")


def selected_station_readings(obs: DataFrame, n: int = N_STATIONS, ranks: DataFrame | None = None) -> DataFrame:
    """Latest readings of each grid's first ``n`` stations; NULL radiation
    (night) counts as 0."""
    r = stations.selected_readings(obs, n=n, measures=HOURLY_MEASURES, keys=KEYS, ranks=ranks)
    return r.withColumn("rad", F.coalesce(F.col("rad"), F.lit(0.0)))


def grid_spine(readings: DataFrame) -> DataFrame:
    """Every hour from 00:00 of a grid's first to 23:00 of its last reading date."""
    bounds = readings.groupBy(*KEYS).agg(
        F.to_date(F.min("datetime")).cast("timestamp_ntz").alias("_start"),
        F.timestamp_add("HOUR", F.lit(23), F.to_date(F.max("datetime")).cast("timestamp_ntz")).alias("_end"))
    return align.hourly_spine(bounds, KEYS, "_start", "_end", "datetime")


def hourly_medians(obs: DataFrame, n: int = N_STATIONS, ranks: DataFrame | None = None,
                   span: DataFrame | None = None) -> DataFrame:
    """Per grid and spine hour, the median of each measure across the
    selected stations, with ``n_stations`` reporting a temperature. ``span``
    (grid_id, first, last: timestamps) widens the spine to days that ``obs``
    has no reports of."""
    readings = selected_station_readings(obs, n, ranks)
    med = stations.station_median(readings, HOURLY_MEASURES, KEYS, "datetime", count_of="temp")
    # Bounds come from the medians (one row per grid and reported hour), so
    # the reports are read and de-duplicated once, not once more for the spine.
    known = med.select(*KEYS, "datetime")
    if span is not None:
        edges = span.select(*KEYS, F.explode(F.array("first", "last")).alias("datetime"))
        known = known.unionByName(edges.join(known.select(*KEYS).distinct(), KEYS, "left_semi"))
    spine = grid_spine(known)
    out = spine.join(med, [*KEYS, "datetime"], "left")
    return out.select(*KEYS, "datetime", *HOURLY_MEASURES,
                      F.coalesce(F.col("n_stations"), F.lit(0)).cast("int").alias("n_stations"))


def hourly_filled(obs: DataFrame, n: int = N_STATIONS, ranks: DataFrame | None = None,
                  span: DataFrame | None = None) -> DataFrame:
    """Median series with each NULL taking the next hour's value (one step)."""
    med = hourly_medians(obs, n, ranks, span).drop("n_stations")
    return align.fill_next(med, HOURLY_MEASURES, KEYS, "datetime", flag={"temp": "filled_temp"})


def daily_temperature(filled: DataFrame) -> DataFrame:
    """Per grid and date: temp_max, temp_min, temp_mean over the day's hours
    (NULL skipped) and ``n_missing`` hours still missing."""
    return (filled.groupBy(*KEYS, F.to_date("datetime").alias("date"))
            .agg(F.max("temp").alias("temp_max"), F.min("temp").alias("temp_min"),
                 F.avg("temp").alias("temp_mean"),
                 F.count(F.when(F.col("temp").isNull(), 1)).cast("int").alias("n_missing")))


# ---- query jobs: each takes (spark, data_dir) and returns a DataFrame ----

def first_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each grid's stations in order of first appearance; the first four are selected."""
    obs = _obs(spark, data_dir).select("grid_id", "area", "datetime")
    return stations.first_stations(obs, N_STATIONS, KEYS).select(
        "grid_id", "area", "first_seen", "n_rows", "station_rank", "selected")


def station_median_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grid and hour, the median of temp, humid, ws and rad across the first four stations."""
    return hourly_medians(_obs(spark, data_dir))


def grid_hourly_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly median series after the one-step fill from the next hour."""
    return hourly_filled(_obs(spark, data_dir)).select(
        "grid_id", "datetime", *HOURLY_MEASURES, "filled_temp")


def daily_weather_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grid and day: highest, lowest and mean hourly median temperature."""
    return daily_temperature(hourly_filled(_obs(spark, data_dir)))


def hourly_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing hours per grid and measure, before and after the one-step fill."""
    obs = _obs(spark, data_dir)
    med = hourly_medians(obs).drop("n_stations")
    both = align.fill_next(
        med.select(*KEYS, "datetime", *HOURLY_MEASURES,
                   *[F.col(m).alias(f"{m}_before") for m in HOURLY_MEASURES]),
        HOURLY_MEASURES, KEYS, "datetime")
    aggs = [F.count(F.lit(1)).alias("n_hours")]
    for m in HOURLY_MEASURES:
        aggs += [F.count(F.when(F.col(f"{m}_before").isNull(), 1)).alias(f"{m}_b"),
                 F.count(F.when(F.col(m).isNull(), 1)).alias(f"{m}_a")]
    per_grid = both.groupBy(*KEYS).agg(*aggs)
    stack = ", ".join(f"'{m}', {m}_b, {m}_a" for m in HOURLY_MEASURES)
    return per_grid.selectExpr(
        "grid_id", f"stack({len(HOURLY_MEASURES)}, {stack}) as (measure, missing_before, missing_after)",
        "n_hours").select("grid_id", "measure", "n_hours",
                          F.col("missing_before").cast("bigint"), F.col("missing_after").cast("bigint"))


def temp_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grid and day, the 24 filled hourly median temperatures as temp_h0..temp_h23."""
    filled = hourly_filled(_obs(spark, data_dir))
    return day_profile(filled, "temp", KEYS, F.to_date("datetime"), F.hour("datetime"), day="date")


def daily_temp_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grid and day, the sample standard deviation of the filled hourly median temperature."""
    filled = hourly_filled(_obs(spark, data_dir))
    return (filled.groupBy(*KEYS, F.to_date("datetime").alias("date"))
            .agg(sample_std("temp").alias("temp_std"), F.count("temp").cast("int").alias("n")))


def station_wide_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per grid and hour with each selected station's code and temperature by rank."""
    obs = _obs(spark, data_dir)
    readings = selected_station_readings(obs)
    temps = stations.widen_stations(readings, "temp", N_STATIONS, KEYS, "datetime")
    ranks = stations.station_ranks(obs.select("grid_id", "area", "datetime"), KEYS) \
        .where(F.col("station_rank") <= N_STATIONS)
    codes = (ranks.groupBy(*KEYS).pivot("station_rank", list(range(1, N_STATIONS + 1)))
             .agg(F.first("area"))
             .select(*KEYS, *[F.col(str(k)).alias(f"area_s{k}") for k in range(1, N_STATIONS + 1)]))
    spine = grid_spine(readings)
    out = spine.join(temps, [*KEYS, "datetime"], "left").join(codes, KEYS, "left")
    return out.select(*KEYS, "datetime", *[f"area_s{k}" for k in range(1, N_STATIONS + 1)],
                      *[f"temp_s{k}" for k in range(1, N_STATIONS + 1)])


def station_hourly_spine(obs: DataFrame) -> DataFrame:
    """Per station, every hour from its first to its last reading, with the
    reading's measures or NULL where none exists."""
    readings = stations.latest_readings(obs, measures=("temp", "ws", "humid", "rad"), extra=())
    bounds = readings.groupBy("area").agg(F.min("datetime").alias("_s"), F.max("datetime").alias("_e"))
    spine = align.hourly_spine(bounds, ["area"], "_s", "_e", "datetime")
    latest_grid = obs.groupBy("area").agg(
        F.max(F.struct("received_at", "grid_id")).getField("grid_id").alias("grid_id"))
    out = (spine.join(readings.withColumn("present", F.lit(True)), ["area", "datetime"], "left")
           .join(latest_grid, "area", "left"))
    return out.select("area", "grid_id", "datetime",
                      F.coalesce(F.col("present"), F.lit(False)).alias("present"),
                      "temp", "ws", "humid", "rad")


def hourly_station_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, a row for every hour between its first and last report."""
    obs = _obs(spark, data_dir).select("area", "grid_id", "datetime", "received_at",
                                       "temp", "ws", "humid", "rad")
    return station_hourly_spine(obs)


def linear_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's hourly temperature with gaps filled by straight-line interpolation."""
    spine = hourly_station_spine(spark, data_dir).select("area", "datetime", "temp")
    hours = F.expr("timestampdiff(HOUR, TIMESTAMP_NTZ'1970-01-01 00:00:00', datetime)")
    filled = align.fill_linear(spine.withColumn("_hour", hours), ["temp"], ["area"], "datetime",
                               position="_hour", flag={"temp": "interpolated"})
    return filled.select("area", "datetime", "temp", "interpolated")


__all__ = [
    "first_stations", "station_median_hourly", "grid_hourly_filled", "daily_weather_features",
    "hourly_null_counts", "temp_day_profile", "daily_temp_std", "station_wide_hourly",
    "hourly_station_spine", "linear_gap_fill", "hourly_medians", "hourly_filled",
    "daily_temperature", "selected_station_readings", "station_hourly_spine", "nan_to_null",
]
