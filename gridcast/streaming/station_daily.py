"""Streaming daily temperature summary per station.

A report counts only when it arrives within ``lateness`` after its day
ends (by default 48 hours: received at or before the day's date + 3 days
at 00:00); later reports are dropped and written to a side table. Among
counted reports, the latest received version of a (station, hour) wins,
ties going to the greater temperature. A day is summarised over its
winning hours; NaN and the -99.9 sentinel are missing temperatures.

Each day's row is recomputed from the stored reports whenever a batch
touches the day, so late and revised reports update it in place. When the
stream's latest arrival passes a day's lateness window, the day is also
emitted once to the closed-days table.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridcast.functions.scalar import missing_temp_to_null
from gridcast.operators.stations import latest_per_key
from gridcast.streaming.batches import append_batch, distinct_values, read_store, replace_partitions

LATENESS_HOURS = 48
COLUMNS = ["area", "date", "grid_id", "temp_max", "temp_min", "temp_mean", "n_hours", "n_dropped"]


def window_close(date_col="date", lateness_hours: int = LATENESS_HOURS):
    """End of a day's lateness window: the next midnight plus ``lateness``."""
    return F.timestamp_add("HOUR", F.lit(24 + lateness_hours), F.col(date_col).cast("timestamp_ntz"))


def mark_counted(reports: DataFrame, lateness_hours: int = LATENESS_HOURS) -> DataFrame:
    """Adds ``date`` and ``counted`` (arrived within the lateness window)."""
    d = reports.withColumn("date", F.to_date("datetime"))
    return d.withColumn("counted", F.col("received_at") <= window_close("date", lateness_hours))


def summarise_days(reports: DataFrame) -> DataFrame:
    """Per (area, date) with any report, from marked reports (``counted``).

    grid_id is that of the latest counted report, else of the latest report.
    """
    counted = reports.where(F.col("counted"))
    winners = latest_per_key(counted, ["area", "datetime"], ["received_at", "temp"], ["temp", "date"])
    temps = (winners.withColumn("temp", missing_temp_to_null("temp"))
             .groupBy("area", "date")
             .agg(F.max("temp").alias("temp_max"), F.min("temp").alias("temp_min"),
                  F.avg("temp").alias("temp_mean"), F.count(F.lit(1)).cast("int").alias("n_hours")))
    latest = F.struct(F.col("counted"), F.col("received_at"), F.col("grid_id"))
    per_day = reports.groupBy("area", "date").agg(
        F.max(latest).getField("grid_id").alias("grid_id"),
        F.count(F.when(~F.col("counted"), 1)).cast("int").alias("n_dropped"))
    out = per_day.join(temps, ["area", "date"], "left")
    return out.select("area", "date", "grid_id", "temp_max", "temp_min", "temp_mean",
                      F.coalesce("n_hours", F.lit(0)).cast("int").alias("n_hours"), "n_dropped")


class StationDailyJob:
    """Paths of one station-summary stream below ``root``: ``reports`` (raw
    store), ``dropped`` (late side table), ``daily`` (the summary),
    ``closed`` (days emitted once their window closed), ``progress``
    (latest arrival after each batch) and ``checkpoint``."""

    def __init__(self, spark: SparkSession, root: str, lateness_hours: int = LATENESS_HOURS):
        self.spark = spark
        self.root = root
        self.lateness_hours = lateness_hours

    def path(self, name: str) -> str:
        return posixpath.join(self.root, name)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        keep = ["area", "grid_id", "datetime", "received_at", "temp"]
        marked = mark_counted(batch.select(*keep), self.lateness_hours).persist()
        try:
            if marked.isEmpty():
                return
            append_batch(marked, self.path("reports"), batch_id, ["date"])
            append_batch(marked.where(~F.col("counted")), self.path("dropped"), batch_id, ["date"])
            days = distinct_values(marked, "date")
            stored = self.spark.read.parquet(self.path("reports")).where(F.col("date").isin(days))
            replace_partitions(summarise_days(stored), self.path("daily"), ["date"])
            newest = marked.agg(F.max("received_at")).first()[0]
            self._record_progress(batch_id, newest, days)
        finally:
            marked.unpersist()

    def _record_progress(self, batch_id: int, newest, days: list) -> None:
        progress = read_store(self.spark, self.path("progress"))
        before = None
        if progress is not None:
            before = progress.where(F.col("batch_id") < batch_id).agg(F.max("newest")).first()[0]
        latest = max(x for x in (before, newest) if x is not None)
        row = self.spark.createDataFrame([(latest,)], "newest timestamp_ntz")
        append_batch(row, self.path("progress"), batch_id, [])
        # A day is emitted once, when its window has closed. Only two kinds of
        # day can newly qualify: those whose window closed since the last
        # batch and those this batch touched. Both filters are on the date
        # partition column alone, so the scans read only those partitions.
        closes = window_close("date", self.lateness_hours)
        newly = closes <= F.lit(latest)
        if before is not None:
            newly = newly & ((closes > F.lit(before)) | F.col("date").isin(days))
        candidates = self.spark.read.parquet(self.path("daily")).where(newly)
        earlier = read_store(self.spark, self.path("closed"))
        if earlier is not None:
            seen = earlier.where(F.col("batch_id") < batch_id).where(newly).select("area", "date")
            candidates = candidates.join(seen, ["area", "date"], "left_anti")
        append_batch(candidates.withColumn("closed_by", F.lit(latest)), self.path("closed"), batch_id, ["date"])

    def start(self, reports: DataFrame, available_now: bool = True) -> StreamingQuery:
        writer = (reports.writeStream.foreachBatch(self.process_batch)
                  .option("checkpointLocation", self.path("checkpoint")))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def result(self) -> DataFrame:
        return self.spark.read.parquet(self.path("daily")).select(*COLUMNS)
