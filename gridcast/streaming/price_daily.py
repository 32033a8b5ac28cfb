"""Streaming daily clipped price statistics per grid.

Published hour-ending prices arrive in any batches; a correction replaces
the earlier price of its (grid, trade date, hour), the latest publication
winning (ties: the greater price). Every batch recomputes the trade dates it
touched from the stored prices and replaces their rows, so the table always
equals the batch computation over everything received so far.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridcast.plans.prices import daily_prices
from gridcast.streaming.batches import append_batch, distinct_values, replace_partitions

COLUMNS = ["grid_id", "date", "smp_max_trunc", "smp_min_trunc", "smp_mean_trunc", "n_clipped"]


class PriceDailyJob:
    """Paths below ``root``: ``prices`` (raw store by trade date and batch),
    ``daily`` (the upserted table, by date) and ``checkpoint``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        return posixpath.join(self.root, name)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("grid_id", "trade_date", "hour_ending", "smp", "published_at").persist()
        try:
            if rows.isEmpty():
                return
            append_batch(rows.withColumn("day", F.col("trade_date")), self.path("prices"), batch_id, ["day"])
            days = [d for d in distinct_values(rows, "trade_date") if d is not None]
            stored = self.spark.read.parquet(self.path("prices")).where(F.col("day").isin(days))
            daily = daily_prices(stored.drop("day", "batch_id"))
            replace_partitions(daily.select(*COLUMNS), self.path("daily"), ["date"])
        finally:
            rows.unpersist()

    def start(self, prices: DataFrame, available_now: bool = True) -> StreamingQuery:
        writer = (prices.writeStream.foreachBatch(self.process_batch)
                  .option("checkpointLocation", self.path("checkpoint")))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def result(self) -> DataFrame:
        return self.spark.read.parquet(self.path("daily")).select(*COLUMNS)
