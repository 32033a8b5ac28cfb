"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.session import run_name
from gridcast.sources.store import materialise


def _toward_least(links: DataFrame, only_larger: bool) -> DataFrame:
    """Link neighbours of every node to the least node among them and itself."""
    least = links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    moved = links.join(least, "a")
    if only_larger:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                          F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("l")).select("l.*")


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Map every linked node to the least node it can reach: node, component.

    ``links`` has the long columns a and b. Alternating star steps re-link
    nodes to ever smaller neighbours until every component is one star; the
    number of links never grows. Each round is written to the shared folder,
    which keeps plans short and survives lost executors. NULL ends and links of
    a node to itself are ignored; nodes without a link are not returned.
    """
    job = run_name("components")
    down = lambda df: df.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before, rounds = materialise(spark, down(links), job, "round-0"), None, 0
    while True:
        state = links.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum")).first()
        if state == before or not state["n"]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before, rounds = state, rounds + 1
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = down(_toward_least(both, only_larger=True))
        links = materialise(spark, down(_toward_least(large, only_larger=False)), job, f"round-{rounds}")
