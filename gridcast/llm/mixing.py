"""Mix sources to target weights on a low-discrepancy schedule.

Every source is cut into blocks of equal token counts along a shuffled order of
its documents. The slots of the mix are dealt to the sources by golden-ratio
points mapped through the cumulative shares, which keeps each source near its
share over any stretch of the mix. A source's slots take its blocks in turn,
starting again when all have been taken.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.running import bucket_bits, high_bits, running_start
from gridcast.session import run_name
from gridcast.sources.store import materialise

#: Odd, near 2**31 times the golden ratio's fraction: i * GOLDEN mod 2**31 are its points.
GOLDEN, POINTS = 1327217885, 2 ** 31
BLOCK_TOKENS = 1024
LEAST_BLOCKS = 256
WORD = r"[^\x20\x09-\x0D]+"


@dataclass
class SourcePlan:
    """One source's share: ``size`` tokens in ``blocks`` blocks of ``width``
    tokens (the last may be shorter), of which the mix should take ``target``."""

    source: str | None
    size: int
    target: float
    blocks: int
    width: int


def share_out(sizes: list[int], weights: list[float], most: float) -> list[float]:
    """Split the sum of ``sizes`` by weight; what a source would get above
    ``most`` times its size goes to the others by weight."""
    targets, open_, left = [0.0] * len(sizes), {i for i, s in enumerate(sizes) if s}, float(sum(sizes))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] > most * sizes[i]}
        for i in full or open_:
            targets[i] = most * sizes[i] if full else unit * weights[i]
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ -= full
    return targets


def plan_sources(sizes: dict[str | None, int], most_passes: int = 3, weights: tuple[float, ...] = (1, 2, 3)) -> list[SourcePlan]:
    """Targets of all sources in code-point order, NULL last; ``weights`` repeat."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    targets = share_out([sizes[s] for s in names], [weights[i % len(weights)] for i in range(len(names))], most_passes)
    plans = []
    for name, target in zip(names, targets, strict=True):
        size = sizes[name]
        width = max(1, -(-size // max(LEAST_BLOCKS, math.ceil(size / BLOCK_TOKENS))))
        plans.append(SourcePlan(name, size, target, max(1, -(-size // width)), width))
    return plans


def slot_schedule(spark: SparkSession, plans: list[SourcePlan], most_passes: int = 3) -> DataFrame:
    """The mix in order: slot, part (index into ``plans``), pass_no, block."""
    shares = [p.target * p.blocks / p.size if p.size else 0.0 for p in plans]
    slots = round(sum(shares))
    bounds = np.cumsum(shares) / max(sum(shares), 1e-9)

    def owners(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            at = (b["id"].to_numpy() % POINTS * GOLDEN % POINTS + 0.5) / POINTS
            yield pd.DataFrame({"slot": b["id"], "part": np.minimum(np.searchsorted(bounds, at, "right"), len(bounds) - 1)})

    dealt = spark.range(slots).mapInPandas(owners, "slot long, part int")
    chunk = max(1, math.isqrt(max(slots, 1)))
    ranked = running_start(dealt, "part", F.floor(F.col("slot") / chunk), ["slot"], F.lit(1), "rank")
    blocks = F.get(F.array(*[F.lit(p.blocks) for p in plans] or [F.lit(1)]), F.col("part")).cast("long")
    return (ranked.select("slot", "part", F.floor(F.col("rank") / blocks).cast("int").alias("pass_no"),
                          (F.col("rank") % blocks).alias("block"))
            .where(F.col("pass_no") < most_passes))


def _of_part(values: list[int]) -> Column:
    return F.get(F.array(*[F.lit(v).cast("long") for v in values]), F.col("part"))


def _placed(spark: SparkSession, docs: DataFrame, row: Column | None) -> tuple[DataFrame, list[SourcePlan]]:
    """Documents with their source's part, size and first token in the shuffled source."""
    measured = materialise(spark, docs.select(
        "doc_id", "source", *([] if row is None else [row.alias("row")]),
        F.xxhash64("doc_id", F.lit("mix")).alias("key"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), run_name("mix"), "sizes")
    found = measured.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()  # a row a source
    plans = plan_sources({r["source"]: r["size"] for r in found})
    parts = F.create_map(*[F.lit(v) for i, p in enumerate(plans) if p.source is not None for v in (p.source, i)] or [F.lit(""), F.lit(0)])
    dealt = measured.withColumn("part", F.coalesce(F.try_element_at(parts, F.col("source")), F.lit(len(plans) - 1)))
    bits = bucket_bits(sum(r["n"] for r in found))
    return running_start(dealt, "part", high_bits(F.col("key"), bits), [high_bits(F.col("key"), 63), "doc_id", "size"],
                         F.col("size"), "start"), plans


def mix_tokens(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """How much of every document the mix takes.

    Returns doc_id, size, source_size, target and taken: tokens of the document
    that the mix takes, repeats counted, at most three times its size. Words
    are runs without ASCII white space. NULL texts have size 0 and are taken 0
    times; documents without a source form one source, the last; an empty
    table gives an empty result.
    """
    placed, plans = _placed(spark, docs, None)
    if not plans:
        return placed.select("doc_id", "size", F.lit(0).cast("long").alias("source_size"), F.lit(0.0).alias("target"),
                             F.lit(0).cast("long").alias("taken"))
    width = _of_part([p.width for p in plans])
    end = F.col("start") + F.col("size")
    pieces = (placed.where("size > 0").withColumn("width", width)
              .withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / F.col("width")), F.floor((end - 1) / F.col("width")))))
              .select("doc_id", "part", "start", "block", (F.least(end, (F.col("block") + 1) * F.col("width"))
                                                 - F.greatest(F.col("start"), F.col("block") * F.col("width"))).alias("tokens")))
    times = slot_schedule(spark, plans).groupBy("part", "block").agg(F.count("*").alias("times"))
    none = F.lit(0).cast("long")
    taken = pieces.join(times, ["part", "block"]).select("doc_id", "part", "start", none.alias("size"), (F.col("tokens") * F.col("times")).alias("taken"))
    row = ["doc_id", "part", "start", "size"]
    # One aggregate brings sizes and taken tokens together. A document with
    # words starts at a token of its own, so repeated ids stay apart.
    mixed = (taken.unionByName(placed.where("size > 0").select(*row, none.alias("taken")))
             .groupBy("doc_id", "part", "start").agg(F.sum("size").alias("size"), F.sum("taken").alias("taken"))
             .unionByName(placed.where("size = 0").select(*row, none.alias("taken"))))
    return mixed.select("doc_id", "size", _of_part([p.size for p in plans]).alias("source_size"),
                        F.get(F.array(*[F.lit(float(p.target)) for p in plans]), F.col("part")).alias("target"), "taken")


def mix_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The mixed corpus in whole documents, with the columns of ``docs``.

    A document comes once for every time the schedule takes the block that
    holds its middle token: up to three times, or not at all where its source
    has more text than its target.
    """
    placed, plans = _placed(spark, docs, F.struct("*"))
    if not plans:
        return docs
    middle = F.least(F.col("start") + F.floor(F.col("size") / 2), F.greatest(_of_part([p.size for p in plans]) - 1, F.lit(0)))
    held = placed.select("row", "part", F.floor(middle / _of_part([p.width for p in plans])).alias("block"))
    return held.join(slot_schedule(spark, plans).select("part", "block"), ["part", "block"]).select("row.*")
