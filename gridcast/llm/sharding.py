"""Equal-sized shards by a k-d tree over document metadata.

Each tree node is cut in two at the median of its bytes along its widest
metadata dimension, until the leaves are down to the target size. Medians come
from histograms that Spark aggregates over all rows and that are narrowed round
by round; the driver only sees one row per node. The finished tree is a plain
column expression, so it can be applied to any number of rows, repeated ones
included.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.columns import computed_once
from gridcast.llm.running import bucket_bits, high_bits, running_start
from gridcast.session import run_name
from gridcast.sources.store import materialise

BINS = 1024
#: A cut may miss half of its node's bytes by this share of them.
TOLERANCE = 0.002
#: A leaf may be this much above the target size.
SLACK = 1.05
HIGHEST = 2 ** 62


@dataclass
class Level:
    """Cuts of one tree level, by node number."""

    dimension: list[int]
    cut: list[int]
    tie_cut: list[int]


@dataclass
class ShardTree:
    levels: list[Level] = field(default_factory=list)
    leaves: list[int] = field(default_factory=lambda: [0])


def byte_size(text: Column) -> Column:
    """UTF-8 bytes of a text plus one for its end; a NULL text counts as empty."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + F.lit(1)).cast("long")


def text_checksum(text: Column) -> Column:
    return F.crc32(F.coalesce(text, F.lit("")).cast("binary"))


def _string_position(value: Column) -> Column:
    """A number of its own for every string; NULL first. Hashes spread any set
    of values evenly, so sources that begin alike can be cut apart too."""
    return F.when(value.isNull(), F.lit(0).cast("long")).otherwise(F.greatest(F.shiftrightunsigned(F.xxhash64(value), 2), F.lit(1).cast("long")))


def shard_metadata(docs: DataFrame, row: Column | None = None) -> DataFrame:
    """The columns the tree works on: size, coordinates and a tie-breaker that
    keeps equal texts side by side. ``row`` is carried along as ``row``."""
    text = F.col("text")
    checksum = text_checksum(text)
    coordinates = F.array(_string_position(F.col("source")), _string_position(F.col("lang")), byte_size(text))
    tie = F.shiftleft(checksum, 24) + F.pmod(F.xxhash64("doc_id"), F.lit(2 ** 24))
    carried = [] if row is None else [row.alias("row")]
    return docs.select("doc_id", *carried, byte_size(text).alias("size"), checksum.alias("text_crc32"),
                       coordinates.alias("at"), tie.alias("tie"))


def _by_node(values: list[int], node: Column | None = None) -> Column:
    return F.get(F.array(*[F.lit(v).cast("long") for v in values]), (F.col("node") if node is None else node).cast("int"))


def _descend(df: DataFrame, level: Level) -> DataFrame:
    """Move every row to its child node."""
    def child(node: Column) -> Column:
        key = F.get(F.col("at"), _by_node(level.dimension, node).cast("int"))
        cut = _by_node(level.cut, node)
        left = (key < cut) | ((key == cut) & (F.col("tie") < _by_node(level.tie_cut, node)))
        return node * 2 + F.when(left, 0).otherwise(1)

    return df.withColumn("node", computed_once(F.col("node"), child))


def _narrow(df: DataFrame, key: Column, goal: dict[int, float], span: dict[int, tuple[int, int]],
            size: int, allowed: dict[int, float]) -> tuple[dict[int, int], dict[int, float]]:
    """Per node, the key at which the bytes below it reach ``goal``.

    ``span`` holds the lowest and highest key of each node. Every round splits
    the span into bins and goes on with the bin in which the goal lies, until
    that bin holds no more than ``allowed`` bytes or a single key. Returns the
    cuts, and the bytes still missing for nodes that end on a single heavy key.
    """
    low = {n: a for n, (a, _) in span.items()}
    width = {n: max(1, -(-(b - a + 1) // BINS)) for n, (a, b) in span.items()}
    missing = dict(goal)
    cuts: dict[int, int] = {}
    short: dict[int, float] = {}
    while low:
        lows, widths = ([d.get(n, other) for n in range(size)] for d, other in ((low, HIGHEST), (width, 1)))
        bins = F.floor((key - _by_node(lows)) / _by_node(widths))
        rows = (df.where((key >= _by_node(lows)) & (key < _by_node(lows) + F.lit(BINS) * _by_node(widths)))
                .groupBy("node", bins.alias("bin")).agg(F.sum("size").alias("bytes"), F.min(key).alias("low"), F.max(key).alias("high")))
        found: dict[int, list[tuple[int, int, int, int]]] = {}
        for r in rows.collect():  # at most BINS rows a node
            found.setdefault(r["node"], []).append((r["bin"], r["bytes"], r["low"], r["high"]))
        for n in list(low):
            for _, mass, first, last in sorted(found[n]):
                if mass >= missing[n]:
                    break
                missing[n] -= mass
            if mass <= allowed[n]:
                cuts[n] = last + 1 if missing[n] > mass / 2 else first
            elif first == last:
                cuts[n], short[n] = first, missing[n]
            else:  # only the keys that are there count, so few rounds do
                low[n], width[n] = first, -(-(last - first + 1) // BINS)
                continue
            del low[n]
    return cuts, short


def fit_shard_tree(metadata: DataFrame, target_bytes: float) -> ShardTree:
    """Split until every leaf is within five percent of ``target_bytes`` or
    below. ``metadata`` is :func:`shard_metadata`, best as a written table. A
    single document larger than the target stays a leaf of its own size."""
    tree = ShardTree()
    dims = range(3)
    df = metadata.withColumn("node", F.lit(0).cast("long"))
    whole: dict[int, float] = {}
    depth = 0
    while True:
        stats = df.groupBy("node").agg(
            F.sum("size").alias("bytes"), F.min("tie").alias("tie_low"), F.max("tie").alias("tie_high"),
            *[f(F.get("at", F.lit(d))).alias(f"{name}{d}") for d in dims for name, f in (("low", F.min), ("high", F.max))],
        ).collect()  # one row a node
        if not depth:
            if not stats:
                return tree
            depth = max(0, math.ceil(math.log2(max(1.0, stats[0]["bytes"] / target_bytes / SLACK))))
            whole = {d: max(1, stats[0][f"high{d}"] - stats[0][f"low{d}"]) for d in dims}
        size = 2 ** len(tree.levels)
        open_nodes = {r["node"]: r for r in stats if r["bytes"] > SLACK * target_bytes
                      and (r["tie_low"] != r["tie_high"] or any(r[f"low{d}"] != r[f"high{d}"] for d in dims))}
        if len(tree.levels) == depth or not open_nodes:
            tree.leaves = sorted(r["node"] for r in stats)
            return tree
        widest = {n: max(dims, key=lambda d, r=r: (r[f"high{d}"] - r[f"low{d}"]) / whole[d]) for n, r in open_nodes.items()}
        level = Level([widest.get(n, 0) for n in range(size)], [HIGHEST] * size, [0] * size)
        key = F.get("at", _by_node(level.dimension).cast("int"))
        allowed = {n: TOLERANCE * r["bytes"] for n, r in open_nodes.items()}
        span = {n: (r[f"low{widest[n]}"], r[f"high{widest[n]}"]) for n, r in open_nodes.items()}
        cuts, short = _narrow(df, key, {n: r["bytes"] / 2 for n, r in open_nodes.items()}, span, size, allowed)
        for n, cut in cuts.items():
            level.cut[n] = cut
        if short:
            ties = {n: (open_nodes[n]["tie_low"], open_nodes[n]["tie_high"]) for n in short}
            heavy = df.where(key == _by_node([cuts[n] if n in short else -1 for n in range(size)]))
            for n, cut in _narrow(heavy, F.col("tie"), short, ties, size, allowed)[0].items():
                level.tie_cut[n] = cut
        tree.levels.append(level)
        df = _descend(df, level)


def assign_shards(metadata: DataFrame, tree: ShardTree) -> DataFrame:
    """Add ``shard``, numbered from 0 in tree order."""
    df = metadata.withColumn("node", F.lit(0).cast("long"))
    for level in tree.levels:
        df = _descend(df, level)
    numbers = [0] * 2 ** len(tree.levels)
    for i, leaf in enumerate(tree.leaves):
        numbers[leaf] = i
    return df.withColumn("shard", _by_node(numbers).cast("int"))


def shard_documents(spark: SparkSession, docs: DataFrame, shards: int = 8, keep_rows: bool = False) -> DataFrame:
    """Deal documents into at most ``shards`` (a power of two) shards of nearly
    equal bytes, and number the documents of each shard without gaps from 0.

    Returns doc_id, size, text_crc32, shard, slot, and with ``keep_rows`` the
    whole input row as ``row``. NULL texts count as empty; NULL sources and
    languages come first in their dimension; repeated rows are dealt like any
    others and share a shard; an empty table gives an empty result.
    """
    metadata = materialise(spark, shard_metadata(docs, F.struct("*") if keep_rows else None),
                           run_name("shards"), "metadata")
    total = metadata.agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).first()
    tree = fit_shard_tree(metadata.drop("row"), max(1.0, (total["bytes"] or 0) / shards))
    dealt = assign_shards(metadata, tree)
    key = F.xxhash64("doc_id", "text_crc32")
    dealt = dealt.withColumn("key", key)
    slotted = running_start(dealt, "shard", high_bits(F.col("key"), bucket_bits(total["n"])),
                            [high_bits(F.col("key"), 63), "doc_id"], F.lit(1), "slot")
    return slotted.select("doc_id", "size", "text_crc32", "shard", F.col("slot").cast("long"),
                          *(["row"] if keep_rows else []))
