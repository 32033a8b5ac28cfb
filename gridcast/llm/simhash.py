"""Near-duplicate documents by SimHash fingerprints in vantage-point trees.

A fingerprint's 64 bits are the majority bits of the hashes of a text's word
shingles. Distinct fingerprints are dealt into shards by their distance from
vantage points. One that lies near a boundary is also sent as a query to the
shards behind it, so every pair within the distance meets in a shard. There the
same search goes on in memory and yields links between classes of texts, never
all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.batches import slices
from gridcast.llm.components import connected_components
from gridcast.session import run_name
from gridcast.sources.store import materialise

SEED = 42
#: Distinct fingerprints that a shard should hold.
SHARD_ROWS = 20_000
#: Fingerprints sampled for the tree over the shards: at least so many, and so many a shard.
TREE_SAMPLE, SHARD_SAMPLE = 50_000, 16
#: Pairs compared at once inside a shard.
BLOCK = 1 << 20


def fingerprint(text: bytes | None, shingle: int) -> int:
    """Majority bits over the XXH64 hashes of all shingles, repeats included."""
    words = (text or b"").lower().split()  # on bytes, both touch ASCII only
    if not words:
        return 0
    parts = zip(*(words[i:] for i in range(shingle)), strict=False) if len(words) > shingle else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, parts), repeat(SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        block = hashes[at:at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and the fingerprint of the whole text as a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = np.array([fingerprint(t.as_py(), shingle) for t in part.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).mapInArrow(run, "doc_id long, fp long")


@dataclass
class Vantage:
    """An inner node: fingerprints within ``radius`` of ``point`` lie inside."""

    point: np.uint64
    radius: int
    inside: Vantage | int
    outside: Vantage | int


def _distance(fps: np.ndarray, point: np.uint64) -> np.ndarray:
    return np.bitwise_count(fps ^ point).astype(np.int64)


def _choose(fps: np.ndarray) -> tuple[np.uint64, int] | None:
    """A vantage point and radius that split ``fps`` evenly, or None."""
    best, split = 0, None
    for point in fps[:: max(1, len(fps) // 7)]:
        away = _distance(fps, point)
        radius = int(np.median(away))
        for r in (radius - 1, radius):
            inside = int((away <= r).sum())
            if min(inside, len(fps) - inside) > best:
                best, split = min(inside, len(fps) - inside), (point, r)
    return split


def build_tree(sample: np.ndarray, shards: int) -> Vantage | int:
    """A tree with about ``shards`` leaves, numbered from 0, split by the sample."""
    numbers = iter(range(2 * shards))

    def grow(fps: np.ndarray, wanted: int) -> Vantage | int:
        if wanted < 2 or len(fps) < 8 or (split := _choose(fps)) is None:
            return next(numbers)
        inside = _distance(fps, split[0]) <= split[1]
        return Vantage(*split, grow(fps[inside], wanted // 2), grow(fps[~inside], wanted - wanted // 2))

    return grow(sample, shards)


def route(tree: Vantage | int, fps: np.ndarray, most: int) -> Iterator[tuple[int, np.ndarray, bool]]:
    """Shards for ``fps``: (shard, indexes, at home). A fingerprint has one home.
    It visits others as a query where the triangle inequality allows a partner;
    of two partners on either side of a boundary only the outer one visits."""
    def go(node: Vantage | int, at: np.ndarray, home: bool) -> Iterator[tuple[int, np.ndarray, bool]]:
        if not len(at):
            return
        if isinstance(node, int):
            yield node, at, home
            return
        away = _distance(fps[at], node.point)
        inside = away <= node.radius
        if home:
            yield from go(node.inside, at[inside], True)
            yield from go(node.outside, at[~inside], True)
            yield from go(node.inside, at[~inside & (away <= node.radius + most)], False)
        else:
            yield from go(node.inside, at[away <= node.radius + most], False)
            yield from go(node.outside, at[away > node.radius - most], False)

    yield from go(tree, np.arange(len(fps)), True)


def near_pairs(points: np.ndarray, queries: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs (point, query) within ``most`` bits, by recursive vantage splits."""
    def go(p: np.ndarray, q: np.ndarray, depth: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if not len(p) or not len(q):
            return
        if len(p) > 256 and len(p) * len(q) > BLOCK and depth < 40 and (split := _choose(points[p])) is not None:
            of_p, of_q = _distance(points[p], split[0]), _distance(queries[q], split[0])
            yield from go(p[of_p <= split[1]], q[of_q <= split[1] + most], depth + 1)
            yield from go(p[of_p > split[1]], q[of_q > split[1] - most], depth + 1)
            return
        step = max(1, BLOCK // len(q))
        for i in range(0, len(p), step):
            near = np.bitwise_count(points[p[i:i + step], None] ^ queries[None, q]) <= most
            a, b = np.nonzero(near)
            yield p[i + a], q[b]

    yield from go(np.arange(len(points)), np.arange(len(queries)), 0)


def _join_sets(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the sets of a[i] and b[i]; ``parent`` maps every node to its root."""
    while True:
        low, high = np.minimum(parent[a], parent[b]), np.maximum(parent[a], parent[b])
        if (low == high).all():
            return parent
        np.minimum.at(parent, high, low)
        while (parent[parent] != parent).any():
            parent = parent[parent]


def _shard_links(rows: pd.DataFrame, most: int) -> pd.DataFrame:
    """Links that join all near fingerprints of one shard, at most one a row."""
    rows = rows.sort_values("home", ascending=False, kind="stable")
    fps, home = rows["fp"].to_numpy().view(np.uint64), int(rows["home"].sum())
    parent, held, count = np.arange(len(fps)), [], 0
    for p, q in near_pairs(fps[:home], fps, most):
        held.append((p, q))
        count += len(p)
        if count > BLOCK:
            parent, held, count = _join_sets(parent, *map(np.concatenate, zip(*held, strict=True))), [], 0
    if held:
        parent = _join_sets(parent, *map(np.concatenate, zip(*held, strict=True)))
    node, linked = rows["node"].to_numpy(), np.flatnonzero(parent != np.arange(len(fps)))
    return pd.DataFrame({"a": node[linked], "b": node[parent[linked]]})


def fingerprint_links(spark: SparkSession, distinct: DataFrame, most: int) -> DataFrame:
    """Links a, b between nodes whose fingerprints differ in ``most`` bits or
    fewer. ``distinct``: fp and node, each once."""
    n = distinct.count()
    shards = max(6, n // SHARD_ROWS)
    share = min(1.0, max(TREE_SAMPLE, SHARD_SAMPLE * shards) / max(n, 1))
    sample = distinct.where(F.pmod(F.xxhash64("fp"), F.lit(1_000_000)) < share * 1_000_000).select("fp").toPandas()["fp"]
    tree = build_tree(np.sort(sample.to_numpy(np.int64)).view(np.uint64), shards)

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            for shard, at, home in route(tree, f["fp"].to_numpy().view(np.uint64), most):
                yield f.iloc[at].assign(shard=shard, home=home)

    dealt = distinct.select("fp", "node").mapInPandas(deal, "fp long, node long, shard int, home boolean")
    return dealt.groupBy("shard").applyInPandas(lambda rows: _shard_links(rows, most), "a long, b long")


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle: int = 3, most: int = 2) -> DataFrame:
    """Every document with its fingerprint and the group it belongs to.

    Returns doc_id, fingerprint (16 hexadecimal digits) and component_id: the
    smallest doc_id that can be reached over links of ``most`` bits or fewer.
    Texts without words, NULL ones too, have fingerprint zero and are linked
    like any others. A row without doc_id keeps its fingerprint and belongs to
    no group; a repeated id counts as several documents; an empty table gives an
    empty result.
    """
    found = materialise(spark, fingerprints(docs, shingle), run_name("simhash"), "fingerprints")
    nodes = materialise(spark, found.where("doc_id is not null").groupBy("fp").agg(F.min("doc_id").alias("node")), run_name("simhash"), "nodes")
    links = fingerprint_links(spark, nodes, most)
    groups = connected_components(spark, links)
    heads = nodes.join(groups, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"))
    return found.join(heads, "fp", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))
