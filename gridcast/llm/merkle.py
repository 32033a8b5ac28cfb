"""A hash tree over a dataset, with a proof for every row.

Time-forward processing: nodes are labelled by level and place, and a queue
ordered by label delivers the digests of a run to its parent when the parent's
turn comes. A second sweep in reverse order hands every node the rest of its
proof. Trees are cut into blocks of 729 neighbouring nodes. Inside a block the
queue is a heap; between blocks it is a table that Spark sorts, so a tree may be
of any size and no task holds more than a block.
"""

from __future__ import annotations

import hashlib
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.session import run_name
from gridcast.sources.store import materialise

#: Nodes hashed together, and how many levels a block spans.
FAN, BLOCK_LEVELS = 3, 6
BLOCK = FAN ** BLOCK_LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PROOF = "array<struct<left: string, right: string>>"
PROOF_TYPE = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
Run = tuple[int, int, list[str]]
Proof = list[tuple[str, str]]


def field_text(value: Column) -> Column:
    """A value behind its length in bytes, so that neighbouring fields can't run
    into each other; ``-`` if NULL."""
    value = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of the values of one row, as lower-case hex."""
    return F.sha2(F.concat(*map(field_text, values)), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to beside the siblings of ``proof``."""
    return F.aggregate(proof, leaf, lambda digest, level: F.sha2(F.concat(level["left"], digest, level["right"]), 256))


def siblings_digest(proof: Column) -> Column:
    """One digest for all siblings of a proof, level by level, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["left"], level["right"])), ""), 256)


def _levels(size: int) -> int:
    """Levels between ``size`` nodes and one, within a block."""
    levels = 0
    while FAN ** levels < min(size, BLOCK):
        levels += 1
    return levels


def sweep_up(digests: list[str], levels: int) -> tuple[list[Run], str]:
    """Hash a block up by ``levels``: its runs in order of their parents' labels
    (level, place), and the last digest."""
    queue, runs = [(0, place, digest) for place, digest in enumerate(digests)], []
    while queue[0][0] < levels:
        level, parent = queue[0][0], queue[0][1] // FAN
        run = []
        while queue and queue[0][0] == level and queue[0][1] // FAN == parent:
            run.append(heappop(queue)[2])
        runs.append((level + 1, parent, run))
        heappush(queue, (level + 1, parent, hashlib.sha256("".join(run).encode()).hexdigest()))
    return runs, queue[0][2]


def sweep_down(runs: list[Run], levels: int, above: Proof) -> list[Proof]:
    """Proofs of a block's nodes, given the one of its last digest."""
    queue = [(-levels, 0, above)]
    for level, parent, run in reversed(runs):
        proof = heappop(queue)[2]
        for i in range(len(run)):
            heappush(queue, (1 - level, -(parent * FAN + i), [("".join(run[:i]), "".join(run[i + 1:])), *proof]))
    return [proof for _, _, proof in sorted(queue, reverse=True)]


def _rise(block: pa.Table) -> pa.Table:
    """A block as one node of the next round."""
    block = block.sort_by("place")
    size = block["size"][0].as_py()
    _, top = sweep_up(block["digest"].to_pylist(), _levels(size))
    return pa.table({"tree": block["tree"][:1], "place": block["block"][:1], "size": pa.array([-(-size // BLOCK)], pa.int64()), "digest": [top]})


def _sink(block: pa.Table, above: pa.Table) -> pa.Table:
    """The nodes of a block with their proofs and the root of their tree."""
    block, levels = block.sort_by("place"), _levels(block["size"][0].as_py())
    runs, _ = sweep_up(block["digest"].to_pylist(), levels)
    proofs = sweep_down(runs, levels, [(s["left"], s["right"]) for s in above["proof"][0].as_py()])
    ends = np.cumsum([0, *map(len, proofs)])
    left, right = ([level[side] for proof in proofs for level in proof] for side in (0, 1))
    steps = pa.StructArray.from_arrays([pa.array(left, pa.string()), pa.array(right, pa.string())], fields=list(PROOF_TYPE.value_type))
    subroot = pa.array(above["subroot"].to_pylist() * len(block), pa.string())
    return (block.select(["tree", "place", "digest", "row"]).append_column("subroot", subroot)
            .append_column("proof", pa.ListArray.from_arrays(pa.array(ends, pa.int32()), steps)))


def _placed(spark: SparkSession, nodes: DataFrame, order: list[str], job: str, name: str) -> DataFrame:
    """Number the nodes of every tree from 0 on in ``order``, and add its size.
    Ranges of nodes are counted first, so no task holds a whole tree."""
    ranged = nodes.repartitionByRange("tree", *order).withColumn("part", F.spark_partition_id())
    ranged = materialise(spark, ranged, job, f"{name}-ranges")
    tree = Window.partitionBy("tree")
    before = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy("tree", "part").agg(F.count("*").alias("n")).select(
        "tree", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"), F.sum("n").over(tree).alias("size"))
    inside = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order))
    placed = ranged.join(parts, ["tree", "part"]).withColumn("place", (F.col("before") + inside - 1).cast("long"))
    return materialise(spark, placed.select("tree", "place", "size", "digest", "row"), job, f"{name}-0")


def _blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / BLOCK))


def _climb(spark: SparkSession, nodes: DataFrame, job: str, name: str) -> list[DataFrame]:
    """Nodes of every round, down to one per tree."""
    rounds = [nodes]
    while (rounds[-1].agg(F.max("size")).first()[0] or 1) > 1:
        up = _blocks(rounds[-1].drop("row")).groupBy("tree", "block").applyInArrow(_rise, "tree string, place long, size long, digest string")
        rounds.append(materialise(spark, up.withColumn("row", F.lit(None).cast("int")), job, f"{name}-{len(rounds)}"))
    return rounds


def _descend(spark: SparkSession, rounds: list[DataFrame], above: DataFrame, job: str, name: str) -> DataFrame:
    """Proofs of the first round's nodes, from those of the last: tree, place,
    digest, row, subroot and proof. ``above`` has tree, place, subroot, proof."""
    def sink(nodes: DataFrame, above: DataFrame) -> DataFrame:
        kind = nodes.schema["row"].dataType.simpleString()
        return (_blocks(nodes).groupBy("tree", "block").cogroup(above.groupBy("tree", "place"))
                .applyInArrow(_sink, f"tree string, place long, digest string, row {kind}, subroot string, proof {PROOF}"))

    for i, nodes in reversed(list(enumerate(rounds[1:-1], 1))):
        above = materialise(spark, sink(nodes, above).select("tree", "place", "subroot", "proof"), job, f"{name}-proofs-{i}")
    return sink(rounds[0], above)


def build_manifest(spark: SparkSession, docs: DataFrame, kept: dict[str, Column] | None = None) -> DataFrame:
    """A Merkle tree over ``docs`` with the proof of every row: doc_id, leaf,
    subroot, root, proof, then the columns of ``kept``.

    A leaf is the digest of doc_id, source, lang, n_chars and text. The leaves
    of a source ascend by doc_id; every three neighbours, the last run perhaps
    fewer, become one node until the source's subroot is left. Subroots ascend
    by source and lead to the root in the same way. A proof has, for each level,
    the digests left and right of the own node, joined. :func:`fold_proof` leads
    from a leaf to the root; ``kept`` may hold leaves computed otherwise, to be
    checked against it.

    A NULL source is one of its own and comes first, and so does a NULL doc_id;
    NULL and empty values differ. Rows that share a doc_id ascend by leaf;
    repeated rows have a leaf each. An empty table gives an empty result.
    """
    kept, job = kept or {}, run_name("merkle")
    tree = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))  # in the order of sources
    row = F.struct(F.col("doc_id").cast("long").alias("doc_id"), *[value.alias(f"kept_{i}") for i, value in enumerate(kept.values())])
    leaves = docs.select(tree.alias("tree"), leaf_digest(*map(F.col, FIELDS)).alias("digest"), row.alias("row"))
    rounds = _climb(spark, _placed(spark, leaves, ["row.doc_id", "digest"], job, "leaves"), job, "leaves")

    subroots = rounds[-1].select(F.lit("all").alias("tree"), "digest", F.col("tree").alias("row"))
    upper = _climb(spark, _placed(spark, subroots, ["row"], job, "sources"), job, "sources")
    top = upper[-1].select("tree", "place", F.col("digest").alias("subroot"), F.array().cast(PROOF).alias("proof"))
    roots, root = _descend(spark, upper, top, job, "sources"), upper[-1].first()
    above = roots.select(F.col("row").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("digest").alias("subroot"), "proof")
    found = _descend(spark, rounds, materialise(spark, above, job, "source-proofs"), job, "leaves")
    return found.select("row.doc_id", F.col("digest").alias("leaf"), "subroot", F.lit(root["digest"] if root else None).cast("string").alias("root"), "proof",
                        *[F.col(f"row.kept_{i}").alias(name) for i, name in enumerate(kept)])
