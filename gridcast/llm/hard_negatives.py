"""Hard negatives for contrastive training, by Fagin's threshold algorithm.

All rows are dealt into blocks and every block meets the anchors in chunks.
In a block, each dimension has its candidates sorted by component. They are read
from the end that suits the sign of the anchor's component, and rows met there
are scored in full. No unmet row can score above the sum of what the lists have
come down to, so reading stops once that sum is below everything still wanted.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.session import run_name
from gridcast.sources.store import materialise

#: Rows in a block and anchors in a chunk, on average. Both bound memory.
BLOCK_ROWS, CHUNK_ROWS = 4096, 16384
#: Rows read first from every sorted list; each later step reads twice as many.
FIRST_READ = 32
#: Components are scored as whole numbers of 1/SCALE.
SCALE = 256
ALL = (-2 ** 63, 2 ** 63 - 1)


class SortedLists:
    """The rows of a block, sorted by every dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.order = np.argsort(vectors, axis=0).astype(np.int32)

    def best(self, anchor: np.ndarray, windows: list[tuple[int, int]], k: int, allowed: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For every window (lowest and highest score), ids and scores of the
        ``k`` best ``allowed`` rows inside, equal scores by smaller id."""
        size, dims = len(self.ids), np.flatnonzero(anchor)
        met, rows, scores = np.zeros(size, bool), np.zeros(0, np.int64), np.zeros(0, self.vectors.dtype)
        start, step = 0, FIRST_READ if len(dims) else size
        while start < size:
            depth = np.arange(start, min(start + step, size))[:, None]
            at = np.where(anchor[dims] > 0, size - 1 - depth, depth)
            new = np.zeros(size, bool)
            new[self.order[at, dims] if len(dims) else slice(None)] = True
            new = np.flatnonzero(new & ~met & allowed)
            met[new] = True
            rows, scores = np.concatenate([rows, new]), np.concatenate([scores, self.vectors[new] @ anchor])
            threshold = (self.vectors[self.order[at[-1], dims], dims] * anchor[dims]).sum()
            if all(threshold < self._kth(scores, low, high, k) for low, high in windows):
                break
            start, step = start + step, 2 * step
        found = []
        for low, high in windows:
            inside = np.flatnonzero((scores >= low) & (scores <= high))
            first = inside[np.lexsort((self.ids[rows[inside]], -scores[inside]))[:k]]
            found.append((self.ids[rows[first]], scores[first].astype(np.int64)))
        return found

    @staticmethod
    def _kth(scores: np.ndarray, low: int, high: int, k: int) -> float:
        """The score that an unmet row must reach to change a window's result."""
        inside = scores[(scores >= low) & (scores <= high)]
        return np.partition(inside, -k)[-k] if len(inside) >= k else low


def _matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Lists of whole numbers as matrices of one width, short lists filled up with 0."""
    lists = [c.combine_chunks() for c in columns]
    sizes = [np.diff(x.offsets.to_numpy()) for x in lists]
    width = max(int(s.max(initial=0)) for s in sizes)
    out = []
    for values, size in zip(lists, sizes, strict=True):
        matrix = np.zeros((len(size), width), np.int64)
        matrix[np.arange(width) < size[:, None]] = values.flatten().to_numpy()
        out.append(matrix)
    # Doubles are faster, and exact while no score can pass 2**53.
    most = [float(np.abs(m.astype(float)).max(initial=0)) for m in out]
    return [m.astype(float) for m in out] if most[0] * most[-1] * width < 2 ** 53 else out


def _positives(k: int, anchors: pa.Table, rows: pa.Table) -> pa.Table:
    """The block's ``k`` best other rows of every anchor's own label."""
    wanted, vectors = _matrices(anchors["vector"], rows["vector"])
    labels, ids = np.array(rows["label"].to_pylist(), object), rows["vec_id"].to_numpy()
    lists = {label: SortedLists(ids[labels == label], vectors[labels == label]) for label in set(labels)}
    out = []
    for anchor, label, vector in zip(anchors["vec_id"].to_pylist(), anchors["label"].to_pylist(), wanted, strict=True):
        if label in lists:
            (found, scores), = lists[label].best(vector, [ALL], k, lists[label].ids != anchor)
            out += [(anchor, i, s) for i, s in zip(found.tolist(), scores.tolist(), strict=True)]
    return pa.table([pa.array(c, pa.int64()) for c in zip(*out, strict=True)] if out else [pa.array([], pa.int64())] * 3, ["anchor_id", "positive_id", "positive_score"])


def _negatives(k: int, low: int, high: int, anchors: pa.Table, rows: pa.Table) -> pa.Table:
    """The block's ``k`` best rows of other labels in the window of every positive."""
    wanted, vectors = _matrices(anchors["vector"], rows["vector"])
    labels, lists = np.array(rows["label"].to_pylist(), object), SortedLists(rows["vec_id"].to_numpy(), vectors)
    other, out = {label: labels != label for label in set(anchors["label"].to_pylist())}, []
    for anchor, label, vector, positives in zip(anchors["vec_id"].to_pylist(), anchors["label"].to_pylist(), wanted, anchors["positives"].to_pylist(), strict=True):
        open_ = [(p["id"], p["score"], (-(-low * p["score"] // 100), high * p["score"] // 100)) for p in positives]
        open_ = [p for p in open_ if p[2][0] <= p[2][1]]
        if open_:
            best = lists.best(vector, [window for *_, window in open_], k, other[label])
            out += [(anchor, positive, score, i, s) for (positive, score, _), (found, scores) in zip(open_, best, strict=True)
                    for i, s in zip(found.tolist(), scores.tolist(), strict=True)]
    names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
    return pa.table([pa.array(c, pa.int64()) for c in zip(*out, strict=True)] if out else [pa.array([], pa.int64())] * 5, names)


def _ranked(found: DataFrame, keys: list[str], what: str, k: int) -> DataFrame:
    """The ``k`` best of what the blocks found, with their rank."""
    order = Window.partitionBy(*keys).orderBy(F.desc(f"{what}_score"), f"{what}_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(spark: SparkSession, vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                        low: int = 50, high: int = 95) -> DataFrame:
    """For every anchor and each of its ``positives`` closest rows of the same
    label, the ``negatives`` closest rows of other labels that score between
    ``low`` and ``high`` percent of the positive: anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score.

    ``vectors`` has vec_id, embedding and label. A score is the inner product of
    components rounded down to 1/256, as a whole number that must fit in a long;
    equal scores go by smaller vec_id. All rows are searched and results are
    exact. Rows with a NULL vec_id, label or vector, or a component that is NULL
    or not finite, take no part; short vectors count as filled up with 0. Rows
    with one vec_id count once, as the one with the least label and vector. An
    anchor without positives, a positive that no row suits, and an empty table
    give no rows.
    """
    job = run_name("hard-negatives")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()).where(F.coalesce(finite, F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    each = kept.select(F.col("vec_id").cast("long").alias("vec_id"), is_anchor.alias("anchor"), F.struct(F.col("label").cast("string").alias("label"), whole.alias("vector")).alias("row"))
    each = materialise(spark, each.groupBy("vec_id").agg(F.min("row").alias("row"), F.max("anchor").alias("anchor")).select("vec_id", "row.*", "anchor"), job, "vectors")
    sizes = each.agg(F.count("*").alias("rows"), F.count_if("anchor").alias("anchors")).first()
    blocks, chunks = max(1, -(-sizes["rows"] // BLOCK_ROWS)), max(1, -(-sizes["anchors"] // CHUNK_ROWS))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    rows = each.select("vec_id", "label", "vector", block.alias("block"), every(chunks).alias("chunk")).groupBy("block", "chunk")
    anchors = each.where("anchor").select("vec_id", "label", "vector", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(chunks)).cast("int").alias("chunk"))

    def search(anchors: DataFrame, run, schema: str) -> DataFrame:
        return anchors.select("*", every(blocks).alias("block")).groupBy("block", "chunk").cogroup(rows).applyInArrow(run, schema)

    near = search(anchors, lambda a, r: _positives(positives, a, r), "anchor_id long, positive_id long, positive_score long")
    near = _ranked(near, ["anchor_id"], "positive", positives).groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives"))
    near = materialise(spark, anchors.join(near, "vec_id"), job, "positives")
    far = search(near, lambda a, r: _negatives(negatives, low, high, a, r),
                 "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return _ranked(far, ["anchor_id", "positive_id"], "negative", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
