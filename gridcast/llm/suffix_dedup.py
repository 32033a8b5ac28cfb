"""Remove text that occurs more than once, by sorting suffixes in blocks.

Windows of a text that share a key (see :mod:`gridcast.llm.repeats`) form a
suffix bucket. Buckets whose key comes up once can't repeat and are never built.
The others are dealt to tasks, where whole buckets are sorted a few megabytes at
a time. A bucket larger than that, such as the surroundings of a line that a
large part of all documents share, is split into its single windows, which Spark
counts by their hashes. So memory stays bounded however large the corpus is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm import repeats
from gridcast.llm.batches import slices
from gridcast.llm.suffix_sort import repeated_windows
from gridcast.session import run_name
from gridcast.sources.store import materialise

#: Length in bytes of the grams that name a bucket.
GRAM = 40
#: Bytes of text sorted at once, and the largest bucket that is sorted.
BLOCK_BYTES = 2 << 20
#: Two random numbers for every byte value.
BYTES, MORE_BYTES = np.random.default_rng(7).integers(0, 2 ** 64, (2, 256), np.uint64)
NO_ID = -2 ** 63
PIECES = "doc_id long, text_key long, start int, key long, piece_key long, piece binary"


def _describe(window: int):
    def describe(text: bytes) -> tuple[int, str, tuple]:
        runs = repeats.window_runs(np.frombuffer(text, np.uint8), lambda s: BYTES[s], window, GRAM)
        return len(text), hashlib.sha256(text).hexdigest(), runs
    return describe


def _pieces(window: int):
    """The text of every run: its windows, to the end of the last one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, most=1 << 20):
            rows = []
            for doc, key, text, runs in zip(*(part.column(c).to_pylist() for c in ("doc_id", "text_key", "text", "runs")), strict=True):
                for r in runs:
                    piece = text[r["start"]:r["stop"] + window - 1]
                    rows.append((doc, key, r["start"], r["key"], xxhash.xxh3_64_intdigest(piece) - 2 ** 63, piece))
            columns = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()), strict=True)],
                                             ["doc_id", "text_key", "start", "key", "piece_key", "piece"])
    return run


def _windows(pieces: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The joined pieces and, for each window inside one: its piece, its place
    there and its place in the joined text."""
    sizes = np.array([len(p) for p in pieces])
    counts = sizes - window + 1
    owner = np.repeat(np.arange(len(pieces)), counts)
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.frombuffer(b"".join(pieces), np.uint8), owner, within, (np.cumsum(sizes) - sizes)[owner] + within


def _hash_windows(window: int):
    """Every window of every piece by two hashes, with the piece's count."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "piece", repeats.TILE):
            text, owner, within, at = _windows(part.column("piece").to_pylist(), window)
            hashes = [pa.array(repeats.gram_hashes(table[text], window, base)[at].view(np.int64)) for base, table in enumerate((BYTES, MORE_BYTES))]
            yield pa.RecordBatch.from_arrays([part.column("piece_key").take(pa.array(owner)), part.column("n").take(pa.array(owner)),
                                              pa.array(within.astype(np.int32)), *hashes], ["piece_key", "n", "first", "hash", "more_hash"])
    return run


def _sort_buckets(window: int, block_bytes: int):
    """Per piece, the runs of its windows that occur elsewhere. Pieces come
    bucket by bucket; a block holds whole buckets."""
    def sort(pieces: list[tuple[int, bytes, int]]) -> pa.RecordBatch:
        text, owner, within, at = _windows([p for _, p, _ in pieces], window)
        again = repeated_windows(text, at, window) | np.array([n > 1 for _, _, n in pieces])[owner]
        # Runs of repeated windows inside one piece.
        edge = np.concatenate([[True], owner[1:] != owner[:-1]])
        before = np.concatenate([[False], again[:-1]]) & ~edge
        after = np.concatenate([again[1:], [False]]) & ~np.concatenate([edge[1:], [True]])
        first, last = np.flatnonzero(again & ~before), np.flatnonzero(again & ~after)
        keys = np.array([k for k, _, _ in pieces], np.int64)
        return pa.RecordBatch.from_arrays([pa.array(keys[owner[first]]), pa.array(within[first].astype(np.int32)), pa.array((within[last] + 1).astype(np.int32))],
                                          ["piece_key", "first", "last"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, bucket = [], 0, None
        for part in slices(batches, "piece", 1 << 20):
            for key, piece_key, piece, n in zip(*(part.column(c).to_pylist() for c in ("key", "piece_key", "piece", "n")), strict=True):
                if key != bucket and size > block_bytes:
                    yield sort(held)
                    held, size = [], 0
                held.append((piece_key, piece, n))
                size, bucket = size + len(piece), key
        if held:
            yield sort(held)
    return run


def _cut(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            out = []
            for text, runs in zip(part.column("text"), part.column("runs"), strict=True):
                text = np.frombuffer(text.as_py(), np.uint8)
                gone = repeats.covered(np.asarray(runs.values.field("start")), np.asarray(runs.values.field("stop")), window, len(text))
                spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                out.append((int(gone.sum()), spans, hashlib.sha256(text[~gone].tobytes()).hexdigest()))
            removed, spans, kept = zip(*out, strict=True)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("text_key"), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept)],
                                             ["doc_id", "text_key", "n_gone", "n_runs", "kept"])
    return run


def _split_buckets(spark: SparkSession, buckets: DataFrame, window: int, job: str) -> DataFrame:
    """What :func:`_sort_buckets` finds, for buckets of any size."""
    windows = materialise(spark, buckets.mapInArrow(_hash_windows(window), "piece_key long, n long, first int, hash long, more_hash long"), job, "windows")
    again = windows.groupBy("hash", "more_hash").agg(F.sum("n").alias("n")).where("n > 1").drop("n")
    # As a written table, so that Spark can split a window that very many pieces have.
    again = materialise(spark, again, job, "repeated-windows")
    return windows.join(again, ["hash", "more_hash"]).select("piece_key", "first", (F.col("first") + 1).alias("last"))


def remove_repeated_text(spark: SparkSession, docs: DataFrame, window: int = 200, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Remove every byte inside a string of ``window`` bytes that also starts
    anywhere else, in the same document or another.

    Returns doc_id, n_bytes, n_removed, n_spans (removed runs) and kept_sha256
    of the kept bytes. Strings are judged on the input and never cross
    documents. NULL texts are empty; rows without doc_id take part like any
    others; of repeated rows each is a place of its own, so both lose their
    text; an empty table gives an empty result. Strings are compared byte by
    byte, in buckets of more than ``block_bytes`` by 128-bit hashes.
    """
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
    job = run_name("suffix-dedup")
    seen = materialise(spark, repeats.summarise(docs, _describe(window)), job, "runs")
    # Copies of a whole text lose all of it. One of them stands for all when others are compared.
    texts = seen.groupBy("digest").agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_id"))
    runs = (seen.join(texts, "digest").where("doc_id = first_id")
            .select("doc_id", "text_key", F.explode("runs").alias("r")).select("doc_id", "text_key", "r.*"))
    # As a written table, so that Spark can split a key with very many runs.
    held = F.sum(F.col("stop") - F.col("start") + window - 1)
    open_keys = materialise(spark, runs.groupBy("key").agg(F.count("*").alias("n"), (held > block_bytes).alias("large")).where("n > 1").drop("n"), job, "keys")
    level = materialise(spark, repeats.with_texts(repeats.keyed_texts(docs), runs.join(open_keys, "key"), ["key", "large", "start", "stop"]), job, "candidates")

    pieces = level.mapInArrow(_pieces(window), PIECES)

    def buckets(large: bool) -> DataFrame:
        # Runs are left out before their text is cut, not after.
        part = level.withColumn("runs", F.filter("runs", lambda r: r["large"] == large)).where(F.size("runs") > 0)
        return part.mapInArrow(_pieces(window), PIECES).groupBy("key", "piece_key").agg(F.count("*").alias("n"), F.max("piece").alias("piece"))

    found = (buckets(large=False).repartition("key").sortWithinPartitions("key").select("key", "piece_key", "piece", "n")
             .mapInArrow(_sort_buckets(window, block_bytes), "piece_key long, first int, last int"))
    if not open_keys.where("large").isEmpty():
        found = found.unionByName(_split_buckets(spark, buckets(large=True), window, job))
    # One row per piece, so that its copies don't multiply; as a written table, so that Spark can split a piece with very many.
    found = materialise(spark, found.groupBy("piece_key").agg(F.collect_list(F.struct("first", "last")).alias("found")), job, "found")
    shifted = F.transform("found", lambda f: F.struct((F.col("start") + f["first"]).alias("start"), (F.col("start") + f["last"]).alias("stop")))
    again = (pieces.select("doc_id", "text_key", "start", "piece_key").join(found, "piece_key")
             .groupBy("doc_id", "text_key").agg(F.flatten(F.collect_list(shifted)).alias("runs")))
    changed = (level.drop("runs").join(again, ["doc_id", "text_key"])
               .mapInArrow(_cut(window), "doc_id long, text_key long, n_gone long, n_runs long, kept string").dropDuplicates(["doc_id", "text_key"]))
    gone = (F.col("copies") > 1) & (F.col("size") >= window)
    none = F.lit(0).cast("long")
    return seen.drop("runs").join(texts, "digest").join(changed, ["doc_id", "text_key"], "left").select(
        F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"), F.col("size").alias("n_bytes"),
        F.when(gone, F.col("size")).otherwise(F.coalesce("n_gone", none)).alias("n_removed"),
        F.when(gone, F.lit(1).cast("long")).otherwise(F.coalesce("n_runs", none)).alias("n_spans"),
        F.when(gone, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept", "digest")).alias("kept_sha256"))
