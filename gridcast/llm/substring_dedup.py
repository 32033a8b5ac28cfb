"""Remove passages that an earlier document already has, by level-wise doubling.

Half-length windows are tried first. Only where one comes up in another document
are windows of twice the length looked at, so most of a corpus never gets past
the first level.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm import repeats
from gridcast.llm.batches import slices
from gridcast.session import run_name
from gridcast.sources.store import materialise


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def _digest(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def repeated_elsewhere(spark: SparkSession, windows: DataFrame, job: str, name: str) -> DataFrame:
    """Rows of ``windows`` (doc_id, key, ...) whose key other documents have too,
    with ``first_id``, the smallest id that has it. The keys are written as a
    table, so that Spark can split one with very many windows."""
    keys = windows.groupBy("key").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).where("first_id < last_id")
    return windows.join(materialise(spark, keys.drop("last_id"), job, name), "key")


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every word inside a window of ``window`` words that a document with
    a smaller id has as well.

    Returns doc_id, n_words, n_removed and kept_sha256 of the kept words joined
    by spaces. Words are runs without ASCII white space; NULL texts have none.
    Windows are compared by 64-bit hashes. Rows without doc_id are left whole
    and repeat nothing; rows that share an id don't count as earlier than each
    other; an empty table gives an empty result.
    """
    half = window // 2

    def describe(text: bytes) -> tuple[int, str, tuple]:
        words = text.split()
        return len(words), _digest(words), repeats.window_runs(_hashes(words), lambda h: h, window, half)

    job = run_name("substring-dedup")
    seen = materialise(spark, repeats.summarise(docs, describe), job, "half-windows")
    # A whole copy of an earlier document goes without a look at its windows.
    named = seen.where("doc_id is not null")
    firsts = named.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    marked = seen.drop("runs").join(firsts, "digest", "left").withColumn("copy", F.coalesce(F.col("doc_id") > F.col("first_id"), F.lit(False)))
    kept = named.join(firsts, "digest").where("doc_id = first_id").select("doc_id", "text_key", F.explode("runs").alias("r")).select("doc_id", "text_key", "r.*")

    level = repeats.with_texts(repeats.keyed_texts(docs), repeated_elsewhere(spark, kept, job, "half-keys"), ["start", "stop"])
    level = materialise(spark, level, job, "candidates")

    def full_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            for doc, key, text, runs in zip(*(part.column(c) for c in ("doc_id", "text_key", "text", "runs")), strict=True):
                starts, stops = (np.asarray(runs.values.field(c)) for c in ("start", "stop"))
                hashes = _hashes(text.as_py().split())
                at = np.flatnonzero(repeats.covered(starts, stops, 1, len(hashes)))
                for i in range(0, len(at), repeats.TILE):
                    some = at[i:i + repeats.TILE]
                    lo = some[0]
                    found = [repeats.gram_hashes(hashes[a:a + repeats.TILE + window - 1], window) for a in range(lo, some[-1] + 1, repeats.TILE)]
                    found = np.concatenate(found)[some - lo]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(some), doc.as_py())), pa.array(np.full(len(some), key.as_py())), pa.array(found.view(np.int64)), pa.array(some.astype(np.int32))],
                        ["doc_id", "text_key", "key", "start"])

    windows = level.mapInArrow(full_windows, "doc_id long, text_key long, key long, start int")
    later = repeated_elsewhere(spark, windows, job, "keys").where("doc_id > first_id")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            removed, digests = [], []
            for text, runs in zip(part.column("text"), part.column("runs"), strict=True):
                words, starts = text.as_py().split(), np.asarray(runs.values.field("start"))
                gone = repeats.covered(starts, starts + 1, window, len(words))
                removed.append(int(gone.sum()))
                digests.append(_digest(list(compress(words, ~gone))))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("text_key"), pa.array(removed, pa.int64()), pa.array(digests)],
                                             ["doc_id", "text_key", "n_gone", "kept"])

    changed = repeats.with_texts(level.drop("runs"), later, ["start"]).mapInArrow(cut, "doc_id long, text_key long, n_gone long, kept string").dropDuplicates(["doc_id", "text_key"])
    gone = F.col("copy") & (F.col("size") >= window)
    return marked.join(changed, ["doc_id", "text_key"], "left").select(
        "doc_id", F.col("size").alias("n_words"),
        F.when(gone, F.col("size")).otherwise(F.coalesce("n_gone", F.lit(0))).cast("long").alias("n_removed"),
        F.when(gone, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept", "digest")).alias("kept_sha256"))
