"""Find the windows of a corpus that may repeat, from a small share of its content.

A window's key is the least hash among the shorter grams inside it. Equal
windows have equal keys, and neighbouring windows mostly share one, so a text
shrinks to a few runs of windows. Only runs whose key comes up again elsewhere
are looked at in full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.batches import slices

#: Bases of two independent hashes.
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
#: Windows worked on at once, which bounds the memory of a long text.
TILE = 1 << 18
RUNS = pa.list_(pa.struct([("key", pa.int64()), ("start", pa.int32()), ("stop", pa.int32())]))
RUNS_DDL = "array<struct<key: long, start: int, stop: int>>"


def _powers(base: int, n: int = TILE + (1 << 10)) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


RISING, FALLING = [_powers(b) for b in BASES], [_powers(pow(b, -1, 2 ** 64)) for b in BASES]


def gram_hashes(symbols: np.ndarray, n: int, base: int = 0) -> np.ndarray:
    """A hash of every run of ``n`` symbols, the same wherever it stands."""
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * FALLING[base][:len(symbols)], out=sums[1:])
    found = (sums[n:] - sums[:-n]) * RISING[base][:len(sums) - n]
    found ^= found >> np.uint64(32)
    found *= np.uint64(0xD6E8FEB86659FD93)
    return found ^ (found >> np.uint64(32))


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def window_runs(symbols: np.ndarray, hashed: Callable[[np.ndarray], np.ndarray], window: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one key: keys, first windows, and ends (exclusive)."""
    keys, starts, stops = [], [], []
    for at in range(0, len(symbols) - window + 1, TILE):
        grams = gram_hashes(hashed(symbols[at:at + TILE + window - 1]), gram)
        least = _least(grams, window - gram + 1)
        # A new run starts where the key changes, or its gram has just been left behind.
        new = np.flatnonzero((least[1:] != least[:-1]) | (grams[:len(least) - 1] == least[:-1])) + 1
        first = np.concatenate([[0], new])
        keys.append(least[first])
        starts.append(first + at)
        stops.append(np.concatenate([new, [len(least)]]) + at)
    if not keys:
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none, none
    return np.concatenate(keys), np.concatenate(starts), np.concatenate(stops)


def run_lists(each: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.Array:
    """One list of runs for every document."""
    offsets = np.concatenate([[0], np.cumsum([len(k) for k, _, _ in each])]).astype(np.int32)
    keys, starts, stops = (np.concatenate(c) for c in zip(*each, strict=True))
    runs = pa.StructArray.from_arrays([pa.array(keys.view(np.int64)), pa.array(starts.astype(np.int32)), pa.array(stops.astype(np.int32))],
                                      fields=list(RUNS.value_type))
    return pa.ListArray.from_arrays(pa.array(offsets), runs)


def summarise(docs: DataFrame, describe: Callable[[bytes], tuple[int, str, tuple]]) -> DataFrame:
    """One narrow row per document: doc_id, text_key, size, digest and runs.

    ``describe`` gives size, digest and runs of a text; NULL counts as empty.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            sizes, digests, runs = zip(*(describe(t.as_py() or b"") for t in part.column("text")), strict=True)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("text_key"), pa.array(sizes, pa.int64()), pa.array(digests), run_lists(runs)],
                                             ["doc_id", "text_key", "size", "digest", "runs"])

    return keyed_texts(docs).mapInArrow(run, f"doc_id long, text_key long, size long, digest string, runs {RUNS_DDL}")


def keyed_texts(docs: DataFrame) -> DataFrame:
    """doc_id, text_key and the text as bytes; the first two name a document
    even if its id comes up with other texts."""
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), F.col("text").cast("binary").alias("text"))


def with_texts(docs: DataFrame, runs: DataFrame, fields: list[str]) -> DataFrame:
    """Documents that have rows in ``runs``, with those rows gathered as ``runs``."""
    gathered = runs.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct(*fields)).alias("runs"))
    return docs.join(gathered, ["doc_id", "text_key"])


def covered(starts: np.ndarray, stops: np.ndarray, window: int, size: int) -> np.ndarray:
    """Which of ``size`` symbols lie in a window that starts in one of the runs."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, stops - 1 + window, -1)
    return np.cumsum(change[:-1]) > 0
