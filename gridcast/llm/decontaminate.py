"""Find benchmark passages in documents by Wu-Manber multi-pattern search.

The patterns are windows of benchmark words. A table says for every block of
two words how far the search may jump before a window can end there; a block
that ends a window selects the few windows to compare in full.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.batches import slices

#: Lower-cases A-Z and turns every other ASCII character but digits and a-z into a space.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
#: Benchmark bytes that one search table may hold; more are searched table by table.
TABLE_BYTES = 16 << 20


def split_words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


@dataclass
class WindowSearch:
    """Search tables for windows of one length: how far each block of words lets
    the search jump, and the windows and items that each block ends."""

    length: int
    shift: dict[tuple[bytes, ...], int] = field(default_factory=dict)
    ending: dict[tuple[bytes, ...], dict[tuple[bytes, ...], list[str | None]]] = field(default_factory=dict)

    @property
    def block(self) -> int:
        return min(2, self.length)

    @property
    def longest(self) -> int:
        return self.length - self.block + 1

    def add(self, window: tuple[bytes, ...], item: str | None) -> None:
        block, longest = self.block, self.longest
        for end in range(block, self.length + 1):
            key = window[end - block:end]
            self.shift[key] = min(self.shift.get(key, longest), self.length - end)
        items = self.ending.setdefault(window[-block:], {}).setdefault(window, [])
        if item not in items:
            items.append(item)

    def find(self, words: list[bytes]) -> Iterator[tuple[int, list[str | None]]]:
        """Start and items of every window that occurs in ``words``."""
        shift, longest, length, block = self.shift.get, self.longest, self.length, self.block
        end, n = length, len(words)
        while end <= n:
            key = tuple(words[end - block:end])
            jump = shift(key, longest)
            if jump:
                end += jump
                continue
            items = self.ending[key].get(tuple(words[end - length:end]))
            if items:
                yield end - length, items
            end += 1


def window_searches(items: list[tuple[str | None, bytes]], window: int) -> list[WindowSearch]:
    """One search per window length: ``window`` words, and shorter whole items."""
    by_length: dict[int, WindowSearch] = {}
    for item, text in items:
        words = tuple(split_words(text))
        if words:
            search = by_length.setdefault(length := min(window, len(words)), WindowSearch(length))
            for i in range(len(words) - length + 1):
                search.add(words[i:i + length], item)
    return list(by_length.values())


def _tables(benchmark: DataFrame, window: int, most: int) -> Iterator[list[WindowSearch]]:
    """Search tables for the whole benchmark, each over at most ``most`` bytes."""
    held, size = [], 0
    rows = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary").alias("text"))
    for item, text in rows.toLocalIterator():
        if held and size + len(text or b"") > most:
            yield window_searches(held, window)
            held, size = [], 0
        held.append((item, bytes(text or b"")))
        size += len(text or b"")
    yield window_searches(held, window)


def merge_runs(runs: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Runs of words that touch or overlap, joined and in order."""
    merged: list[dict[str, int]] = []
    for start, end in sorted(runs):
        if merged and start <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], end)
        else:
            merged.append({"start": start, "end": end})
    return merged


SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
SHAPE = "doc_id long, text_hash long, n_words long, spans array<struct<start: long, end: long>>, items array<string>"


def find_contamination(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, window: int = 10,
                       table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Every document with the benchmark windows that it contains.

    Returns doc_id, text_hash (XXH64 of the text), n_words, spans (start and
    end word of every covered run, end exclusive) and items (the item ids
    found, sorted). NULL texts have no words; items without words are never
    found; those without id count in spans, but not in items; repeated rows are judged alike; an empty table gives an empty
    result. The benchmark is a stated query set: tables of at most
    ``table_bytes`` of it are sent to the executors and searched one by one.
    """
    def search(table):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            searches = [WindowSearch(*t) for t in table.value]
            for part in slices(batches):
                n_words, spans, found = [], [], []
                for text in part.column("text"):
                    words = split_words(text.as_py())
                    hits = [(at, at + s.length, items) for s in searches for at, items in s.find(words)]
                    n_words.append(len(words))
                    spans.append(merge_runs([h[:2] for h in hits]))
                    found.append(sorted({x for h in hits for x in h[2] if x is not None}))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("text_hash"), pa.array(n_words, pa.int64()), pa.array(spans, SPANS),
                     pa.array(found, pa.list_(pa.string()))], ["doc_id", "text_hash", "n_words", "spans", "items"])
        return run

    def join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            spans = [merge_runs([(s["start"], s["end"]) for s in x.as_py()]) for x in part.column("spans")]
            yield part.set_column(3, "spans", pa.array(spans, SPANS))

    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("text"))
    parts = [texts.mapInArrow(search(spark.sparkContext.broadcast([(s.length, s.shift, s.ending) for s in t])), SHAPE) for t in _tables(benchmark, window, table_bytes)]
    if len(parts) == 1:
        return parts[0]
    every = reduce(DataFrame.unionByName, parts)
    # Each table returns every row once, so repeated rows can be counted back.
    return (every.groupBy("doc_id", "text_hash", "n_words")
            .agg(F.flatten(F.collect_list("spans")).alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
                 F.count("*").alias("n"))
            .withColumn("copy", F.explode(F.sequence(F.lit(1), (F.col("n") / len(parts)).cast("int"))))
            .drop("n", "copy").mapInArrow(join_up, SHAPE))
