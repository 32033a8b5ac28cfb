"""Source mixing, shards and the running totals beneath them."""

import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from gridcast.llm.mixing import mix_documents, mix_tokens, share_out
from gridcast.llm.running import bucket_bits, high_bits, running_start
from gridcast.llm.sharding import shard_documents, shard_metadata
from tests.llm.conftest import prose


def test_running_start_over_buckets(spark):
    df = spark.range(5000).select((F.col("id") % 3).alias("g"), F.xxhash64("id").alias("k"), (F.col("id") % 7).alias("v"))
    rows = running_start(df, "g", high_bits(F.col("k"), bucket_bits(5000)), [high_bits(F.col("k"), 63)], F.col("v"), "start").collect()
    for g in range(3):
        total = 0
        for r in sorted((r for r in rows if r["g"] == g), key=lambda r: r["k"] % 2 ** 64):
            assert r["start"] == total
            total += r["v"]


def test_share_out_reshares_the_excess():
    assert share_out([10, 100, 890], [1, 2, 3], 3) == pytest.approx([30, 300, 670])
    assert share_out([0, 50], [1, 1], 3) == pytest.approx([0, 50])
    assert share_out([], [], 3) == []


def test_mix_meets_targets(spark, make_docs):
    rows = [(i, prose(i, 100 + i % 50), "en", "big" if i % 3 else f"s{i % 4}" if i % 2 else None) for i in range(600)]
    found = mix_tokens(spark, make_docs(rows)).collect()
    assert {r["doc_id"]: r["size"] for r in found} == {i: len(re.findall(r"[^\x20\x09-\x0D]+", t)) for i, t, *_ in rows}
    taken, targets, sizes = defaultdict(int), {}, defaultdict(int)
    source = {i: s for i, _, _, s in rows}
    for r in found:
        assert 0 <= r["taken"] <= 3 * r["size"]
        name = source[r["doc_id"]]
        taken[name] += r["taken"]
        sizes[name] += r["size"]
        targets[name] = r["target"]
        assert r["target"] <= 3 * r["source_size"] + 1e-6
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    assert all(taken[s] == pytest.approx(targets[s], rel=0.03) for s in targets)
    assert sorted(map(tuple, mix_tokens(spark, make_docs(rows)).collect())) == sorted(map(tuple, found))


def test_mix_of_odd_rows(spark, make_docs, odd_rows):
    found = mix_tokens(spark, make_docs(odd_rows)).collect()
    assert Counter(r["doc_id"] for r in found) == Counter(r[0] for r in odd_rows)
    assert all(r["taken"] <= 3 * r["size"] for r in found)
    mixed = mix_documents(spark, make_docs(odd_rows))
    assert mixed.columns == make_docs([]).columns
    assert set(r["text"] for r in mixed.collect()) <= {r[1] for r in odd_rows}
    assert mix_tokens(spark, make_docs([])).count() == 0
    assert mix_documents(spark, make_docs([])).count() == 0


def test_shards_are_balanced_and_gapless(spark, make_docs):
    copy = prose(1, 120)  # a third of all rows are copies of one text in one source
    rows = [(i, copy if i % 3 == 0 else prose(i, 40 + i % 200), "en", "big" if i % 3 == 0 else f"s{i % 5}") for i in range(1500)]
    found = shard_documents(spark, make_docs(rows)).collect()
    text = {i: t for i, t, *_ in rows}
    assert all(r["size"] == len(text[r["doc_id"]].encode()) + 1 and r["text_crc32"] == zlib.crc32(text[r["doc_id"]].encode()) for r in found)
    sizes, slots = defaultdict(int), defaultdict(list)
    for r in found:
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert sorted(sizes) == list(range(8)) and len(found) == len(rows)
    assert max(sizes.values()) < 1.03 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_sources_that_begin_alike_are_cut_apart(spark, make_docs):
    rows = [(i, prose(i, 60), "en", f"crawl-2020-{i % 2}") for i in range(400)]
    source = {i: s for i, _, _, s in rows}
    mixed = defaultdict(set)
    for r in shard_documents(spark, make_docs(rows), shards=2).collect():
        mixed[r["shard"]].add(source[r["doc_id"]])
    # Both halves are about equal, so one cut separates them but for the documents at its edge.
    assert len(mixed) == 2 and set.union(*mixed.values()) == set(source.values())
    metadata = shard_metadata(make_docs(rows)).select("at").distinct().collect()
    assert len({r["at"][0] for r in metadata}) == 2


def test_shards_of_odd_rows(spark, make_docs, odd_rows):
    found = shard_documents(spark, make_docs(odd_rows), keep_rows=True)
    assert Counter(r["row"]["text"] for r in found.collect()) == Counter(r[1] for r in odd_rows)
    assert found.agg(F.max("shard")).first()[0] < 8
    assert shard_documents(spark, make_docs([])).count() == 0
