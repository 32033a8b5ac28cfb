"""The ready-made jobs' folds, limits and digests, against plain Python."""

import hashlib
import os
import posixpath
import zlib

import pytest
import sentencepiece

from gridcast.llm import queries
from gridcast.llm.language_id import _most_frequent
from gridcast.session import run_name, work_path
from tests.llm.conftest import prose


@pytest.fixture(scope="module")
def folder(spark, make_docs):
    """Made-up documents, labels and benchmark items as written tables."""
    path = work_path(spark, run_name("query_test"))
    rows = [(i, prose(i, 40 + i) if i % 4 else "junk #*$ % " * (8 + i % 9), "en" if i % 2 else "de", f"s{i % 3}") for i in range(1, 161)]
    rows += [(500, "opal " * 5000, "en", "s1"), (501, None, None, None)]
    labels = [(i, int(i % 4 > 0)) for i in range(1, 161)]
    items = [(20, rows[8][1]), (3, rows[8][1][:120]), (7, "nothing of this kind is written in any of the documents above at all")]
    make_docs(rows).write.parquet(posixpath.join(path, "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(posixpath.join(path, "labels.parquet"))
    spark.createDataFrame(items, "item_id long, text string").write.parquet(posixpath.join(path, "benchmark.parquet"))
    return path, {r[0]: r[1] for r in rows}


def _by_id(df):
    rows = df.collect()
    assert len({r["doc_id"] for r in rows}) == len(rows)
    return {r["doc_id"]: r for r in rows}


def test_token_limit(spark, folder):
    path, texts = folder
    own = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = _by_id(queries.document_tokens(spark, path))
    assert {i: r["over_limit"] for i, r in found.items()} == {i: len(own.encode(t or "")) > 4096 for i, t in texts.items()}
    assert found[500]["over_limit"]


def test_folds_and_threshold(spark, folder):
    path, texts = folder
    scores, languages = _by_id(queries.quality_scores(spark, path)), _by_id(queries.document_languages(spark, path))
    assert scores.keys() == languages.keys() == texts.keys()
    for i, r in scores.items():
        assert r["held_out"] == (zlib.crc32(str(i).encode()) % 5 == 0) and r["predicted"] == int(r["score"] >= 0.3)
        assert languages[i]["held_out"] == (zlib.crc32(str(i).encode()) % 4 == 2)


def test_item_digest(spark, folder):
    path, texts = folder
    found = _by_id(queries.benchmark_hits(spark, path))
    assert found[9]["items_sha256"] == hashlib.sha256(b"20,3").hexdigest() and found[9]["n_items"] == 2
    assert found[501]["items_sha256"] == hashlib.sha256(b"").hexdigest()
    assert all(r["contaminated"] == (r["n_hit"] > 0) for r in found.values()) and found[9]["n_hit"] == found[9]["n_words"]


def test_shards_follow_bytes(spark, folder):
    path, texts = folder
    found = _by_id(queries.kd_tree_shards(spark, path))
    assert found.keys() == texts.keys() and {(r["law"], r["grown_shard"]) for r in found.values()} == {("bytes", None)}


def test_most_frequent_terms(spark):
    """Rare terms go first; of equally frequent ones the same stay every time."""
    rows = [(g, f"t{i}", 50 if i < 10 else 1) for g in "ab" for i in range(400)]
    counts = spark.createDataFrame(rows, "g string, term string, n long")
    kept = sorted(map(tuple, _most_frequent(counts, ["g"], 100).select("g", "term", "n").collect()))
    for g in "ab":
        own = [r for r in kept if r[0] == g]
        assert 95 <= len(own) <= 100 and sum(r[2] == 50 for r in own) == 10
    assert kept == sorted(map(tuple, _most_frequent(counts.repartition(3), ["g"], 100).select("g", "term", "n").collect()))
