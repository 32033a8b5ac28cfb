"""The stages of the corpus pipeline on small made-up tables."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.conftest import prose


@pytest.fixture
def tables(spark, tmp_path):
    """A folder with labels and a benchmark of one passage."""
    spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([("b1", prose(500, 30))], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_stages_remove_what_they_name(spark, make_docs, tables):
    clean = [(i, prose(i, 200), "en", f"s{i % 3}") for i in range(1, 40)]
    docs = make_docs([*clean, (50, "too short", "en", "s1"), (51, clean[4][1], "en", "s1"), (None, clean[5][1], "en", "s1"),
                      (52, prose(900, 90) + " " + prose(500, 30), "en", "s1"), (53, None, None, None)])
    ids = lambda df: Counter(r["doc_id"] for r in df.collect())
    kept = corpus_pipeline.reject_low_quality(spark, docs, tables)
    assert ids(kept) == Counter([*range(1, 40), 51, None, 52])
    kept = corpus_pipeline.drop_near_duplicates(spark, kept, tables)
    assert ids(kept) == Counter([*range(1, 40), None, 52])
    kept = corpus_pipeline.drop_contaminated(spark, kept, tables)
    assert ids(kept) == Counter([*range(1, 40), None])
    assert kept.columns == docs.columns


@pytest.mark.parametrize("rows", ["odd", "none"])
def test_whole_pipeline(spark, make_docs, tables, odd_rows, rows):
    docs = make_docs(odd_rows if rows == "odd" else [])
    docs.write.parquet(f"{tables}/documents.parquet")
    out = corpus_pipeline.run(spark, tables)
    assert {"shard", "slot", "text"} <= set(out.columns)
    assert (out.count() > 0) == (rows == "odd")


def test_an_id_with_two_texts_always_keeps_the_same(spark, make_docs):
    rows = [(1, "first text of this id", "en", "a"), (1, "second text, quite another one", "en", "a"), (2, "something else altogether here", "en", "b")]
    kept = {tuple(sorted(r["text"] for r in corpus_pipeline.drop_near_duplicates(spark, make_docs(some), "").where("doc_id = 1").collect()))
            for some in (rows, rows[::-1])}
    assert len(kept) == 1 and len(kept.pop()) == 1
