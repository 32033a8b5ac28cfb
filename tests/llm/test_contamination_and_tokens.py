"""Benchmark search and token counts, against brute force and the tokenizer."""

import os
import re
from collections import Counter

import pytest
import sentencepiece

from gridcast.llm.decontaminate import find_contamination
from gridcast.llm.token_counts import count_tokens


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected_hits(rows, items, window=10):
    found = []
    for doc, text, *_ in rows:
        words, hit, names = split(text), set(), set()
        for item, item_text in items:
            w = split(item_text)
            n = min(window, len(w))
            grams = {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if n else set()
            for i in range(len(words) - n + 1) if grams else []:
                if tuple(words[i:i + n]) in grams:
                    hit |= set(range(i, i + n))
                    names |= {str(item)} - {"None"}
        found.append((doc, len(words), len(hit), tuple(sorted(names))))
    return Counter(found)


@pytest.mark.parametrize("table_bytes", [1 << 20, 300])
def test_hits_match_brute_force(spark, make_docs, odd_rows, table_bytes):
    texts = {r[0]: r[1] for r in odd_rows}
    items = [(1, texts[9][50:400].upper()), (2, texts[10][:200]), (10, texts[9][100:300]), (3, "one"), (4, "fjord... GROVE!"),
             (5, None), (6, " ?! "), (None, texts[11]), (7, "tick " * 12), (8, "no such passage is in any of the texts at hand here")]
    found = find_contamination(spark, make_docs(odd_rows), spark.createDataFrame(items, "item_id long, text string"), table_bytes=table_bytes).collect()
    assert Counter((r["doc_id"], r["n_words"], sum(s["end"] - s["start"] for s in r["spans"]), tuple(r["items"])) for r in found) == expected_hits(odd_rows, items)


def test_no_benchmark_and_no_documents(spark, make_docs, odd_rows):
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_contamination(spark, make_docs(odd_rows), none).where("size(items) > 0").count() == 0
    assert find_contamination(spark, make_docs([]), none).count() == 0


def test_counts_match_the_tokenizer(spark, make_docs, odd_rows):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    own = sentencepiece.SentencePieceProcessor(model_file=model)
    # Made-up texts around spaces, the tokenizer's own space sign and special strings.
    odd = [" a", "a ", "a  b", "   ", "▁a▁ b▁", "<s> x</s>", "a\n b", "  \t x", "日本語" * 50, "\x00 a", "é ﬁ", "x" * 5000]
    rows = [*odd_rows, *[(100 + i, t, None, None) for i, t in enumerate(odd)]]
    found = count_tokens(spark, make_docs(rows), model).collect()
    assert Counter(map(tuple, found)) == Counter((i, len((t or "").encode()), len(own.encode(t or ""))) for i, t, *_ in rows)
    assert count_tokens(spark, make_docs([]), model).count() == 0
