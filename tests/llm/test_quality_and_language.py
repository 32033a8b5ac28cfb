"""Quality rules, the quality model and language identification."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gridcast.llm.language_id import identify_languages, train_language_model
from gridcast.llm.quality_model import score_quality
from gridcast.llm.quality_rules import apply_quality_rules, binomial_tail, choose_cutoffs, measure
from tests.llm.conftest import prose

GERMAN = "der die das und nicht mit von zu straße über küche schule häuser machen".split()


def expected_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    triples = list(zip(words, words[1:], words[2:]))
    counts = Counter(triples)
    again = {j for i, t in enumerate(triples) if counts[t] > 1 for j in (i, i + 1, i + 2)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(again) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again), failed)


def test_counts_match_brute_force(spark, make_docs, odd_rows):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    rows = [*odd_rows, (50, "a|b ## x\n" * 3 + "\r\n \n" + prose(50, 70), "en", "s")]
    found = apply_quality_rules(spark, make_docs(rows), labels).collect()
    assert Counter(tuple(r)[:-1] for r in found) == Counter((i, *expected_counts(t)) for i, t, *_ in rows)
    # Without labels nothing but the base rules may reject.
    assert all(r["kept"] != r["base_failed"] for r in found)
    assert apply_quality_rules(spark, make_docs([]), labels).count() == 0


@pytest.mark.parametrize(("n", "k", "p"), [(20, 0, 0.1), (400, 3, 0.02), (5000, 80, 0.02), (5, 5, 0.3)])
def test_binomial_tail(spark, n, k, p):
    exact = sum(math.comb(n, i) * p ** i * (1 - p) ** (n - i) for i in range(k + 1))
    found = spark.range(1).select(binomial_tail(F.lit(n), F.lit(k), p)).first()[0]
    assert found == pytest.approx(exact, rel=1e-9)


def labelled(n):
    """Made-up documents of which every fourth is full of symbols, and their labels."""
    rows = [(i, prose(i, 80).replace(" ", "## " if i % 4 == 1 else " "), "en" if i % 5 else "de", "s") for i in range(n)]
    return rows, [(i, int(i % 4 != 1)) for i in range(n)]


def test_cutoffs_need_proof(spark, make_docs):
    # Of two strata, each needs 183 good labels: "de" has 12, 150 and 1,200.
    for n, strata in ((80, set()), (1000, {"en"}), (8000, {"de", "en"})):
        rows, marks = labelled(n)
        labels = spark.createDataFrame([*marks, (None, 1), (1, 1), (10 ** 9, 0)], "doc_id long, quality int")
        measured = measure(make_docs(rows))
        cutoffs = choose_cutoffs(measured, labels).where("rule = 'symbol_share'").collect()
        assert {r["stratum"] for r in cutoffs} == strata
    judged = {r["doc_id"]: r["kept"] for r in apply_quality_rules(spark, make_docs(rows), labels).collect()}
    assert all(judged[i] == (good == 1) for i, good in marks)


def test_rules_together_keep_good_documents(spark):
    """Made-up shares: two rules that each reject 1.5% of the good documents may
    not both act, and a rule that finds no bad document doesn't stop the others."""
    def cutoffs(rows):
        shares = spark.createDataFrame([(i, "en", *r[:4], False) for i, r in enumerate(rows)],
                                       "doc_id long, stratum string, symbol_share double, capital_share double, repeat_share double, line_share double, base_failed boolean")
        labels = spark.createDataFrame([(i, r[4]) for i, r in enumerate(rows)], "doc_id long, quality int")
        return {(r["rule"], r["cutoff"]) for r in choose_cutoffs(shares, labels).collect()}

    good, symbols, capitals = (0.0, 0.0, 0.0, 0.0, 1), (0.3, 0.0, 0.0, 0.0), (0.0, 0.8, 0.0, 0.0)
    bad = [(*symbols, 0)] * 200 + [(*capitals, 0)] * 200
    assert cutoffs([good] * 9700 + [(*symbols, 1)] * 150 + [(*capitals, 1)] * 150 + bad) == {("symbol_share", 0.2)}
    assert cutoffs([good] * 9700 + [(0.0, 0.0, 0.0, 0.9, 1)] * 300 + bad) == {("symbol_share", 0.2), ("capital_share", 0.7)}


def test_quality_model_on_held_out_documents(spark, make_docs, odd_rows):
    rows, marks = labelled(1200)
    held = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    labels = spark.createDataFrame(marks, "doc_id long, quality int")
    found = {r["doc_id"]: r for r in score_quality(spark, make_docs(rows), labels, held).collect()}
    tested = [(found[i]["score"] > 0.5, bool(good)) for i, good in marks if found[i]["held_out"]]
    assert len(tested) > 150 and sum(a == b for a, b in tested) >= 0.99 * len(tested)
    odd = score_quality(spark, make_docs(odd_rows), labels, held).collect()
    assert len(odd) == len(odd_rows) and all(0 <= r["score"] <= 1 for r in odd)
    none = score_quality(spark, make_docs(odd_rows), labels.where("quality = 1"), held).collect()
    assert {r["score"] for r in none} == {0.5}
    assert score_quality(spark, make_docs([]), labels, held).count() == 0


def test_languages_of_held_out_documents(spark, make_docs):
    rows = [(i, prose(i, 40, GERMAN) if i % 2 else prose(i, 40), "de" if i % 2 else "en", "s") for i in range(300)]
    # Words that training never shows fall back to their n-grams.
    rows += [(1001, "hausschuhe straßen überküche", None, None), (1002, None, "en", None), (1003, "12 -- 7", "de", None), (1004, "", None, None)]
    found = {r["doc_id"]: r for r in identify_languages(spark, make_docs(rows), F.col("doc_id") % 3 == 0).collect()}
    assert all(found[i]["lang_pred"] == lang for i, _, lang, _ in rows if i < 1000)
    assert found[1001]["lang_pred"] == "de"
    assert all(found[i]["lang_pred"] == "und" and found[i]["score"] == 0 for i in (1002, 1003, 1004))
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_languages_without_training(spark, make_docs, odd_rows):
    found = identify_languages(spark, make_docs(odd_rows), F.lit(True)).collect()
    assert len(found) == len(odd_rows) and {r["lang_pred"] for r in found} == {"und"}
    assert identify_languages(spark, make_docs([]), F.lit(False)).count() == 0


def test_language_of_one_short_document(spark, make_docs):
    rows = [(i, prose(i, 40, GERMAN) if i % 2 else prose(i, 40), "de" if i % 2 else "en", "s") for i in range(1, 200)]
    rows += [(1000, "talo kissa järvi", "fi", "s"), (1003, "kissa talo", "fi", "s"), (1006, "12 - 7", "none", "s")]
    found = identify_languages(spark, make_docs(rows), F.col("doc_id") % 3 == 0).collect()
    assert {r["doc_id"]: r["lang_pred"] for r in found if r["doc_id"] != 1006} == {i: lang for i, _, lang, _ in rows if i != 1006}


def test_language_of_copies_is_learned(spark, make_docs):
    rows = [(i, prose(i, 40), "en", "s") for i in range(200)] + [(i, f"{GERMAN[i % 4]} küche", f"l{i % 4}", "s") for i in range(1000, 1800)]
    model = train_language_model(spark, make_docs(rows), train_docs=20)
    assert model.languages == ["en", "l0", "l1", "l2", "l3"]
    assert all(model.word(GERMAN[i]).argmax() == i + 1 for i in range(4))
