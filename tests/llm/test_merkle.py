"""The hash tree against a plain recursion over lists."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from gridcast.llm import merkle


def H(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def prove(nodes):
    """Root of a list of digests and, per digest, its siblings level by level."""
    proofs, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        up, above = [], []
        for at in range(0, len(nodes), 3):
            run = nodes[at:at + 3]
            for k in range(len(run)):
                for i in members[at + k]:
                    proofs[i] += run[:k] + run[k + 1:]
            up.append(H(*run))
            above.append(sum(members[at:at + 3], []))
        nodes, members = up, above
    return nodes[0], proofs


def expected(rows):
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    sources = defaultdict(list)
    for doc, text, lang, source in rows:
        sources[source].append(((doc is not None, doc or 0), H(*map(field, (doc, source, lang, 7, text))), doc))
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = [(sorted(sources[s], key=lambda r: r[:2])) for s in order]
    roots = [prove([leaf for _, leaf, _ in tree]) for tree in trees]
    root, upper = prove([subroot for subroot, _ in roots])
    return [(doc, leaf, subroot, root, H(*proof, *above)) for tree, (subroot, proofs), above in zip(trees, roots, upper, strict=True)
            for (_, leaf, doc), proof in zip(tree, proofs, strict=True)]


def result(spark, docs):
    docs = docs.withColumn("n_chars", F.lit(7))
    return merkle.build_manifest(spark, docs, {"leaf_again": merkle.leaf_digest(*map(F.col, merkle.FIELDS))})


def check(spark, docs, rows):
    found = result(spark, docs).withColumns({"siblings": merkle.siblings_digest(F.col("proof")), "folded": merkle.fold_proof(F.col("leaf_again"), F.col("proof"))}).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(((r["doc_id"], r["leaf"], r["subroot"], r["root"], r["siblings"]) for r in found), key=key) == sorted(expected(rows), key=key)
    assert all(r["folded"] == r["root"] and r["leaf"] == r["leaf_again"] for r in found)


def test_odd_rows(spark, make_docs, odd_rows):
    check(spark, make_docs(odd_rows), odd_rows)


@pytest.mark.parametrize("sizes", [[1], [1, 1], [729], [730, 1, 3], [2200, 40]])
def test_block_borders(spark, make_docs, sizes):
    rows = [(i * 10 + s, f"text {i}", "en", f"s{s}") for s, n in enumerate(sizes) for i in range(n)]
    check(spark, make_docs(rows), rows)


def test_many_sources(spark, make_docs):
    rows = [(i, "same text", None, f"host{i % 800}") for i in range(1000)]
    check(spark, make_docs(rows), rows)


def test_a_changed_leaf_leads_elsewhere(spark, make_docs):
    rows = [(i, f"line {i}\nend", "en", "s") for i in range(10)]
    found = result(spark, make_docs(rows)).select(merkle.fold_proof(F.sha2(F.lit("other"), 256), F.col("proof")).alias("folded"), "root").collect()
    assert all(r["folded"] != r["root"] for r in found)


def test_empty_table(spark, make_docs):
    assert result(spark, make_docs([])).count() == 0
