"""Hard negatives against a search of all rows."""

import math
import random

import pytest
from pyspark.sql import functions as F

from gridcast.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank int, anchor string"


def expected(rows, positives=5, negatives=3):
    best = {}
    for i, v, label in rows:
        if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            row = (str(label), [math.floor(256 * x) for x in v])
            best[i] = min(best.get(i, row), row)
    out = []
    for anchor, (label, a) in best.items():
        if anchor % 5:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, v, strict=False)), i, other) for i, (other, v) in best.items() if i != anchor)
        for p, positive, _ in [r for r in scored if r[2] == label][:positives]:
            fits = [(n, i) for n, i, other in scored if other != label and 50 * -p <= 100 * -n <= 95 * -p][:negatives]
            out += [(anchor, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(fits, 1)]
    return sorted(out)


def mined(spark, rows):
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)
    return sorted(map(tuple, hard_negatives.mine_hard_negatives(spark, table, F.col("vec_id") % 5 == 0).collect()))


def vectors(n, dims, step, seed=4):
    """Made-up vectors on a coarse grid, so that many scores are equal."""
    r = random.Random(seed)
    return [(i, [r.randint(-4, 6) * step for _ in range(dims)], r.choice([0, 0, 0, 1, 2])) for i in range(n)]


@pytest.mark.parametrize(("block", "chunk"), [(4096, 16384), (40, 25)])
def test_matches_a_search_of_all_rows(spark, monkeypatch, block, chunk):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(hard_negatives, "CHUNK_ROWS", chunk)
    nan, inf = float("nan"), float("inf")
    odd = [(1000, None, 1), (1005, [nan, 1.0], 1), (1010, [inf, 1.0], 0), (1015, [None, 1.0], 0), (1020, [1.0, 2.0], None), (1025, [], 0), (1030, [0.0] * 6, 1),
           (1035, [0.5], 0), (None, [1.0, 1.0], 0), (1040, [1.0] * 6, 7), (0, [9.0] * 6, 2), (3, [0.25] * 6, 1), (3, [0.25] * 6, 1)]
    rows = vectors(300, 6, 0.125) + odd
    found = mined(spark, rows)
    assert found == expected(rows) and len(found) > 300


def test_reading_stops_early():
    import numpy as np
    rng = np.random.default_rng(2)
    table = np.floor(rng.normal(0, 20, (20_000, 3)))
    table[:10] = [500, 500, 500] - np.arange(10)[:, None]
    lists = hard_negatives.SortedLists(np.arange(20_000), table)
    read = []
    lists._kth = lambda scores, *rest: read.append(len(scores)) or hard_negatives.SortedLists._kth(scores, *rest)
    (ids, _), = lists.best(np.array([3.0, 1.0, 2.0]), [hard_negatives.ALL], 5, np.ones(20_000, bool))
    assert ids.tolist() == [0, 1, 2, 3, 4] and read[-1] < 200


def test_huge_components_are_scored_exactly(spark):
    rows = [(0, [2.0 ** 20, 1.0], 0), (1, [2.0 ** 20, 3.0], 0), (2, [0.75 * 2 ** 20, 5.0], 1), (3, [0.75 * 2 ** 20, 5.5], 1)]
    assert mined(spark, rows) == expected(rows)


def test_empty_table(spark):
    assert mined(spark, []) == []
