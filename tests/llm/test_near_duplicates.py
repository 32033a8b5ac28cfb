"""SimHash groups, their search trees and components, against brute force."""

import re
from collections import Counter

import numpy as np
import xxhash

from gridcast.llm.components import connected_components
from gridcast.llm.simhash import build_tree, near_duplicates, near_pairs, route


def slow_fingerprint(text, shingle=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    parts = [" ".join(words[i:i + shingle]) for i in range(len(words) - shingle + 1)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def least_reachable(nodes, links):
    least = {n: n for n in nodes}
    while True:
        moved = False
        for a, b in links:
            low = min(least[a], least[b])
            moved |= least[a] != low or least[b] != low
            least[a] = least[b] = low
        if not moved:
            return least


def test_groups_match_brute_force(spark, make_docs, odd_rows):
    found = near_duplicates(spark, make_docs(odd_rows)).collect()
    prints = [(i, slow_fingerprint(t)) for i, t, *_ in odd_rows]
    known = [(i, f) for i, f in prints if i is not None]
    links = [(a, b) for a, f in known for b, g in known if (f ^ g).bit_count() <= 2]
    least = least_reachable({i for i, _ in known}, links)
    assert Counter(map(tuple, found)) == Counter((i, f"{f:016x}", least.get(i)) for i, f in prints)


def test_empty_table(spark, make_docs):
    assert near_duplicates(spark, make_docs([])).count() == 0


def near_prints(n=3000):
    """Random fingerprints, half of them one or two bits from another."""
    rng = np.random.default_rng(3)
    fps = rng.integers(0, 2 ** 64, n, np.uint64)
    for i in range(n // 2, n):
        fps[i] = fps[i - n // 2] ^ np.uint64(1 << int(rng.integers(64))) ^ np.uint64(1 << int(rng.integers(64)))
    return np.unique(fps)


def test_every_near_pair_meets_in_a_shard():
    fps = near_prints()
    away = np.bitwise_count(fps[:, None] ^ fps[None])
    expected = {(a, b) for a, b in zip(*np.nonzero(away <= 2), strict=True) if a < b}
    home, visits = {}, {}
    for shard, at, is_home in route(build_tree(fps[::3], 16), fps, 2):
        for i in at.tolist():
            visits.setdefault(i, set()).add(shard)
            if is_home:
                assert i not in home
                home[i] = shard
    assert len(home) == len(fps)
    assert all(home[a] in visits[b] or home[b] in visits[a] for a, b in expected)


def test_near_pairs_are_complete():
    fps = near_prints()
    found = {(a, b) for p, q in near_pairs(fps, fps, 2) for a, b in zip(p.tolist(), q.tolist(), strict=True)}
    away = np.bitwise_count(fps[:, None] ^ fps[None])
    assert found == set(zip(*(x.tolist() for x in np.nonzero(away <= 2)), strict=True))


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 540)] + [(7, 7), (3, 9), (9, 5), (5, 3), (9, 3), (None, 4)]
    found = {r["node"]: r["component"] for r in connected_components(spark, spark.createDataFrame(links, "a long, b long")).collect()}
    clean = [(a, b) for a, b in links if a is not None and a != b]
    least = least_reachable({x for link in clean for x in link}, clean)
    assert {n: found.get(n, n) for n in least} == least
