"""Removal of repeated passages and strings, against brute force."""

import hashlib
from collections import Counter

import numpy as np
import pytest

from gridcast.llm.repeats import gram_hashes, window_runs
from gridcast.llm.substring_dedup import remove_repeated_passages
from gridcast.llm.suffix_dedup import remove_repeated_text
from gridcast.llm.suffix_sort import COVER, PERIOD, repeated_windows


def test_cover_has_every_difference():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@pytest.mark.parametrize("letters", [1, 2, 4])
@pytest.mark.parametrize("window", [31, 64, 200])
def test_repeated_windows_match_counts(letters, window):
    rng = np.random.default_rng(letters * window)
    text = rng.integers(97, 97 + letters, 1500).astype(np.uint8)
    text[800:1200] = text[100:500]
    starts = np.flatnonzero(rng.random(1500 - window + 1) < 0.7)
    raw = text.tobytes()
    counts = Counter(raw[i:i + window] for i in starts)
    assert repeated_windows(text, starts, window).tolist() == [counts[raw[i:i + window]] > 1 for i in starts]


def test_equal_windows_share_a_key():
    rng = np.random.default_rng(5)
    symbols = rng.integers(0, 2 ** 64, 600, np.uint64)
    symbols[400:500] = symbols[37:137]
    keys, starts, stops = window_runs(symbols, lambda s: s, 50, 25)
    by_window = np.repeat(keys, stops - starts)
    assert len(by_window) == 551 and (by_window[400:451] == by_window[37:88]).all()
    hashes = gram_hashes(symbols, 50)
    assert (hashes[400:451] == hashes[37:88]).all() and len(np.unique(hashes)) == 500


def expected_passages(rows, window):
    words = [(i, (t or "").encode().split()) for i, t, *_ in rows]
    first = {}
    for doc, w in words:
        for i in range(len(w) - window + 1):
            key = tuple(w[i:i + window])
            if doc is not None:
                first[key] = min(first.get(key, doc), doc)
    out = []
    for doc, w in words:
        gone = [False] * len(w)
        for i in range(len(w) - window + 1):
            if doc is not None and first[tuple(w[i:i + window])] < doc:
                gone[i:i + window] = [True] * window
        out.append((doc, len(w), sum(gone), hashlib.sha256(b" ".join(x for x, g in zip(w, gone, strict=True) if not g)).hexdigest()))
    return Counter(out)


@pytest.mark.parametrize("window", [8, 50])
def test_passages_match_brute_force(spark, make_docs, odd_rows, window):
    found = remove_repeated_passages(spark, make_docs(odd_rows), window).collect()
    assert Counter(map(tuple, found)) == expected_passages(odd_rows, window)


def expected_text(rows, window):
    texts = [(i, (t or "").encode()) for i, t, *_ in rows]
    counts = Counter(t[i:i + window] for _, t in texts for i in range(len(t) - window + 1))
    out = []
    for doc, t in texts:
        change = np.zeros(len(t) + 1, int)
        for i in range(len(t) - window + 1):
            if counts[t[i:i + window]] > 1:
                change[i] += 1
                change[i + window] -= 1
        gone = np.cumsum(change[:-1]) > 0
        spans = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        out.append((doc, len(t), int(gone.sum()), spans, hashlib.sha256(np.frombuffer(t, np.uint8)[~gone].tobytes()).hexdigest()))
    return Counter(out)


@pytest.mark.parametrize("block_bytes", [2 << 20, 1000, 0])
def test_text_matches_brute_force(spark, make_docs, odd_rows, block_bytes):
    found = remove_repeated_text(spark, make_docs(odd_rows), block_bytes=block_bytes).collect()
    assert Counter(map(tuple, found)) == expected_text(odd_rows, 200)


def test_empty_table(spark, make_docs):
    assert remove_repeated_passages(spark, make_docs([])).count() == 0
    assert remove_repeated_text(spark, make_docs([])).count() == 0
