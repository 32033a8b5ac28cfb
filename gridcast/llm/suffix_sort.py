"""Sort text suffixes block by block with a difference cover.

Suffixes are sorted by their first 31 bytes. Longer ties are settled by the
ranks of a sample: the suffixes that start at six of every 31 positions. For
any two suffixes there is a small shift that puts both on sampled positions, so
one comparison of ranks decides however long the tie is.
"""

from __future__ import annotations

import numpy as np

PERIOD = 31
#: Every difference modulo PERIOD occurs between two of these.
COVER = (1, 5, 11, 24, 25, 27)


def _shifts() -> np.ndarray:
    """The least shift that takes positions i and j, modulo PERIOD, into the cover."""
    at = np.arange(PERIOD)
    table = np.full((PERIOD, PERIOD), -1, np.int32)
    for shift in range(PERIOD - 1, -1, -1):
        covered = np.isin((at + shift) % PERIOD, COVER)
        table[np.ix_(covered, covered)] = shift
    return table


SHIFTS = _shifts()


def _eights(text: np.ndarray) -> np.ndarray:
    """Eight bytes from every position on as one number that sorts like them."""
    found = np.zeros(len(text) - 7, np.uint64)
    for i in range(8):
        found = (found << np.uint64(8)) | text[i:len(text) - 7 + i]
    return found


def _by_period(eights: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the suffixes ``at`` by their first PERIOD bytes, and where that
    order moves on to other bytes."""
    keys = [eights[at + i] for i in (0, 8, 16, PERIOD - 8)]
    order = np.lexsort(keys[::-1])
    new = np.ones(len(at), bool)
    new[1:] = np.logical_or.reduce([k[order[1:]] != k[order[:-1]] for k in keys])
    return order, new


def sample_ranks(eights: np.ndarray, depth: int) -> np.ndarray:
    """Ranks of the sampled suffixes by at least ``depth`` bytes, by position."""
    at = np.flatnonzero(np.isin(np.arange(PERIOD), COVER))
    at = (np.arange(0, len(eights), PERIOD)[:, None] + at).ravel()
    at = at[at < len(eights) - PERIOD]
    ranks = np.zeros(len(eights) + 2 * depth + PERIOD, np.int64)
    order, new = _by_period(eights, at)
    ranks[at[order]] = np.cumsum(new)
    done = PERIOD
    while done < depth:  # sampled positions stay sampled when moved by whole periods
        _, names = np.unique(ranks[at] * (len(at) + 1) + ranks[at + done], return_inverse=True)
        ranks[at] = names + 1
        done *= 2
    return ranks


def sort_suffixes(eights: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """``starts`` in the order of their suffixes, by at least ``depth`` bytes."""
    order, new = _by_period(eights, starts)
    found = starts[order]
    group = np.cumsum(new)
    tied = np.flatnonzero(np.bincount(group)[group] > 1)
    if not len(tied):
        return found
    ranks, group = sample_ranks(eights, depth), group[tied]
    while len(tied):
        # Split every tied group at once around its middle suffix.
        first = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        sizes = np.diff(np.concatenate([first, [len(group)]]))
        here, pivot = found[tied], np.repeat(found[tied[first + sizes // 2]], sizes)
        shift = SHIFTS[here % PERIOD, pivot % PERIOD]
        side = np.sign(ranks[here + shift] - ranks[pivot + shift])
        key = 3 * np.repeat(np.arange(len(first)), sizes) + side + 1
        order = np.argsort(key, kind="stable")
        found[tied], key = here[order], key[order]
        left = (key % 3 != 1) & (np.bincount(key)[key] > 1)
        tied, group = tied[left], key[left]
    return found


def repeated_windows(text: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """For each of ``starts``, whether another of them has the same ``window`` bytes.

    ``window`` is at least PERIOD, and every window lies inside ``text``."""
    eights = _eights(np.concatenate([text, np.zeros(2 * PERIOD + 8, np.uint8)]))
    found = sort_suffixes(eights, starts, window)
    same = np.arange(len(found) - 1)
    for i in [*range(0, window - 7, 8), window - 8]:
        same = same[eights[found[same] + i] == eights[found[same + 1] + i]]
    again = np.zeros(len(text) + 1, bool)
    again[found[same]] = again[found[same + 1]] = True
    return again[starts]
