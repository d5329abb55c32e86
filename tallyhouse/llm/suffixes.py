"""Suffix arrays of byte strings, in numpy: sorting, common prefixes, searching."""

from __future__ import annotations

import numpy as np

LANE = 1024


def _words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on, as one number that sorts like them."""
    padded = np.concatenate((text, np.zeros(8, dtype=np.uint8))).astype(np.uint64)
    words = np.zeros(len(text), dtype=np.uint64)
    for i in range(8):
        words |= padded[i : i + len(text)] << np.uint64(56 - 8 * i)
    return words


def suffix_array(text: np.ndarray) -> np.ndarray:
    """All positions, sorted by the text from there on.

    After Larsson and Sadakane: suffixes are grouped by their first bytes; the rank of the
    suffix that starts behind the compared part doubles that part, and each round sorts
    only the groups that still hold several suffixes.
    """
    n = len(text)
    words = _words(text)
    order = np.argsort(words)
    ordered = words[order]
    first = np.concatenate(([True], ordered[1:] != ordered[:-1]))
    places, rank = np.arange(n), np.empty(n + 1, dtype=np.int64)
    rank[order], rank[n] = np.maximum.accumulate(np.where(first, places, 0)), -1
    width = 8
    while len(tied := np.flatnonzero(~(first & np.concatenate((first[1:], [True]))))):
        own = order[tied]
        keys = rank[own] * (n + 1) + rank[np.minimum(own + width, n)] + 1
        by_key = np.argsort(keys)
        own, keys = own[by_key], keys[by_key]
        begins = np.concatenate(([True], keys[1:] != keys[:-1]))
        order[tied], first[tied] = own, begins
        rank[own] = np.maximum.accumulate(np.where(begins, tied, 0))
        width *= 2
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """For each place of a suffix array, the bytes shared with the place before, counted
    up to ``most``.

    After Kasai: one position further in the text, at most one byte less is shared, so
    the count goes on from there. Many stretches of the text advance side by side.
    """
    n = len(text)
    before = np.full(n, n, dtype=np.int64)
    before[order[1:]] = order[:-1]
    # Two different ends, so that nothing matches beyond the text.
    padded = np.concatenate((text.astype(np.int16), np.full(most + 1, -1, dtype=np.int16)))
    other = np.concatenate((text.astype(np.int16), np.full(most + 1, -2, dtype=np.int16)))
    shared = np.zeros(n, dtype=np.int32)
    at = np.arange(0, n, LANE)
    end, count = np.minimum(at + LANE, n), np.zeros(len(at), dtype=np.int64)
    while len(at):
        same = (count < most) & (padded[at + count] == other[before[at] + count])
        done = ~same
        shared[at[done]] = count[done]
        count = np.where(same, count + 1, np.maximum(count - 1, 0))
        at = at + done
        if (at == end).any():
            going = at < end
            at, end, count = at[going], end[going], count[going]
    return shared[order]


def contains(text: np.ndarray, order: np.ndarray, other: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Whether ``width`` bytes from each of ``starts`` in ``other`` also begin at one of the
    positions in ``order``, which are sorted by their text: by binary search. ``width`` is
    a multiple of eight."""
    if not len(order):
        return np.zeros(len(starts), dtype=bool)
    ours, theirs = _words(text), _words(other)

    def compare(places: np.ndarray) -> np.ndarray:
        """-1, 0 or 1 as the text at these places is below, equal to or above the sought."""
        result, open_ = np.zeros(len(starts), dtype=np.int8), np.arange(len(starts))
        for i in range(0, width, 8):
            a, b = ours[order[places[open_]] + i], theirs[starts[open_] + i]
            result[open_] = (a > b).astype(np.int8) - (a < b)
            open_ = open_[a == b]
        return result

    low, high = np.zeros(len(starts), dtype=np.int64), np.full(len(starts), len(order), dtype=np.int64)
    while (low < high).any():
        middle = (low + high) // 2
        below = compare(np.minimum(middle, len(order) - 1)) < 0
        going = low < high
        low, high = np.where(going & below, middle + 1, low), np.where(going & ~below, middle, high)
    return (low < len(order)) & (compare(np.minimum(low, len(order) - 1)) == 0)
