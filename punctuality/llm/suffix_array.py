"""Suffix arrays in numpy: Larsson-Sadakane refinement and Kasai's common prefixes."""

from __future__ import annotations

import numpy as np


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of ``data`` in order.

    Suffixes are first sorted by five bytes. Each round then sorts only the
    groups that are still equal, by the rank of what follows, which doubles
    the bytes compared.
    """
    n, depth = len(data), 5
    if not n:
        return np.empty(0, np.int64)
    padded = np.concatenate((data.astype(np.uint64) + np.uint64(1), np.zeros(depth, np.uint64)))
    key = np.zeros(n, np.uint64)
    for i in range(depth):
        key = key * np.uint64(257) + padded[i : i + n]
    by_key, new = _sorted_places(key, 41)
    order, rank = by_key, np.zeros(n + 1, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(1, n + 1), 0))
    open_places = np.arange(n)
    while True:
        alone = np.concatenate((new, [True]))
        open_places = open_places[~(alone[:-1] & alone[1:])]
        if not len(open_places):
            return order
        members = order[open_places]
        key = rank[members] * (n + 1) + rank[np.minimum(members + depth, n)]
        by_key, new = _sorted_places(key.astype(np.uint64), 2 * (n + 1).bit_length())
        members = members[by_key]
        order[open_places] = members
        rank[members] = np.maximum.accumulate(np.where(new, open_places + 1, 0))
        depth *= 2


def _sorted_places(key: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of ``key`` in its order, and where a new value begins.

    If a key of ``bits`` bits and its place fit in one number, sorting those is
    several times faster than sorting places.
    """
    place_bits = len(key).bit_length()
    if bits + place_bits <= 64:
        both = np.sort(key << np.uint64(place_bits) | np.arange(len(key), dtype=np.uint64))
        places, key = (both & np.uint64((1 << place_bits) - 1)).astype(np.int64), both >> np.uint64(place_bits)
    else:
        places = np.argsort(key, kind="stable")
        key = key[places]
    return places, np.concatenate(([True], key[1:] != key[:-1]))


def common_prefixes(data: np.ndarray, order: np.ndarray, starts: np.ndarray, lengths: np.ndarray, most: int) -> np.ndarray:
    """For each suffix in ``order``, how many bytes it shares with the one before it, ``most`` at most.

    By Kasai's rule a suffix shares at most one byte less than the suffix that
    starts a byte earlier. The stretches ``starts``, ``lengths`` that make up
    ``data`` are walked side by side, each by that rule.
    """
    n = len(data)
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    shared_at = np.zeros(n, np.int64)
    eights = np.lib.stride_tricks.sliding_window_view(data, 8).copy().view(np.uint64).ravel() if n >= 8 else np.empty(0, np.uint64)
    longest_first = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[longest_first], lengths[longest_first]
    shared = np.zeros(len(starts), np.int64)
    for step in range(int(lengths.max(initial=0))):
        at = starts[: np.searchsorted(-lengths, -step, side="left")] + step
        shared = np.maximum(shared[: len(at)] - 1, 0)
        before = np.where(place[at] > 0, order[place[at] - 1], n)
        for stride, words in ((8, eights), (1, data)):
            lanes = np.arange(len(at))
            while len(lanes):
                length = shared[lanes]
                a, b = at[lanes] + length, before[lanes] + length
                inside = (length + stride <= most) & (np.maximum(a, b) + stride <= n)
                lanes, a, b = lanes[inside], a[inside], b[inside]
                lanes = lanes[words[a] == words[b]]
                shared[lanes] += stride
        shared_at[place[at]] = shared
    return shared_at
