"""Suffix arrays in linear time by grouping suffixes under their Lyndon prefixes."""

from __future__ import annotations

from collections import defaultdict

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of a sequence of numbers, in order; a suffix comes before its extensions.

    First the suffixes are grouped by the longest Lyndon word that each begins with. Groups are taken
    from the greatest down: each of their suffixes points to the nearest one before it in a lower group,
    and that one's word grows by the group's word, which moves it up within its own group. A suffix is its
    Lyndon word followed by the next smaller suffix, so a last pass in ascending order puts every suffix
    at the next free place of its group; nothing is renamed and sorted again.
    """
    text = np.concatenate([np.unique(symbols, return_inverse=True)[1] + 1, [0]])
    n = len(text)
    order = np.argsort(text, kind="stable")
    ranked = text[order]
    edge = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
    lengths = np.diff(np.append(edge, n))
    group = np.empty(n, np.int64)
    group[order] = np.repeat(edge, lengths)
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    order, group, place = order.tolist(), group.tolist(), place.tolist()
    end = dict(zip(edge.tolist(), (edge + lengths).tolist()))
    smaller = [-1] * n

    top = n
    while top:
        own = group[order[top - 1]]
        followers: dict[int, int] = defaultdict(int)
        for i in sorted(order[own:top]) if top - own > 1 else order[own:top]:
            j = i - 1
            while j >= 0 and group[j] >= own:
                j = smaller[j]
            smaller[i] = j
            if j >= 0:
                followers[j] += 1
        by_count: dict[int, list[int]] = defaultdict(list)
        for j, count in followers.items():
            by_count[count].append(j)
        for count in sorted(by_count, reverse=True):
            free: dict[int, int] = {}
            for j in by_count[count]:
                old = group[j]
                to = free.get(old, end[old]) - 1
                free[old] = to
                other, at = order[to], place[j]
                order[to], order[at], place[j], place[other] = j, other, to, at
            for old, new in free.items():
                if new > old:
                    end[new], end[old] = end[old], new
                    for j in order[new:end[new]]:
                        group[j] = new
        top = own

    found, free = [-1] * n, list(range(n))
    placed = bytearray(n)
    found[0], placed[n - 1] = n - 1, 1
    for i in range(n):
        j = found[i] - 1
        while j >= 0 and not placed[j]:
            to = group[j]
            found[free[to]] = j
            free[to] += 1
            placed[j] = 1
            j = smaller[j]
    return np.array(found[1:], np.int64)
