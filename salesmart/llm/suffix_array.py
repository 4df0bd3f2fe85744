"""Suffix array of integer symbols by linear grouping of Lyndon prefixes."""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``symbols``, in ascending order.

    First, suffixes are grouped by their longest Lyndon prefix. Groups start as
    equal first symbols and are taken in descending order. Each member finds
    the previous suffix of a smaller group; that suffix's prefix grows by the
    member's, which moves it to a new group just above its old one. Then the
    suffixes are emitted in ascending order: what follows a suffix's Lyndon
    prefix is a smaller suffix, so each emitted suffix places those that end in
    it at the next free place of their groups. No text is renamed or sorted
    again.
    """
    n = len(symbols)
    if not n:
        return np.zeros(0, np.int64)
    _, codes = np.unique(symbols, return_inverse=True)
    group = codes.ravel().tolist()
    count = max(group) + 1
    members: list[list[int]] = [[] for _ in range(count)]
    for i, g in enumerate(group):
        members[g].append(i)
    length = [1] * count
    below = list(range(-1, count - 1))
    above = [*range(1, count), -1]
    done = bytearray(n)
    smaller = list(range(-1, n - 1))  # previous suffix of a smaller group, once found
    top = count - 1
    ascending = []
    while top >= 0:
        own = members[top]
        if len(own) > 1:
            own = members[top] = sorted([i for i in own if group[i] == top])
        elif own and group[own[0]] != top:
            own = members[top] = []
        if own:
            ascending.append(top)
        times: dict[int, int] = {}
        for i in own:
            done[i] = 1
            p = smaller[i]
            while p >= 0 and done[p]:
                p = smaller[p]
            smaller[i] = p
            if p >= 0:
                times[p] = times.get(p, 0) + 1
        size = length[top]
        for k in sorted(set(times.values()), reverse=True) if len(times) > 1 else times.values():
            moved: dict[int, int] = {}
            for p, m in times.items():
                if m == k:
                    old = group[p]
                    new = moved.get(old)
                    if new is None:
                        new = moved[old] = len(length)
                        length.append(length[old] + k * size)
                        members.append([p])
                        up = above[old]
                        below.append(old)
                        above.append(up)
                        above[old] = new
                        below[up] = new
                    else:
                        members[new].append(p)
                    group[p] = new
        top = below[top]

    free = [0] * len(length)
    place = 0
    for g in reversed(ascending):
        free[g] = place
        place += len(members[g])
    ends = np.arange(n) + np.array(length)[np.array(group)]
    by_end = np.argsort(ends, kind="stable")
    first = np.searchsorted(ends[by_end], np.arange(n + 2)).tolist()
    by_end = by_end.tolist()
    order = [n] * n
    at = -1
    while at < n:
        j = n if at < 0 else order[at]
        for i in by_end[first[j]:first[j + 1]]:
            g = group[i]
            order[free[g]] = i
            free[g] += 1
        at += 1
    return np.array(order)
