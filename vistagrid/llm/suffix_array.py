"""Linear-time suffix sorting by grouping, and repeated fixed-length strings.

The construction sorts suffixes without recursion (U. Baier, "Linear-time
suffix sorting", CPM 2016). A suffix's Lyndon prefix is its longest prefix
that is smaller than all its own proper suffixes.

Phase 1 puts suffixes with the same Lyndon prefix into one group, starting
from groups by first symbol and taking groups in descending order. For each
suffix of the group at hand, a pointer finds the nearest suffix to its left
that belongs to a smaller group; there, the Lyndon prefix grows by that of the
group at hand, once for each member that points to it, so those suffixes move
up into groups of their own.

Phase 2 fills the suffix array from the smallest suffix on. The suffixes that
follow the same pointers back from a placed suffix are next in their groups.
"""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of an integer sequence in ascending order."""
    n = len(symbols)
    if n == 0:
        return np.zeros(0, dtype=np.int64)
    by_symbol = np.argsort(symbols, kind="stable")
    cuts = np.flatnonzero(np.diff(symbols[by_symbol])) + 1
    members = [part.tolist() for part in np.split(by_symbol, cuts)]
    above = [*range(1, len(members)), -1]
    below = [-1, *range(len(members) - 1)]
    group_of = np.empty(n, dtype=np.int64)
    group_of[by_symbol] = np.repeat(np.arange(len(members)), [len(m) for m in members])
    group_of = group_of.tolist()

    # Unfinished suffixes form a linked list; taking one out leaves in ``left``
    # the nearest suffix of a smaller group. The last slot closes the list.
    left = list(range(-1, n))
    right = [*range(1, n + 1), 0]
    order = []
    group = len(members) - 1
    while group >= 0:
        members[group] = final = [i for i in members[group] if group_of[i] == group]
        order.append(group)
        runs: dict[int, int] = {}
        for i in final:
            p, r = left[i], right[i]
            right[p] = r
            left[r] = p
            if p >= 0:
                runs[p] = runs.get(p, 0) + 1
        levels: dict[int, list[int]] = {}
        for p, times in runs.items():
            levels.setdefault(times, []).append(p)
        for times in sorted(levels, reverse=True):
            moved: dict[int, int] = {}
            for p in levels[times]:
                old = group_of[p]
                new = moved.get(old)
                if new is None:
                    new = moved[old] = len(members)
                    members.append([])
                    up = above[old]
                    above.append(up)
                    below.append(old)
                    above[old] = new
                    below[up] = new
                members[new].append(p)
                group_of[p] = new
        group = below[group]

    slot = [0] * len(members)
    start = 0
    for group in reversed(order):
        slot[group] = start
        start += len(members[group])
    out = [-1] * n
    placed = bytearray(n)

    def place(i: int) -> None:
        while i >= 0 and not placed[i]:
            placed[i] = 1
            g = group_of[i]
            out[slot[g]] = i
            slot[g] += 1
            i = left[i]

    place(n - 1)
    for k in range(n):
        place(out[k] - 1)
    return np.array(out, dtype=np.int64)


def repeated_starts(pieces: list[np.ndarray], length: int) -> list[np.ndarray]:
    """For each piece, which of its strings of ``length`` symbols start anywhere else too.

    Pieces are arrays of positive integers. Returns one boolean array per piece
    with an entry for each start position (``len(piece) - length + 1`` of them).
    """
    sizes = np.fromiter((len(p) for p in pieces), np.int64, len(pieces))
    begins = np.cumsum(sizes + 1) - sizes - 1
    symbols = np.zeros(int(sizes.sum()) + len(pieces), dtype=np.int64)
    starts = np.zeros(len(symbols), dtype=bool)
    for begin, piece in zip(begins.tolist(), pieces):
        symbols[begin:begin + len(piece)] = piece
        starts[begin:begin + max(0, len(piece) - length + 1)] = True
    repeated = np.zeros(len(symbols), dtype=bool)
    if starts.any():
        ranked = suffix_array(symbols)
        ranked = ranked[starts[ranked]]
        strings = np.lib.stride_tricks.sliding_window_view(symbols, length)[ranked]
        same = (strings[1:] == strings[:-1]).all(axis=1)
        repeated[ranked[1:][same]] = True
        repeated[ranked[:-1][same]] = True
    return [repeated[b:b + max(0, s - length + 1)] for b, s in zip(begins.tolist(), sizes.tolist())]
