"""Suffix arrays of byte strings by induced sorting, and their common prefixes.

A suffix is *smaller* if it sorts before the next one, else *larger*.  Only the
leftmost smaller suffixes are sorted directly; all others follow from them in two
linear scans over the array, one for each kind.  The scans here take a whole bucket
of suffixes with the same first byte at a time.
"""

from __future__ import annotations

import numpy as np


def are_smaller(data: np.ndarray) -> np.ndarray:
    """For each suffix whether it sorts before the next; the end sorts before everything."""
    ends = np.flatnonzero(np.append(data[1:] != data[:-1], True))
    after = np.append(data[ends[1:]], 0)
    smaller = data[ends] < after
    smaller[-1] = False
    return np.repeat(smaller, np.diff(ends, prepend=-1))


def induce(data: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the ``leftmost`` smaller ones in order."""
    n = len(data)
    order = np.empty(n, np.int64)
    sizes = np.bincount(data, minlength=256)
    bucket = np.cumsum(sizes) - sizes
    first = data[leftmost]
    seeds = np.split(leftmost[np.argsort(first, kind="stable")], np.cumsum(np.bincount(first, minlength=256))[:-1])

    def push(found: np.ndarray, kind: bool, free: np.ndarray, way: int) -> None:
        before = found[found > 0] - 1
        before = before[smaller[before] == kind]
        own = data[before]
        rank = np.argsort(own, kind="stable")
        before, own = before[rank], own[rank]
        counts = np.bincount(own, minlength=256)
        within = np.arange(len(own)) - (np.cumsum(counts) - counts)[own]
        order[free[own] + way * within] = before
        free += way * counts

    heads = bucket.copy()
    order[heads[data[-1]]] = n - 1
    heads[data[-1]] += 1
    for c in np.flatnonzero(sizes):
        done = bucket[c]
        while done < heads[c]:  # larger suffixes of this bucket can lead to more of it
            part = order[done:heads[c]].copy()
            done = heads[c]
            push(part, False, heads, 1)
        push(seeds[c], False, heads, 1)
    tails = bucket + sizes - 1
    for c in np.flatnonzero(sizes)[::-1]:
        done = bucket[c] + sizes[c] - 1
        while done > tails[c]:
            part = order[tails[c] + 1:done + 1][::-1].copy()
            done = tails[c]
            push(part, True, tails, -1)
        push(order[bucket[c]:heads[c]][::-1], True, tails, -1)
    return order


def suffix_order(data: np.ndarray, depth: int) -> np.ndarray:
    """The suffixes of ``data`` in order of their first ``depth`` bytes at least.

    The substrings between leftmost smaller suffixes are sorted by a first round of
    inducing and named in that order.  The names form a shorter text, whose suffixes
    are ranked by pairs, then pairs of pairs, until they differ or span ``depth``.
    """
    smaller = are_smaller(data)
    places = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(places) > 1:
        by_substring = induce(data, smaller, places)
        is_place = np.zeros(len(data), bool)
        is_place[places] = True
        by_substring = by_substring[is_place[by_substring]]
        names = np.empty(len(data), np.int64)
        names[by_substring] = np.cumsum(np.append(False, differ(data, places, by_substring)))
        ranks, span = names[places], 1
        # A substring spans two bytes or more, the one after it not counted.
        while 2 * span < depth and (top := int(ranks.max()) + 2) <= len(ranks):
            following = np.zeros_like(ranks)
            following[:-span] = ranks[span:] + 1
            ranks = np.unique(ranks * top + following, return_inverse=True)[1]
            span *= 2
        places = places[np.argsort(ranks, kind="stable")]
    return induce(data, smaller, places)


def differ(data: np.ndarray, places: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Whether neighbours in ``ordered`` start unlike substrings, each up to and with the next of ``places``."""
    sizes = np.zeros(len(data), np.int64)
    sizes[places] = np.diff(places, append=len(data) - 1) + 1
    a, b = ordered[:-1], ordered[1:]
    unlike = sizes[a] != sizes[b]
    rest = np.flatnonzero(~unlike)
    step = 0
    while len(rest):
        equal = data[a[rest] + step] == data[b[rest] + step]
        unlike[rest[~equal]] = True
        step += 1
        rest = rest[equal & (sizes[a[rest]] > step)]
    return unlike


def common_prefixes(data: np.ndarray, ordered: np.ndarray, most: int) -> np.ndarray:
    """For each suffix, by its place, the bytes it shares with the one before it in ``ordered``.

    Places that follow each other and whose neighbours do so too share one byte less
    each time; only the first of such a row is compared, for up to ``most`` bytes and the
    length of the row.  Suffixes not in ``ordered``, and the first, get 0.
    """
    before = np.full(len(data), -1)
    before[ordered[1:]] = ordered[:-1]
    place = np.flatnonzero(before >= 0)
    if not len(place):
        return np.zeros(len(data), np.int64)
    partner = before[place]
    heads = np.flatnonzero(np.append(True, (np.diff(place) != 1) | (np.diff(partner) != 1)
                                     | (data[place[:-1]] != data[partner[:-1]])))
    rows = np.diff(heads, append=len(place))
    a, b = place[heads], partner[heads]
    room = np.minimum(len(data) - np.maximum(a, b), most + rows)
    shared, rest, step = np.zeros(len(heads), np.int64), np.arange(len(heads)), 0
    padded = np.append(data, np.zeros(8, np.uint8))
    words = np.lib.stride_tricks.as_strided(padded, (len(data) + 1, 8), (1, 1))
    while len(rest):
        one, other = words[a[rest] + step], words[b[rest] + step]
        unequal = one != other
        first = np.where(unequal.any(1), unequal.argmax(1), 8)
        shared[rest] += first
        step += 8
        rest = rest[(first == 8) & (room[rest] > step)]
    out = np.zeros(len(data), np.int64)
    inside = np.arange(len(place)) - np.repeat(heads, rows)
    out[place] = np.maximum(np.repeat(np.minimum(shared, room), rows) - inside, 0)
    return out
