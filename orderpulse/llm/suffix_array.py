"""Suffix arrays by induced sorting, and common prefixes in text order, on whole arrays at a time."""

from __future__ import annotations

import numpy as np


def common_prefix(s: np.ndarray, a: np.ndarray, b: np.ndarray, limit: np.ndarray | None = None) -> np.ndarray:
    """Length of the common prefix of the suffixes at ``a`` and ``b``, pair by pair, up to ``limit``."""
    out = np.zeros(len(a), dtype="int64")
    room = len(s) - np.maximum(a, b)
    if limit is not None:
        room = np.minimum(room, limit)
    who, step = np.arange(len(a)), 1
    while len(who):
        size = min(step, 256)
        place = out[who, None] + np.arange(size)
        inside = place < room[who, None]
        left, right = (np.minimum(x[who, None] + place, len(s) - 1) for x in (a, b))
        same = (s[left] == s[right]) & inside
        full = same.all(axis=1)
        out[who] += np.where(full, size, same.argmin(axis=1))
        who, step = who[full], step * 2
        if len(who) * min(step, 256) > 4_000_000:
            step = 1
    return out


def suffix_types(s: np.ndarray) -> np.ndarray:
    """True where a suffix is smaller than the one after it; the last one counts as smaller."""
    rise = np.sign(np.diff(s.astype("int64")))
    places = np.where(rise != 0, np.arange(len(rise)), len(rise))
    after = np.minimum.accumulate(places[::-1])[::-1]
    return np.append(np.append(rise, 1)[after] > 0, True)


def induce(s: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray, symbols: int) -> np.ndarray:
    """The order of all suffixes from the order of the ``leftmost`` ones.

    Symbols are taken in ascending order, then in descending order. The
    suffixes listed for one symbol put their predecessors into the lists of
    the symbols these begin with; a run of one symbol takes several steps.
    """
    order = np.full(len(s), -1, dtype="int32")
    ends = np.cumsum(np.bincount(s, minlength=symbols))
    starts = np.concatenate([[0], ends[:-1]])
    first = s[leftmost]
    known = np.bincount(first, minlength=symbols)
    own = [leftmost[b - n:b] for b, n in zip(np.cumsum(known).tolist(), known.tolist())]

    def predecessors(block: np.ndarray, kind: bool) -> np.ndarray:
        block = block[block > 0] - 1
        return block[smaller[block] == kind]

    def place(found: np.ndarray, at: np.ndarray, way: int) -> None:
        letters = s[found]
        ranked = np.argsort(letters, kind="stable")
        letters, found = letters[ranked], found[ranked]
        count = np.bincount(letters, minlength=symbols)
        step = np.arange(len(found)) - (np.cumsum(count) - count)[letters]
        order[at[letters] + way * step] = found
        at += way * count

    heads = starts.copy()
    for c in range(symbols):
        done = starts[c]
        while done < heads[c]:
            done, block = heads[c], order[done:heads[c]]
            place(predecessors(block, False), heads, 1)
        if len(own[c]):
            place(predecessors(own[c], False), heads, 1)
    tails = ends - 1
    order[0] = len(s) - 1
    tails[s[-1]] -= 1
    for c in range(symbols - 1, -1, -1):
        done = ends[c] - 1
        while done > tails[c]:
            done, block = tails[c], order[tails[c] + 1:done + 1][::-1]
            place(predecessors(block, True), tails, -1)
        place(predecessors(order[starts[c]:heads[c]][::-1], True), tails, -1)
    return order


def rank_order(names: np.ndarray) -> np.ndarray:
    """Suffix order of a short string over many symbols, by doubling the compared length."""
    rank, length = names.astype("int64"), 1
    while True:
        after = np.zeros(len(rank), dtype="int64")
        after[:-length or None] = rank[length:] + 1 if length < len(rank) else 0
        key = rank * (len(rank) + 2) + after
        order = np.argsort(key, kind="stable")
        new = np.empty(len(rank), dtype="int64")
        new[order] = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        if new[order[-1]] == len(rank) - 1:
            return order
        rank, length = new, length * 2


def suffix_array(s: np.ndarray, symbols: int) -> np.ndarray:
    """Start places of all suffixes in order. The last symbol of ``s`` must be its smallest and occur once.

    Suffixes are classed as smaller or larger than their successors. The
    substrings between leftmost smaller ones are sorted by inducing and named
    by rank; the string of names, at most half as long, is sorted in turn, and
    its order induces that of all suffixes.
    """
    smaller = suffix_types(s)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(leftmost) < 2:
        return induce(s, smaller, leftmost, symbols)
    by_letter = leftmost[np.argsort(s[leftmost], kind="stable")]
    is_leftmost = np.zeros(len(s), dtype=bool)
    is_leftmost[leftmost] = True
    order = induce(s, smaller, by_letter, symbols)
    order = order[is_leftmost[order]]
    number = np.zeros(len(s), dtype="int64")
    number[leftmost] = np.arange(len(leftmost))
    lengths = np.diff(leftmost, append=len(s) - 1) + 1
    a, b = order[:-1].astype("int64"), order[1:].astype("int64")
    size_a, size_b = lengths[number[a]], lengths[number[b]]
    equal = size_a == size_b
    equal[equal] = common_prefix(s, a[equal], b[equal], size_a[equal]) == size_a[equal]
    names = np.empty(len(leftmost), dtype="int64")
    names[number[order]] = np.concatenate([[0], np.cumsum(~equal)])
    return induce(s, smaller, leftmost[rank_order(names)], symbols)


def permuted_prefixes(s: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each place, the common prefix of its suffix with the one before it in ``order``.

    Where both suffixes follow equal symbols, the value is one less than at
    the place before, so only the other places are compared.
    """
    before = np.full(len(s), -1, dtype="int64")
    before[order[1:]] = order[:-1]
    places = np.arange(len(s))
    linked = (before > 0) & (places > 0)
    linked[linked] = s[before[linked] - 1] == s[places[linked] - 1]
    fresh = np.flatnonzero(~linked)
    values = np.zeros(len(s), dtype="int64")
    real = fresh[before[fresh] >= 0]
    values[real] = common_prefix(s, real, before[real])
    source = np.maximum.accumulate(np.where(linked, 0, places))
    return values[source] - (places - source)
