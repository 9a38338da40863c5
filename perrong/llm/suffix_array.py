"""Suffix arrays by induced sorting, with permuted common prefixes, on NumPy arrays.

A suffix is of type S if it is smaller than the next one, else of type L.  Once
the leftmost S suffixes of every run (LMS) are in order, one pass up and one
pass down over the first-byte buckets put all others in place.  Both passes
move whole buckets at a time, so the work is linear and runs in array code.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

#: Added to every byte; below it lie the end of the string and the end of a text.
SHIFT, TEXT_END = 2, 1


def _deal(bucket: list[list[np.ndarray]], text: np.ndarray, at: np.ndarray) -> None:
    """Append positions ``at`` to the buckets of their first symbols, in order."""
    if len(at):
        symbol = text[at]
        order = np.argsort(symbol, kind="stable")
        at, symbol = at[order], symbol[order]
        cuts = np.flatnonzero(symbol[1:] != symbol[:-1]) + 1
        for part, first in zip(np.split(at, cuts), symbol[np.concatenate([[0], cuts])]):
            bucket[first].append(part)


def _joined(parts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate(parts) if parts else np.zeros(0, np.int64)


def _induce(text: np.ndarray, is_s: np.ndarray, lms: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the LMS suffixes in order."""
    size = int(text.max()) + 1
    seeds, large, small = ([[] for _ in range(size)] for _ in range(3))
    _deal(seeds, text, lms)
    for step, kind, placed in ((1, False, large), (-1, True, small)):
        for c in range(size)[::step]:
            wave, waves = _joined(placed[c]), []
            while len(wave):  # runs of the symbol itself
                waves.append(wave)
                before = wave[wave > 0] - 1
                wave = before[(text[before] == c) & (is_s[before] == kind)]
            placed[c] = waves
            scanned = _joined([*waves, *(seeds[c] if step > 0 else [_joined(large[c])[::-1]])])
            before = scanned[scanned > 0] - 1
            _deal(placed, text, before[text[before] * step > c * step])
        if step > 0:
            small[0].append(np.array([len(text) - 1]))
    return _joined([x for c in range(size) for x in (*large[c], _joined(small[c])[::-1])])


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``text`` in order; it ends in its only 0."""
    n = len(text)
    rise = np.sign(np.diff(text))
    turns = np.flatnonzero(rise)
    is_s = np.ones(n, bool)
    is_s[:-1] = rise[turns[np.searchsorted(turns, np.arange(n - 1))]] > 0 if n > 1 else True
    lms = np.flatnonzero(is_s[1:] & ~is_s[:-1]) + 1
    # LMS substrings come out sorted when their suffixes are induced in any order.
    order = _induce(text, is_s, lms)
    is_lms = np.zeros(n, bool)
    is_lms[lms] = True
    order = order[is_lms[order]]
    number = np.zeros(n, np.int64)
    number[lms] = np.arange(len(lms))
    length = np.append(np.diff(lms) + 1, 1)
    return _induce(text, is_s, lms[_sort_reduced(_names(text, is_s, lms, length, number[order]))])


def _names(text, is_s, lms, length, order) -> np.ndarray:
    """The rank of each LMS substring among the distinct ones; ``order`` sorts them."""
    a, b = order[:-1], order[1:]
    same = length[a] == length[b]
    a, b, size = a[same], b[same], length[a[same]]
    offset = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    x, y = np.repeat(lms[a], size) + offset, np.repeat(lms[b], size) + offset
    differs = (text[x] != text[y]) | (is_s[x] != is_s[y])
    new = np.ones(len(order), bool)
    if len(size):
        new[1:][same] = np.logical_or.reduceat(differs, np.cumsum(size) - size)
    rank = np.zeros(len(order), np.int64)
    rank[order] = np.cumsum(new) - 1
    return rank


def _sort_reduced(rank: np.ndarray) -> np.ndarray:
    """The suffixes of the string of names in order.

    Its alphabet is too large for buckets, so ranks over 1, 2, 4 ... names are
    sorted until all differ.
    """
    n, width = len(rank), 1
    while True:
        following = np.zeros(n, np.int64)
        following[: max(0, n - width)] = rank[width:] + 1
        key = rank * (n + 1) + following
        if n < (1 << 21) - 1:  # key and position fit one number, and numbers sort fast
            order = np.sort(key << 21 | np.arange(n)) & (1 << 21) - 1
        else:
            order = np.argsort(key, kind="stable")
        if rank.max(initial=0) >= n - 1:
            return order
        key = key[order]
        rank = np.zeros(n, np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(key[1:] != key[:-1])])
        width *= 2


def common_prefixes(text: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(before, length) by position: the suffix sorted just before and their common prefix.

    A common prefix stops at the end of a text.  If the symbols before both
    suffixes agree, its length is one less than at the position before; only
    the others are compared.
    """
    n = len(text)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    at = np.arange(n)
    follows = (at > 0) & (before > 0)
    follows[follows] = text[at[follows] - 1] == text[before[follows] - 1]
    follows[1:] &= text[:-1] > TEXT_END
    own = np.flatnonzero(~follows)
    found = np.zeros(n, np.int64)
    active, matched = own[before[own] >= 0], 0
    while len(active):
        x = text[active + matched]
        active = active[(x == text[before[active] + matched]) & (x > TEXT_END)]
        matched += 1
        found[active] = matched
    start = own[np.searchsorted(own, at, "right") - 1]
    return before, np.maximum(found[start] - (at - start), 0)


def repeated_starts(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, position) of every string of ``length`` bytes that starts at several places in ``texts``."""
    size = np.array([len(t) for t in texts], np.int64)
    data = np.frombuffer(b"".join(texts), np.uint8).astype(np.int16) + SHIFT
    begin = np.cumsum(size + 1) - size - 1
    text = np.full(len(data) + len(texts) + 1, TEXT_END, np.int16)
    text[np.arange(len(data)) + np.repeat(np.arange(len(texts)), size)] = data
    text[-1] = 0
    before, common = common_prefixes(text, suffix_array(text))
    long = np.flatnonzero(common >= length)
    found = np.zeros(len(text), bool)
    found[long] = found[before[long]] = True
    at = np.flatnonzero(found)
    owner = np.searchsorted(begin, at, "right") - 1
    return owner, at - begin[owner]


cloudpickle.register_pickle_by_value(sys.modules[__name__])
