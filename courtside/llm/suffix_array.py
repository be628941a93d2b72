"""Suffix arrays of byte strings by induced sorting, one numpy step for many suffixes at a time."""

from __future__ import annotations

import numpy as np

from courtside.llm.text import EXACT, RangeHash

_SYMBOLS = 257  # the end marker and 256 bytes


def _grouped(suffixes: np.ndarray, symbols: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """The suffixes by first symbol, in the order given."""
    order = np.argsort(symbols, kind="stable")
    cuts = np.flatnonzero(np.diff(symbols[order])) + 1
    parts = np.split(suffixes[order], cuts)
    return [(int(symbols[order[i]]), p) for i, p in zip(np.append(0, cuts), parts, strict=True)] if len(order) else []


def _induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """All suffixes in order, from the sorted leftmost-smaller ones (``seeds``).

    Buckets of one first symbol are walked upwards to place the larger suffixes before those seen,
    and downwards to place the smaller ones. A wave is all suffixes of a bucket known so far.
    """
    def walk(symbols: range, first: dict[int, list], second: dict[int, np.ndarray], kind: bool) -> list[np.ndarray]:
        placed: dict[int, list[np.ndarray]] = first
        for c in symbols:
            waves, i = placed[c], 0
            while i <= len(waves):
                wave = waves[i] if i < len(waves) else second.get(c, _NONE)
                last = i == len(waves)
                i += 1
                before = wave[wave > 0] - 1
                before = before[smaller[before] == kind]
                for symbol, group in _grouped(before, text[before]):
                    placed[symbol].append(group)
                if last:
                    break
        return [np.concatenate(placed[c]) if placed[c] else _NONE for c in range(_SYMBOLS)]

    larger = walk(range(_SYMBOLS), {c: [] for c in range(_SYMBOLS)}, dict(_grouped(seeds, text[seeds])), False)
    start = {c: [] for c in range(_SYMBOLS)}
    start[0].append(np.array([len(text) - 1]))
    lesser = walk(range(_SYMBOLS - 1, -1, -1), start, {c: x[::-1] for c, x in enumerate(larger)}, True)
    return np.concatenate([part for c in range(_SYMBOLS) for part in (larger[c], lesser[c][::-1])])


_NONE = np.zeros(0, np.int64)


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes, ordered by their first ``depth`` bytes at least."""
    text = np.append(data.astype(np.int16) + 1, 0).astype(np.int16)
    n = len(text)

    # a suffix is smaller than the next if its first symbol is, or the first one that differs
    rises = np.sign(np.diff(text))
    change = np.minimum.accumulate(np.where(rises != 0, np.arange(n - 1), n)[::-1])[::-1]
    smaller = np.append(rises[change] > 0 if n > 1 else [], True).astype(bool)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if n == 1:
        return _NONE

    # sort the stretches between leftmost-smaller positions by a first induction, and name them
    is_leftmost = np.zeros(n, bool)
    is_leftmost[leftmost] = True
    order = _induce(text, smaller, leftmost)
    order = order[is_leftmost[order]]
    number = np.zeros(n, np.int64)
    number[leftmost] = np.arange(len(leftmost))
    ends = np.append(leftmost[1:] + 1, n)[number[order]]
    hashes = RangeHash(np.append(EXACT[data], np.uint64(1)))(order, np.minimum(ends, n))
    names = np.zeros(len(leftmost), np.int64)
    names[number[order]] = np.cumsum(np.append(0, hashes[1:] != hashes[:-1]))

    # the suffixes of the names: each round doubles the number of names that are compared
    known = 1
    while known * 2 <= depth + 2 and names.max() + 1 < len(names):
        following = np.append(names[known:] + 1, np.zeros(min(known, len(names)), np.int64))
        names = np.unique(names * (len(names) + 2) + following, return_inverse=True)[1]
        known *= 2
    return _induce(text, smaller, leftmost[np.argsort(names, kind="stable")])[1:]


def common_prefixes(data: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """For each suffix of ``order`` the number of bytes it shares with the one before it there, up to ``limit``.

    The numbers are permuted to text order: that of suffix i is at i. Eight bytes are compared at a time.
    """
    eight = np.lib.stride_tricks.sliding_window_view(np.append(data, np.zeros(limit + 15, np.uint8)), 8)
    words = np.ascontiguousarray(eight).view("<u8").ravel()
    before = np.full(len(data) + 1, -1)
    before[order[1:]] = order[:-1]
    one = np.flatnonzero(before >= 0)  # in text order neighbours mostly follow neighbours, which memory likes
    shared, other = np.zeros(len(data) + 1, np.int64), before[one]
    shared[one] = np.minimum(limit, len(data) - np.maximum(one, other))
    for done in range(0, limit, 8):
        differ = words[one + done] ^ words[other + done]
        ended = np.flatnonzero(differ)
        lowest = differ[ended] & (~differ[ended] + np.uint64(1))
        first = (np.frexp(lowest.astype(np.float64))[1] - 1) // 8  # the first byte that differs
        shared[one[ended]] = np.minimum(shared[one[ended]], done + first)
        if len(ended):
            same = differ == 0
            one, other = one[same], other[same]
    return shared


def repeats_earlier(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """For each start, whether the ``length`` bytes from there also begin at a smaller one of ``starts``."""
    wanted = np.zeros(len(data) + 1, bool)
    wanted[starts] = True
    order = suffix_array(data, length)
    order = order[wanted[order]]
    out = np.zeros(len(data) + 1, bool)
    if len(order):
        group = np.flatnonzero(common_prefixes(data, order, length)[order] < length)
        first = np.minimum.reduceat(order, group)
        out[order] = order != np.repeat(first, np.diff(np.append(group, len(order))))
    return out[starts]
