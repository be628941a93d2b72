"""Simple-8b: as many numbers as fit into each 64-bit word.

The top four bits of a word are its selector, which says how many numbers the other 60 bits hold and
how wide they are. Numbers are packed in blocks of ``BLOCK``; the first word of each block is
recorded, so that blocks are found without reading others and all are decoded at once. A number of
more than 60 bits is an escape: its word holds the place of the number in a list beside the words.
"""

from __future__ import annotations

import numpy as np

BLOCK = 128
#: How many numbers a word holds, by selector; each has 60 // count bits. 15 is the escape.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 0, 1])
_ESCAPE, _SELECTORS = 15, range(14)
_PADDED = BLOCK + 60


def _widths(numbers: np.ndarray) -> np.ndarray:
    """Bits that each number takes."""
    low = np.frexp((numbers & np.uint64(0xFFFFFFFF)).astype(np.float64))[1]
    if not len(numbers) or numbers.max() >> np.uint64(32) == 0:
        return low.astype(np.uint8)
    high = np.frexp((numbers >> np.uint64(32)).astype(np.float64))[1]
    return np.where(high > 0, high + 32, low).astype(np.uint8)


def pack(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack unsigned 64-bit numbers: the words, each block's first word, and the escaped numbers."""
    blocks = -(-len(numbers) // BLOCK)
    padded = np.zeros((blocks, _PADDED), np.uint64)
    filled = np.zeros(blocks * BLOCK, np.uint64)
    filled[:len(numbers)] = numbers
    padded[:, :BLOCK] = filled.reshape(blocks, BLOCK)

    # the first selector whose width is enough for the numbers from each place on
    width = np.zeros((blocks, _PADDED), np.uint8)
    width[:, :BLOCK] = _widths(filled).reshape(blocks, BLOCK)
    choice = np.full((blocks, BLOCK), _ESCAPE, np.uint8)
    widest, covered = width, 1
    for selector in reversed(_SELECTORS):
        count = int(COUNTS[selector])
        while covered < count:  # widest[:, i] is over the `covered` numbers from i on
            step = min(covered, count - covered)
            widest = np.maximum(widest[:, :widest.shape[1] - step], widest[:, step:])
            covered += step
        choice[widest[:, :BLOCK] <= 60 // count] = selector

    places, place, rows = [], np.zeros(blocks, np.int64), np.arange(blocks)
    while (place < BLOCK).any():
        places.append(np.where(place < BLOCK, place, -1))
        place = place + COUNTS[choice[rows, np.minimum(place, BLOCK - 1)]] * (place < BLOCK)
    grid = np.array(places, np.int64).reshape(len(places), blocks).T
    block, _ = np.nonzero(grid >= 0)
    place = grid[grid >= 0]

    selectors = choice[block, place]
    words = selectors.astype(np.uint64) << np.uint64(60)
    for selector in _SELECTORS:
        at, count = np.flatnonzero(selectors == selector), int(COUNTS[selector])
        for i in range(count if len(at) else 0):
            words[at] |= padded[block[at], place[at] + i] << np.uint64(i * (60 // count))
    escaped = np.flatnonzero(selectors == _ESCAPE)
    words[escaped] |= np.arange(len(escaped), dtype=np.uint64)
    return words, np.searchsorted(block, rows), padded[block[escaped], place[escaped]]


def unpack(words: np.ndarray, first_words: np.ndarray, escapes: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` numbers that were packed."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    ends = np.cumsum(COUNTS[selectors])
    starts = ends - COUNTS[selectors]
    sizes = np.diff(np.append(first_words, len(words)))
    block = np.repeat(np.arange(len(first_words)), sizes)
    place = starts - np.repeat(starts[first_words], sizes) + block * _PADDED
    out = np.zeros(len(first_words) * _PADDED, np.uint64)
    payload = words & np.uint64((1 << 60) - 1)
    for selector in _SELECTORS:
        at, each = np.flatnonzero(selectors == selector), int(COUNTS[selector])
        mask = np.uint64((1 << (60 // each)) - 1)
        for i in range(each if len(at) else 0):
            out[place[at] + i] = (payload[at] >> np.uint64(i * (60 // each))) & mask
    at = selectors == _ESCAPE
    out[place[at]] = escapes[payload[at].astype(np.int64)]
    return out.reshape(-1, _PADDED)[:, :BLOCK].ravel()[:count]
