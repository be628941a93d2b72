"""Vectorised tokens and hashes over the bytes of an Arrow text column.

An Arrow string column is one byte buffer plus offsets. The helpers here work on that buffer
with numpy, so no Python object is made per document or per word. A null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes handled at once; the numpy work arrays take about ten times as much memory.
SLICE_BYTES = 2_000_000

_MULTIPLIER = 0x9E3779B97F4A7C15
_powers = {}


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (bytes, bounds) for runs of rows of about ``limit`` bytes, in row order.

    Row i of a run is ``bytes[bounds[i]:bounds[i + 1]]``. A longer text is a run by itself.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of the multiplier and of its inverse modulo 2^64."""
    if len(_powers.get("up", ())) < n:
        size = max(n, SLICE_BYTES + 1)
        for name, base in (("up", _MULTIPLIER), ("down", pow(_MULTIPLIER, -1, 1 << 64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"][:n], _powers["down"][:n]


class RangeHash:
    """64-bit hashes of any ranges of a value sequence; equal ranges hash alike wherever they lie."""

    def __init__(self, values: np.ndarray):
        up, self._down = _power_tables(len(values) + 1)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[:-1], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._down[starts])

    def windows(self, length: int) -> np.ndarray:
        """The hash of every window of ``length`` values, by its start."""
        n = max(0, len(self._sums) - length)
        return mix64((self._sums[length:] - self._sums[:n]) * self._down[:n])


def byte_codes(fold_case: bool) -> np.ndarray:
    """A fixed random 64-bit code for each byte value; with ``fold_case`` A-Z are coded as a-z."""
    codes = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


FOLDED, EXACT = byte_codes(True), byte_codes(False)


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry table that is 1 for the bytes in the given inclusive ranges."""
    table = np.zeros(256, np.uint8)
    for low, high in ranges:
        table[low:high + 1] = 1
    return table


#: Words between white space: every byte but space and the controls 9 to 13.
SPACED = 1 - byte_class((0x20, 0x20), (0x09, 0x0D))
#: Words of digits, letters and all bytes of characters beyond ASCII.
ALNUM = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


def token_bounds(data: np.ndarray, bounds: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of one class other than 0; no run crosses two texts."""
    if len(data) == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    kind = classes[data]
    edge = np.empty(len(data) + 1, bool)
    edge[0] = edge[-1] = True
    np.not_equal(kind[1:], kind[:-1], out=edge[1:-1])
    edge[bounds] = True
    at = np.flatnonzero(edge)
    keep = kind[at[:-1]] != 0
    return at[:-1][keep], at[1:][keep]


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, least_bytes: int) -> Iterator[pa.Table]:
    """Tables of at least so many bytes, from rows sorted by ``key``, that cut no group of one key apart."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
        if sum(b.nbytes for b in held) >= least_bytes:
            table = pa.Table.from_batches(held)
            keys = table[key].to_numpy()
            last = int(np.argmax(keys[::-1] != keys[-1]))  # rows of the last key, or 0 if there is one key
            if last:
                yield table.slice(0, len(keys) - last)
                held = table.slice(len(keys) - last).combine_chunks().to_batches()
    if held:
        yield pa.Table.from_batches(held)
