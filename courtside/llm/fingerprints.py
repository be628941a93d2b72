"""Similarity fingerprints from a text's most improbable features.

Every window of ``WINDOW`` bytes is ranked by its information content: the bits it takes to code its
bytes, each given the one before it, with the byte-pair frequencies of the whole corpus. The windows
that outrank all windows near them are the text's features. A short text has few such windows or none,
so all its windows of the lengths in ``SHORT`` are features too, and an edit leaves some of them. The
ranges of sizes overlap, so that texts of nearly equal size have windows of one length in common.
The features of each length go in order into a chain of Bloom
filters, and a new filter is begun every ``FEATURES`` features. Two fingerprints are compared by how
many set bits the best matching filters share beyond chance.

Defined results: equal texts have equal fingerprints under one set of costs. A null or empty text has
the empty fingerprint, which is like another empty one (1.0) and nothing else (0.0). A text of one
or two bytes is one feature. Columns are added under the names given; rows are independent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.text import EXACT, SLICE_BYTES, RangeHash, text_slices

WINDOW, NEAR, FEATURES, BITS, HASHES = 64, 32, 160, 2048, 5
#: Length of the windows, and least and greatest size in bytes of the texts that have them.
SHORT = ((3, 3, 31), (8, 12, 511))
#: For each text: the chosen windows, the whole of a tiny text, and each kind of short windows.
CHAINS = 2 + len(SHORT)
#: Rows that are compared at once.
_ROWS_TOGETHER = 250


def byte_costs(docs: DataFrame, text: str = "text") -> np.ndarray:
    """The cost of each byte after each other one, in sixteenths of a bit, from all texts of ``docs``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(1 << 16, np.int64)
        for batch in batches:
            for data, _ in text_slices(batch.column(0)):
                pairs += np.bincount(data[:-1].astype(np.int32) << 8 | data[1:], minlength=1 << 16)
        seen = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(pairs[seen])], ["pair", "n"])

    counts = np.ones(1 << 16)
    for pair, n in (docs.select(F.col(text).cast("string")).mapInArrow(count, "pair long, n long")
                    .groupBy("pair").agg(F.sum("n")).collect()):  # 65,536 rows at most
        counts[pair] += n
    counts = counts.reshape(256, 256)
    return np.rint(-16 * np.log2(counts / counts.sum(axis=1, keepdims=True))).astype(np.int64).ravel()


def _highest(values: np.ndarray, length: int) -> np.ndarray:
    """The highest of each ``length`` neighbouring values, by the first of them."""
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        values = np.maximum(values[:-step], values[step:])
        covered += step
    return values


def _all_windows(bounds: np.ndarray, length: int, least: int, most: int) -> np.ndarray:
    """Starts of all windows of the texts that have from ``least`` to ``most`` bytes."""
    sizes = np.diff(bounds)
    texts = np.flatnonzero((sizes >= least) & (sizes <= most))
    counts = sizes[texts] - length + 1
    return np.repeat(bounds[texts] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def _features(data: np.ndarray, bounds: np.ndarray, costs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the features of all texts, and the number of the first one of each chain.

    A text has a chain for each length of windows; the chains are in order of texts.
    """
    sizes = np.diff(bounds)
    tiny = np.flatnonzero((sizes > 0) & (sizes < SHORT[0][1]))
    starts = np.zeros(0, np.int64)
    if len(data) >= WINDOW:
        paid = np.zeros(len(data) + 1, np.int64)
        np.cumsum(costs[data[:-1].astype(np.int32) << 8 | data[1:]], out=paid[2:])
        rank = (paid[WINDOW:] - paid[1:len(data) - WINDOW + 2]).astype(np.int32)  # the first byte is free
        inside = np.ones(len(data) + WINDOW, bool)
        for back in range(1, WINDOW):  # windows that reach into the next text
            inside[np.maximum(bounds[1:] - back, 0)] = False
        rank[~inside[:len(rank)]] = -1
        edge = np.full(NEAR, -1, np.int32)
        around = _highest(np.concatenate([edge, rank, edge]), NEAR)
        before, after = around[:len(rank)], around[NEAR + 1:NEAR + 1 + len(rank)]
        starts = np.flatnonzero((rank > before) & (rank >= after) & (rank >= 0))
    found = [(starts, starts + WINDOW), (bounds[tiny], bounds[tiny + 1])]
    for length, least, most in SHORT:
        at = _all_windows(bounds, length, least, most)
        found.append((at, at + length))
    starts, ends = (np.concatenate(x) for x in zip(*found, strict=True))
    kind = np.repeat(np.arange(CHAINS), [len(at) for at, _ in found])
    chain = (np.searchsorted(bounds, starts, side="right") - 1) * CHAINS + kind
    order = np.argsort(chain, kind="stable")
    return starts[order], ends[order], np.searchsorted(chain[order], np.arange(len(sizes) * CHAINS + 1))


def _fingerprints(texts: pa.Array, costs: np.ndarray) -> list[str]:
    out = []
    for data, bounds in text_slices(texts, SLICE_BYTES // 2):
        starts, ends, first = _features(data, bounds, costs)
        hashes = RangeHash(EXACT[data])(starts, ends)
        filters = np.concatenate([[0], np.cumsum(-(-np.diff(first) // FEATURES))])
        owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
        row = filters[owner] + (np.arange(len(starts)) - first[owner]) // FEATURES
        bits = np.zeros((filters[-1], BITS), bool)
        for i in range(HASHES):
            bits[row, ((hashes >> np.uint64(11 * i)) % np.uint64(BITS)).astype(np.int64)] = True
        packed, width = np.packbits(bits, axis=1).tobytes().hex(), BITS // 4
        edges = filters[::CHAINS]
        out += [packed[a * width:b * width] for a, b in zip(edges[:-1], edges[1:], strict=True)]
    return out


def fingerprint(text: Column | str, costs: np.ndarray) -> Column:
    """The fingerprint of a text, as hexadecimal digits."""
    column = F.col(text) if isinstance(text, str) else text
    return F.arrow_udf(lambda texts: pa.array(_fingerprints(texts, costs), pa.string()), "string")(column.cast("string"))


def _likeness(one: str, other: str) -> float:
    if one == other:
        return 1.0
    if not one or not other:
        return 0.0
    a, b = (np.unpackbits(np.frombuffer(bytes.fromhex(x), np.uint8)).reshape(-1, BITS).astype(np.float32)
            for x in (one, other))
    set_a, set_b = a.sum(axis=1), b.sum(axis=1)
    chance = np.outer(set_a, set_b) / BITS
    most = np.minimum.outer(set_a, set_b)
    # two chance levels above zero, so that unlike texts come out as 0
    floor = np.minimum(chance + 2 * np.sqrt(chance) + 1, most)
    score = np.clip((a @ b.T - floor) / np.maximum(most - floor, 1), 0, 1)
    sides = [(score.max(axis=1) * set_a).sum() / set_a.sum(), (score.max(axis=0) * set_b).sum() / set_b.sum()]
    return float(sum(sides) / 2)


def likeness(one: Column | str, other: Column | str) -> Column:
    """How alike two fingerprints are, from 0 to 1; 0 if one is null."""
    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        pairs = zip(a.to_pylist(), b.to_pylist(), strict=True)
        return pa.array([0.0 if x is None or y is None else _likeness(x, y) for x, y in pairs], pa.float64())
    return F.arrow_udf(compare, "double")(one, other)


def fingerprints_compared(text: Column | str, others: dict[str, Column | str], costs: np.ndarray) -> Column:
    """The ``fingerprint`` of a text and, for each of ``others`` by name, its ``fingerprint`` and ``likeness``.

    One Python step does it all, a few rows at a time, and a text that stands in several places there is
    read once.
    """
    names = list(others)

    def work(*columns: pa.Array) -> pa.Array:
        out = []
        for row in range(0, len(columns[0]), _ROWS_TOGETHER):
            parts = [c.slice(row, _ROWS_TOGETHER).cast(pa.large_string()).fill_null("") for c in columns]
            texts = pa.concat_arrays(parts).dictionary_encode()
            found = _fingerprints(texts.dictionary, costs)
            places = texts.indices.to_numpy().reshape(len(columns), -1).T.tolist()
            for first, *rest in places:
                out.append({"fingerprint": found[first]} | {name: {
                    "fingerprint": found[k], "likeness": _likeness(found[first], found[k])}
                    for name, k in zip(names, rest, strict=True)})
        one = pa.struct([("fingerprint", pa.string()), ("likeness", pa.float64())])
        return pa.array(out, pa.struct([("fingerprint", pa.string()), *((name, one) for name in names)]))

    kind = ", ".join(["fingerprint: string", *(f"`{name}`: struct<fingerprint: string, likeness: double>" for name in names)])
    columns = [F.col(c) if isinstance(c, str) else c for c in (text, *others.values())]
    return F.arrow_udf(work, f"struct<{kind}>")(*(c.cast("string") for c in columns))
