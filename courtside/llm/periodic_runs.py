"""Periodic runs of words: the same few words again and again, found in each document and collapsed.

A run is a stretch of consecutive words with smallest period ``q`` and at least ``TIMES * q`` and ``LEAST``
words that can't be extended. It is found with a suffix automaton. The automaton's suffix links form a
tree in which the path from a prefix to the root holds all its suffixes. Words are appended one by one,
and each recolours its path with the word's number by a link-cut access. The colours met on the way tell
where each suffix ended last; if that is no further back than the suffix is long, the words between
repeat, and the repetitions that begin together make up a run.

Before that, a document is cut to stretches that can hold a run: in a run every ``GRAM`` words in a row
occur again at the distance of one period. All other words are never given to the automaton.

Each document is worked on by itself, without an exchange. The automaton takes about 1 kB for each word
of the longest stretch.

Defined results: words lie between white space (space and the controls 9 to 13) and are compared exactly,
by 64-bit hashes. A null or empty text has no runs and collapses to an empty text. Repeated rows get equal
results, extra columns are kept, ``runs`` and ``collapsed`` are replaced, and an empty table gives an empty one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.text import EXACT, SPACED, RangeHash, mix64, text_slices, token_bounds

#: A run has at least so many words, and so many times its period (3 or more).
LEAST, TIMES = 6, 4
GRAM = min(max(LEAST, TIMES * q) - 2 * q + 1 for q in range(1, LEAST + 1))
_RUNS = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def suffix_links(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """The suffix automaton of ``words``: each state's link and longest length, and the state of each prefix."""
    link, length, go, prefixes, last = [-1], [0], [{}], [], 0
    for word in words:
        state = len(link)
        link.append(0)
        length.append(length[last] + 1)
        go.append({})
        at = last
        while at >= 0 and word not in go[at]:
            go[at][word] = state
            at = link[at]
        if at >= 0:
            target = go[at][word]
            if length[target] > length[at] + 1:  # its longest strings don't end here: split the state
                half = len(link)
                link.append(link[target])
                length.append(length[at] + 1)
                go.append(dict(go[target]))
                link[target] = half
                while at >= 0 and go[at].get(word) == target:
                    go[at][word] = half
                    at = link[at]
                target = half
            link[state] = target
        prefixes.append(state)
        last = state
    return link, length, prefixes


class PathColours:
    """A rooted tree whose paths to the root are coloured, as a link-cut tree.

    Every path of one colour is a splay tree in order of depth; its top node holds the colour.
    """

    def __init__(self, parents: list[int]):
        self.up, self.colour = list(parents), [-1] * len(parents)
        self.higher, self.lower = [-1] * len(parents), [-1] * len(parents)

    def _splay(self, x: int) -> None:
        """Make ``x`` the top of its splay tree."""
        up, higher, lower, colour = self.up, self.higher, self.lower, self.colour

        def rotate(x: int, p: int) -> None:
            g = up[p]
            if g >= 0 and higher[g] == p:
                higher[g] = x
            elif g >= 0 and lower[g] == p:
                lower[g] = x
            else:
                colour[x] = colour[p]
            near, far = (higher, lower) if higher[p] == x else (lower, higher)
            child = near[p] = far[x]
            if child >= 0:
                up[child] = p
            far[x], up[p], up[x] = p, x, g

        while (p := up[x]) >= 0 and (higher[p] == x or lower[p] == x):
            g = up[p]
            if g >= 0 and (higher[g] == p or lower[g] == p):
                if (higher[g] == p) == (higher[p] == x):
                    rotate(p, g)
                    rotate(x, p)
                    continue
                rotate(x, p)
                p = g
            rotate(x, p)

    def access(self, node: int, colour: int) -> list[tuple[int, int]]:
        """Colour the path from ``node`` to the root; returns the old colours with the deepest node of each."""
        met, below, at = [], -1, node
        while at >= 0:
            self._splay(at)
            if self.colour[at] >= 0:
                met.append((self.colour[at], at))
            cut = self.lower[at]
            if cut >= 0:  # what lies deeper keeps its colour, as a path of its own
                self.colour[cut] = self.colour[at]
            self.lower[at] = below
            below, at = at, self.up[at]
        self.colour[below] = colour
        return met


def find_runs(words: list[int]) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of a sequence, by start and period."""
    link, length, prefixes = suffix_links(words)
    tree, ends = PathColours(link), {}
    for i, state in enumerate(prefixes):
        for before, node in tree.access(state, i):
            period, suffix = i - before, length[node]
            if suffix >= (TIMES - 1) * period and suffix + period >= LEAST:
                ends[i + 1 - suffix - period, period] = i + 1
    return sorted((start, end - start, period) for (start, period), end in ends.items())


def _stretches(flags: np.ndarray) -> np.ndarray:
    """First and last + 1 of each stretch of true values."""
    return np.flatnonzero(np.diff(np.concatenate([[0], flags.view(np.int8), [0]]))).reshape(-1, 2)


def _candidates(codes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Stretches of words (first, last + 1) outside of which no document has a run."""
    if len(codes) < GRAM:
        return np.zeros((0, 2), np.int64)
    grams = RangeHash(codes).windows(GRAM)
    inside = owner[:len(grams)] == owner[GRAM - 1:]
    keys = mix64(grams ^ mix64(owner[:len(grams)].astype(np.uint64)))
    order = np.argsort(keys, kind="stable")
    gap = np.where(keys[order[1:]] == keys[order[:-1]], np.diff(order), len(codes))
    near = np.full(len(grams), len(codes))  # distance to the next equal gram on either side
    near[order[:-1]] = gap
    near[order[1:]] = np.minimum(near[order[1:]], gap)
    flags = inside & (near < len(codes))
    for _ in range(3):  # a period is no longer than the stretch allows
        found = _stretches(flags)
        room = np.zeros(len(grams), np.int64)
        for_each = found[:, 1] - found[:, 0]
        room[flags] = np.repeat((for_each + GRAM - 1) // TIMES, for_each)
        flags &= near <= room
    found = _stretches(flags)
    return found + [0, GRAM - 1]


def _joined(data: np.ndarray, bounds: np.ndarray, starts: np.ndarray, ends: np.ndarray, owner: np.ndarray) -> pa.Array:
    """The given words of each text with one space between them."""
    inside = np.zeros(len(data) + 1, np.int8)
    inside[starts] += 1
    inside[ends] -= 1  # where the next text's first word may start
    chosen = np.cumsum(inside[:-1], dtype=np.int8) > 0
    data = data.copy()
    after = ends[:-1][owner[1:] == owner[:-1]] if len(ends) else ends  # white space follows these words
    data[after], chosen[after] = 0x20, True
    offsets = np.concatenate([[0], np.cumsum(chosen)])[bounds]
    return pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(offsets.astype(np.int64)),
                                            pa.py_buffer(data[chosen])).cast(pa.string())


def _scan(texts: pa.Array) -> pa.Array:
    parts = []
    for data, bounds in text_slices(texts):
        starts, ends = token_bounds(data, bounds, SPACED)
        owner = np.searchsorted(bounds, starts, side="right") - 1
        first = np.searchsorted(starts, bounds)
        codes = RangeHash(EXACT[data])(starts, ends)
        keep, runs = np.ones(len(starts), bool), []
        for a, b in _candidates(codes, owner).tolist():
            for start, length, period in find_runs(np.unique(codes[a:b], return_inverse=True)[1].tolist()):
                runs.append((owner[a], a + start - first[owner[a]], length, period))
                keep[a + start + period:a + start + length] = False
        columns = np.array(runs, np.int64).reshape(-1, 4).T
        counts = np.searchsorted(columns[0], np.arange(len(bounds)))
        runs = pa.ListArray.from_arrays(pa.array(counts, pa.int32()),
                                        pa.StructArray.from_arrays([pa.array(c) for c in columns[1:]], fields=list(_RUNS)))
        parts.append(pa.StructArray.from_arrays(
            [runs, _joined(data, bounds, starts[keep], ends[keep], owner[keep])], ["runs", "collapsed"]))
    schema = pa.struct([("runs", pa.list_(_RUNS)), ("collapsed", pa.string())])
    return pa.concat_arrays([p.cast(schema) for p in parts]) if parts else pa.array([], schema)


def collapse_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``runs`` (``start``, ``length``, ``period``, in words, by start and period) and ``collapsed``.

    ``collapsed`` is the text with each run cut to its first period and one space between words.
    """
    scan = F.arrow_udf(_scan, "struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: string>")
    docs = docs.drop("runs", "collapsed")
    return docs.withColumn("_found", scan(F.col(text).cast("string"))).select(*docs.columns, "_found.*")


def strongest_run(runs: Column | str = "runs") -> Column:
    """The run that repeats most often (length by period); of equal ones the first. Null without runs."""
    runs = F.col(runs) if isinstance(runs, str) else runs
    return F.reduce(runs, F.get(runs, 0), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))


def run_digests(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The strongest run of every document, and digests of all its runs and of what is left without them."""
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (collapse_runs(docs.select(doc_id, text), text).withColumn("best", strongest_run())
            .select(doc_id, F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                    F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))
