"""The trie of conversation prefixes: which openings conversations share, and what sharing them saves.

A node stands for one distinct sequence of first turns; the conversations that begin with it are its
members. Conversations are sorted by their turns, so that the members of a node lie side by side, and the
table is cut into ranges. Neighbours are joined in descending order of how many turns they share, with
union-find: two components that meet at some depth branch there. Each range gives

* the nodes that lie within it, complete, and
* its first and its last conversation, with what hangs off the nodes on their paths. Only these nodes can have members
  in other ranges too.

The pairs of paths are a much smaller forest, contracted from those of the ranges. One task joins it in the
same way; it reads two conversations for each range, however many there are. Equal conversations are spread
over ranges by their ids.

Defined results: turns are told apart by the MD5 digest of role and text, null counting as empty. A conversation
without turns is a member of the root. Repeated conversations count one by one. Null ids come last and never name
a node with other members. An empty table gives an empty trie, without a root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from courtside.llm.common import stored

#: Characters of a turn's digest, and what stands for a missing id.
DIGEST, NO_ID = 32, (1 << 63) - 1
_NODE = ["node long", "parent long", "conv_id long", "parent_conv_id long", "depth long", "n_convs long", "n_children long",
         "n_leaves long", "saved long"]
_TOTALS = "array<struct<node: long, least: long, n: long, children: long, leaves: long, saved: long>>"
_FOREST = f"{', '.join(_NODE)}, range long, side int, turns string, sizes array<long>, totals {_TOTALS}, ids array<long>"
_MERGED = f"{', '.join(_NODE)}, open long"


def ordered_turns(rows: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns`` (``role``, ``text``) in order of ``turn``, null first, from a table with a row a turn."""
    turn = F.struct("turn", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    return (rows.select("conv_id", turn.alias("turn")).groupBy("conv_id")
            .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns")))


class Forest:
    """The nodes above some sorted sequences, grown by joining neighbours at the depth that they share.

    ``open_ends`` tells that more sequences may lie before the first and after the last: nodes that hold
    one of these two then pass nothing on to the nodes above, as their totals aren't known yet.
    """

    def __init__(self, turns: Sequence[str], sizes: Sequence[Sequence[int]], open_ends: bool):
        self.sizes, self.last, self.open_ends = sizes, len(turns) - 1, open_ends
        self.depth, self.low, self.high, self.parent, self.same = [], [], [], [], []
        self.least, self.n, self.children, self.leaves, self.saved = [], [], [], [], []
        self.shared = [0] * len(turns)
        for i in range(1, len(turns)):
            one, other, k = turns[i - 1], turns[i], 0
            while k < len(one) and one[k:k + DIGEST] == other[k:k + DIGEST]:
                k += DIGEST
            self.shared[i] = k // DIGEST

    def is_open(self, node: int) -> bool:
        return self.open_ends and (self.low[node] == 0 or self.high[node] == self.last)

    def find(self, node: int) -> int:
        """The node that ``node`` has been merged into."""
        while self.same[node] != node:
            self.same[node] = node = self.same[self.same[node]]
        return node

    def _add(self, depth: int, low: int, high: int, known: dict) -> int:
        least, n, children, leaves, saved = known.get((low, depth), (NO_ID, 0, 0, 0, 0))
        for column, value in ((self.depth, depth), (self.low, low), (self.high, high), (self.parent, -1),
                              (self.same, len(self.same)), (self.least, least), (self.n, n), (self.children, children),
                              (self.leaves, leaves), (self.saved, saved)):
            column.append(value)
        return len(self.same) - 1

    def _finish(self, node: int) -> None:
        """Add the node's own share to its totals, once all its members are known."""
        if not self.is_open(node):
            self.leaves[node] += self.children[node] == 0
            if self.depth[node]:
                self.saved[node] += (self.n[node] - 1) * self.sizes[self.low[node]][self.depth[node] - 1]

    def _lift(self, node: int, depth: int, known: dict) -> int:
        """The node above ``node`` at ``depth``, with all nodes between."""
        while self.depth[node] > depth:
            self._finish(node)
            above = self._add(self.depth[node] - 1, self.low[node], self.high[node], known)
            self.parent[node] = above
            self.least[above] = min(self.least[above], self.least[node])
            if not self.is_open(node):
                self.children[above] += 1
                for column in (self.n, self.leaves, self.saved):
                    column[above] += column[node]
            node = above
        return node

    def grow(self, known: dict) -> list[int]:
        """Make all nodes. ``known`` has least id, members, children, leaves and savings by (sequence, depth).

        Returns the node at which each sequence ends.
        """
        ends = [self._add(len(sizes), i, i, known) for i, sizes in enumerate(self.sizes)]
        group, top = list(range(len(ends))), list(ends)

        def first(i: int) -> int:
            while group[i] != i:
                group[i] = i = group[group[i]]
            return i

        for i in sorted(range(1, len(ends)), key=self.shared.__getitem__, reverse=True):
            a, b = first(i - 1), first(i)
            one, other = (self._lift(top[x], self.shared[i], known) for x in (a, b))
            self.same[other], self.high[one], group[b], top[a] = one, self.high[other], a, one
            self.least[one] = min(self.least[one], self.least[other])
            for column in (self.n, self.children, self.leaves, self.saved):
                column[one] += column[other]
        self._finish(self._lift(top[0], 0, known))
        return ends

    def rows(self, number) -> Iterator[dict]:
        """A row for each complete node; ``number`` gives a node its lasting number."""
        for node in range(len(self.same)):
            if self.same[node] == node and not self.is_open(node):
                above = self.find(self.parent[node]) if self.depth[node] else -1
                known = above >= 0 and not self.is_open(above)
                yield {"node": number(node), "parent": number(above) if above >= 0 else None, "conv_id": self.least[node],
                       "parent_conv_id": self.least[above] if known else None, "depth": self.depth[node],
                       "n_convs": self.n[node], "n_children": self.children[node], "n_leaves": self.leaves[node],
                       "saved": self.saved[node]}


def _range_forest(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The complete nodes of one range, its two outer paths, and the ids that end at each node."""
    batches = [batch for batch in batches if len(batch)]
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    turns, sizes, ids = (table[c].to_pylist() for c in ("turns", "sizes", "conv_id"))
    part = table["range"][0].as_py()
    forest = Forest(turns, sizes, open_ends=True)
    ends = forest.grow({(i, len(s)): (ids[i], 1, 0, 0, 0) for i, s in enumerate(sizes)})

    def number(node: int) -> int:
        return part << 33 | node

    rows = list(forest.rows(number))
    paths: dict[int, dict[int, int]] = {0: {}, 1: {}}
    for node in range(len(forest.same)):
        if forest.same[node] == node and forest.is_open(node):
            paths[forest.low[node] > 0][forest.depth[node]] = node
    for side, i in ((0, 0), (1, forest.last))[:len(turns)]:
        totals = []
        for depth in range(len(sizes[i]) + 1):
            k = paths[side].get(depth)  # None: the node lies on the first path as well
            totals.append({"node": None if k is None else number(k), "least": NO_ID if k is None else forest.least[k]} | {
                name: 0 if k is None else column[k] for name, column in (
                    ("n", forest.n), ("children", forest.children), ("leaves", forest.leaves), ("saved", forest.saved))})
        rows.append({"range": part, "side": side, "turns": turns[i], "sizes": sizes[i], "totals": totals})
    start = 0
    for i in range(1, len(turns) + 1):
        if i == len(turns) or turns[i] != turns[start]:
            rows.append({"range": part, "node": number(forest.find(ends[start])), "ids": [x for x in ids[start:i] if x != NO_ID]})
            start = i
    yield from pa.Table.from_pylist(rows, schema).to_batches()


def _join_paths(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The nodes on the outer paths of all ranges, complete, and which nodes of the ranges they stand for (``open``)."""
    paths = [row for batch in batches for row in batch.to_pylist()]
    if not paths:
        return
    forest = Forest([p["turns"] for p in paths], [p["sizes"] for p in paths], open_ends=False)
    known, parts, owner = {}, [], []
    for i, path in enumerate(paths):
        del owner[forest.shared[i] + 1 if i else 0:]
        owner += [i] * (len(path["sizes"]) + 1 - len(owner))  # the first path with the same node
        for depth, total in enumerate(path["totals"]):
            key = owner[depth], depth
            least, *rest = known.get(key, (NO_ID, 0, 0, 0, 0))
            known[key] = (min(least, total["least"]), *(a + total[c] for a, c in zip(
                rest, ("n", "children", "leaves", "saved"), strict=True)))
            if total["node"] is not None:
                parts.append((total["node"], key))
    forest.grow(known)
    place = {(forest.low[k], forest.depth[k]): k for k in range(len(forest.same)) if forest.same[k] == k}

    def number(node: int) -> int:
        return -1 - node

    rows = list(forest.rows(number))
    rows += [{"open": node, "node": number(place[key]), "conv_id": forest.least[place[key]]} for node, key in parts]
    yield from pa.Table.from_pylist(rows, schema).to_batches()


def prefix_trie(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The trie's nodes, and the conversations that end at each of them.

    ``conversations`` has ``conv_id`` (a whole number) and ``turns``, an array of (``role``, ``text``). A node has a
    number ``node``, ``conv_id`` and ``parent_conv_id`` (smallest member of it and of its parent), ``depth``,
    ``n_convs``, ``n_children``, ``n_leaves`` (below it or itself) and ``saved``: the characters that its subtree's
    members share, counted once for each member but the first. The second table has ``node``, ``range`` and
    ``ids``, sorted within each range and from range to range.
    """
    digest = F.transform("turns", lambda t: F.md5(F.concat_ws(":", F.length(t["role"]), t["role"], t["text"])))
    rows = (conversations.select(F.coalesce(F.col("conv_id").cast("long"), F.lit(NO_ID)).alias("conv_id"),
                                 F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType)).alias("turns"))
            .select("conv_id", F.array_join(digest, "").alias("turns"),
                    F.transform("turns", lambda t: F.coalesce(F.length(t["text"]), F.lit(0)).cast("long")).alias("sizes")))
    ranges = (rows.repartitionByRange("turns", "conv_id").sortWithinPartitions("turns", "conv_id")
              .withColumn("range", F.spark_partition_id().cast("long")))
    found = stored(_mapped(ranges, _range_forest, _FOREST))
    paths = found.where("side IS NOT NULL").select("range", "side", "turns", "sizes", "totals")
    joined = stored(_mapped(paths.repartition(1).sortWithinPartitions("range", "side"), _join_paths, _MERGED))
    renamed = joined.where("open IS NOT NULL").select(
        F.col("open").alias("_open"), F.col("node").alias("_node"), F.col("conv_id").alias("_least"))

    columns = [c.split()[0] for c in _NODE]
    inner = (found.where("depth IS NOT NULL").join(renamed, F.col("parent") == F.col("_open"), "left")
             .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_least")).select(columns))
    nodes = inner.unionByName(joined.where("open IS NULL").select(columns)).drop("parent")
    for name in ("conv_id", "parent_conv_id"):
        nodes = nodes.withColumn(name, F.nullif(name, F.lit(NO_ID)))
    ends = (found.where("ids IS NOT NULL").join(renamed, F.col("node") == F.col("_open"), "left")
            .select(F.coalesce("_node", "node").alias("node"), "range", "ids"))
    return nodes, ends


def _mapped(rows: DataFrame, work, columns: str) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(columns))
    return rows.mapInArrow(lambda batches: work(batches, schema), columns)


def id_digests(ends: DataFrame) -> DataFrame:
    """``node`` and ``digest``: the SHA-256 of its ids in order, as decimal numbers with commas between.

    The ids are read as a stream, so a node may have any number of them.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if row["node"] != node:
                    if node is not None:
                        done.append((node, state.hexdigest()))
                    node, state, comma = row["node"], hashlib.sha256(), ""
                if row["ids"]:
                    state.update((comma + ",".join(map(str, row["ids"]))).encode())
                    comma = ","
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done, strict=True)], ["node", "digest"])
        if node is not None:
            yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([state.hexdigest()])], ["node", "digest"])

    return ends.repartition("node").sortWithinPartitions("node", "range").mapInArrow(digest, "node long, digest string")


def trie_digests(conversations: DataFrame) -> DataFrame:
    """Every node of the trie, with a digest of the conversations that end there."""
    nodes, ends = prefix_trie(conversations)
    none = F.sha2(F.lit("").cast("binary"), 256)
    return (nodes.join(id_digests(ends), "node", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                    F.col("saved").alias("saved_tokens"), F.coalesce("digest", none).alias("ends_sha256")))
