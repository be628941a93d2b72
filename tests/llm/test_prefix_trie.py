"""The prefix trie against one built from all prefixes; the conversations are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from courtside.llm.prefix_trie import ordered_turns, trie_digests

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>"


def by_hand(conversations):
    members, children, ends = defaultdict(list), defaultdict(set), defaultdict(list)
    for i, turns in conversations:
        turns = tuple((r or "", t or "") for r, t in turns or [])
        for k in range(len(turns) + 1):
            members[turns[:k]].append(i)
            if k:
                children[turns[:k - 1]].add(turns[:k])
        ends[turns].append(i)
    leaves, saved, rows = defaultdict(int), defaultdict(int), []
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        if node:
            saved[node] += (len(members[node]) - 1) * len(node[-1][1])
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
        digest = hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
        rows.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                     len(children[node]), leaves[node], saved[node], digest))
    return sorted(rows, key=str)


@pytest.mark.parametrize("ranges", ["1", "3", "40"])
def test_nodes_are_all_distinct_prefixes(spark, ranges):
    draw = random.Random(8)
    turns = [("user", "é a"), ("user", "b"), ("assistant", "b"), ("a", "b:c"), ("a:b", "c"), ("user", None), (None, "")]
    conversations = [(i, [turns[int(draw.random() ** 3 * 7)] for _ in range(draw.randrange(6))]) for i in range(150)]
    conversations += [(200 + i, [turns[0]] * 3) for i in range(60)] + [(300, turns[:1] * 90), (301, None), (7, []), (7, [])]
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", ranges)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        got = trie_digests(spark.createDataFrame(conversations, SCHEMA).repartition(4)).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sorted(map(tuple, got), key=str) == by_hand(conversations)


def test_odd_conversations(spark):
    got = trie_digests(spark.createDataFrame([(None, [("user", "x")]), (5, [("user", "x")]), (None, [("user", "y")])], SCHEMA))
    assert sorted((r.depth, r.n_convs, r.conv_id, r.parent_conv_id) for r in got.collect() if r.conv_id) == [(0, 3, 5, None), (1, 2, 5, 5)]
    assert [(r.conv_id, r.parent_conv_id) for r in got.collect() if r.depth and r.n_convs == 1] == [(None, 5)]
    assert trie_digests(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = spark.createDataFrame([(1, 2, "b", "y"), (1, None, None, "x"), (1, 2, "a", None)], "conv_id long, turn int, role string, text string")
    assert [tuple(t) for t in ordered_turns(rows).first().turns] == [("", "x"), ("a", ""), ("b", "y")]
