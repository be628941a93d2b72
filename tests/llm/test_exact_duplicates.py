"""Exact duplicates against grouping in Python; all texts are made up for the tests."""

import re
from collections import defaultdict

from courtside.llm.exact_duplicates import mark_copies

SCHEMA = "doc_id long, text string, kept string, source string"
LONG = "ab " * 30_000


def normal(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def marked(spark, texts, ids=None):
    rows = [(i, t, "own", None) for i, t in zip(ids or range(len(texts)), texts, strict=True)]
    return mark_copies(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()


def test_groups_are_those_of_equal_texts(spark):
    texts = ["", None, " ", "\n", "a  b", "a\tb", " a b", "a b ", "ab", "é", "é", "é", "a\xa0b", "\x0ba", " a",
             LONG, LONG, LONG + "x", LONG[:-2] + "c ", LONG.replace(" ", "\t"), "b" + LONG[1:],
             "same start " * 3 + "1", "same start " * 3 + "2", "same start " * 3 + "2"]
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[normal(text)].append(i)
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in marked(spark, texts)}
    assert got == {i: (min(g), len(g), i == min(g)) for g in groups.values() for i in g}


def test_one_row_stays_also_without_ids_or_with_repeated_ones(spark):
    rows = marked(spark, ["x", "x", "x", "y", "y", "z", "z"], [None, 4, 4, None, None, 7, 7])
    for text, keep in (("x", 4), ("y", None), ("z", 7)):
        group = [r for r in rows if r.text == text]
        assert sum(r.kept for r in group) == 1 and {r.keep_id for r in group} == {keep}


def test_an_empty_table_has_no_groups(spark):
    found = mark_copies(spark.createDataFrame([], SCHEMA))
    assert found.columns == ["doc_id", "text", "source", "keep_id", "group_size", "kept"] and found.count() == 0
