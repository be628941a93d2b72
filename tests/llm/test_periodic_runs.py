"""Periodic runs against a search of every period; all texts are made up for the tests."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from courtside.llm.periodic_runs import collapse_runs, find_runs, run_digests, strongest_run


def all_runs(words):
    """Every run, by trying all periods from the smallest on."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            inside = any(s <= i and j + q <= s + n and q % p == 0 for s, n, p in found)
            if j - i + q >= max(6, 4 * q) and not inside:
                found.append((i, j - i + q, q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=6), st.integers(1, 7)), max_size=8))
def test_the_automaton_finds_every_run(parts):
    words = [w for part, times in parts for w in part * times]
    assert find_runs(words) == all_runs(words)


def test_long_runs_of_one_word(spark):
    assert find_runs([0] * 50_000) == [(0, 50_000, 1)]


def test_documents_are_collapsed(spark):
    draw = random.Random(3)
    texts = [None, "", " \n", "one", "ha ha ha ha ha", "ha ha ha ha ha ha", "ha " * 9 + "ho", "no\t\tno " * 4 + "yes é é é é é é",
             "ha " * 5, "ha", "ha " * 3, "ha " * 3]  # the last ones lie side by side but hold no run
    texts += [" ".join(draw.choice("ab") for _ in range(draw.randrange(60))) for _ in range(60)]
    rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, runs int").coalesce(1)
    found = collapse_runs(rows).withColumn("best", strongest_run())
    assert found.columns == ["doc_id", "text", "runs", "collapsed", "best"]
    for row in found.collect():
        words = (row.text or "").split()
        runs = all_runs(words)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(r) for r in row.runs] == runs
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=None)
        assert (row.best and tuple(row.best)) == best
    digests = {r.doc_id: r for r in run_digests(rows).collect()}
    assert digests[0].n_runs == 0 and digests[0].start is None and digests[0].runs_sha256 == digests[1].collapsed_sha256
    assert digests[6].exponent_milli == 9000 and len(digests) == len(texts)
    assert collapse_runs(rows.limit(0)).count() == 0
