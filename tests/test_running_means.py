"""Property test: both running-mean paths equal a brute-force computation on random tables."""

import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from courtside.operators.windows import running_means

ROW = st.tuples(
    st.integers(1, 3),                      # team
    st.sampled_from(["21", "22"]),          # season
    st.integers(1, 6),                      # day
    st.integers(1, 8),                      # game number (ties on date happen)
    st.one_of(st.none(), st.integers(60, 140)),  # points, sometimes missing
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ROW, min_size=1, max_size=25), include_current=st.booleans())
def test_running_means_match_brute_force(spark, rows, include_current):
    data = [(t, s, datetime.date(2021, 11, d), f"g{g:02d}", p) for t, s, d, g, p in rows]
    df = spark.createDataFrame(data, "team int, season string, day date, game string, pts int")
    results = {}
    for split in (False, True):
        got = running_means(df, ["team", "season"], "day", "game", {"m": F.col("pts")},
                            include_current, tie_cols=["pts"], split=split)
        results[split] = sorted(
            ((r.team, r.season, r.day.day, int(r.game[1:]), r.pts,
              None if r.m is None else round(r.m, 9)) for r in got.collect()),
            key=lambda x: tuple(-1 if v is None else v for v in x))
    assert results[False] == results[True]
    # rows identical in every ordering field are copies; compare each distinct row with
    # the set of means its copies may take
    for team, season, day, game, pts, m in results[False]:
        key = (day, game, -1 if pts is None else pts)
        strictly_before = [p for (t, s, d, g, p) in rows if (t, s) == (team, season)
                           and p is not None and (d, g, p) < key]
        copies = [p for (t, s, d, g, p) in rows if (t, s, d, g, p) == (team, season, day, game, pts)]
        n_copies = len(copies)
        options = set()
        for k in range(n_copies):
            took = k + (1 if include_current else 0)
            vals = strictly_before + ([pts] * took if pts is not None else [])
            options.add(None if not vals else round(sum(vals) / len(vals), 9))
        assert m in options
