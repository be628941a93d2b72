"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os
from collections import Counter

import duckdb

TABLES = ["team_directory", "team_game_log", "player_box_scores", "team_seasons",
          "api_responses", "matchup_requests", "odds_lines"]


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def rows_of(df, cols):
    return [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]


def _sort_key(row):
    return tuple((0, "") if v is None else (1, _norm(v, 3) if isinstance(v, float) else str(v))
                 for v in row)


def _close(a, b, tol):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return _norm(a, 9) == _norm(b, 9)


def assert_same(spark_rows, sql_rows, places=6):
    """Equal as multisets, floats within 10^-places (absolute or relative)."""
    tol = 10.0 ** -places
    a = sorted((tuple(r) for r in spark_rows), key=_sort_key)
    b = sorted((tuple(r) for r in sql_rows), key=_sort_key)
    assert len(a) == len(b), f"{len(a)} spark rows, {len(b)} sql rows"
    bad = [(x, y) for x, y in zip(a, b) if not all(_close(u, v, tol) for u, v in zip(x, y))]
    if bad:
        ca = Counter(tuple(_norm(v, places) for v in r) for r in a)
        cb = Counter(tuple(_norm(v, places) for v in r) for r in b)
        raise AssertionError(f"{len(bad)} rows differ; spark-only {list((ca - cb).items())[:3]}, "
                             f"sql-only {list((cb - ca).items())[:3]}")


def check_against_sql(df, sql: str, data_dir: str, cols=None, places=6):
    cols = cols or df.columns
    con = duck(data_dir)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    sql_rows = [tuple(dict(zip(names, r))[c] for c in cols) for r in res.fetchall()]
    assert_same(rows_of(df, cols), sql_rows, places)
