import datetime

import pytest
from pyspark.sql import functions as F

from courtside.operators.features import GAME_COLUMNS, game_features, pregame_features
from courtside.plans import games as games_job
from courtside.sources.schemas import TEAM_GAME_LOG
from courtside.sources.tables import read_table
from tests.oracle import check_against_sql
from importlib import resources

SQL = resources.files("courtside.operators").joinpath("game_features.sql").read_text()

# Hand-made league: one-sided games, an unfinished game, a tie, missing points,
# two games on one date and a new season.
GOLDEN_LOG = [
    ("22021", 1, "Alpha", "g1", "2021-11-01", "AAA vs. BBB", "W", 100),
    ("22021", 2, "Bravo", "g1", "2021-11-01", "BBB @ AAA", "L", 90),
    ("22021", 2, "Bravo", "g2", "2021-11-03", "BBB vs AAA", "L", 95),
    ("22021", 1, "Alpha", "g2", "2021-11-03", "AAA @ BBB", "W", 105),
    ("22021", 1, "Alpha", "g3", "2021-11-05", "AAA vs. XXX", "W", 120),
    ("22021", 1, "Alpha", "g4", "2021-11-07", "AAA vs. CCC", "L", 110),
    ("22021", 3, "Charlie", "g4", "2021-11-07", "CCC @ AAA", "W", 112),
    ("22021", 1, "Alpha", "g5", "2021-11-09", "AAA vs. BBB", None, 50),
    ("22021", 2, "Bravo", "g5", "2021-11-09", "BBB @ AAA", None, 48),
    ("22021", 3, "Charlie", "g6", "2021-11-11", "CCC vs. BBB", "W", 99),
    ("22021", 2, "Bravo", "g6", "2021-11-11", "BBB @ CCC", "L", 99),
    ("22021", 1, "Alpha", "g7", "2021-11-11", "AAA vs. BBB", "L", None),
    ("22021", 2, "Bravo", "g7", "2021-11-11", "BBB @ AAA", "W", 102),
    ("22022", 1, "Alpha", "g8", "2022-10-20", "AAA vs. BBB", "L", 80),
    ("22022", 2, "Bravo", "g8", "2022-10-20", "BBB @ AAA", "W", 85),
]

GOLDEN_OUT = {
    "g1": (100, 90, 90, 100, 10, 1, 0),
    "g2": (95, 105, 105, 95, -10, 0, 1),
    "g4": (110, 112, 101, 110, -2, 0, 1),
    "g6": (99, 94.5, 99, 99.5, 0, 0, 0),
    "g7": (110, 97, 101.333333, 99.5, None, 0, 0),
    "g8": (80, 85, 85, 80, -5, 0, 1),
}


def golden_log(spark):
    rows = []
    for season, team, name, gid, day, matchup, wl, pts in GOLDEN_LOG:
        row = {f.name: None for f in TEAM_GAME_LOG.fields}
        row.update(season_id=season, team_id=team, team_name=name, game_id=gid,
                   game_date=datetime.date.fromisoformat(day), matchup=matchup, wl=wl, pts=pts)
        rows.append(tuple(row[f.name] for f in TEAM_GAME_LOG.fields))
    return spark.createDataFrame(rows, TEAM_GAME_LOG)


@pytest.mark.parametrize("strategy", ["direct", "split"])
def test_golden_games(spark, strategy):
    out = {r.game_id: r for r in game_features(golden_log(spark), strategy=strategy).collect()}
    assert set(out) == set(GOLDEN_OUT)
    for gid, want in GOLDEN_OUT.items():
        r = out[gid]
        got = (r.avg_pts_1, r.avg_pts_2, r.avg_pts_opp_1, r.avg_pts_opp_2,
               r.plus_minus_1, r.result_1, r.result_2)
        for g, w in zip(got, want):
            assert (g is None and w is None) or g == pytest.approx(w, abs=1e-6), (gid, got, want)


def test_carries_side_columns(spark):
    cols = game_features(golden_log(spark)).columns
    assert cols[:len(GAME_COLUMNS)] == GAME_COLUMNS
    for c in ("fgm_1", "fgm_2", "wl_1", "wl_2", "tov_1", "matchup", "plus_minus"):
        assert c in cols
    assert len(cols) == 59


@pytest.mark.parametrize("strategy", ["direct", "split"])
def test_pregame_first_game_has_no_average(spark, strategy):
    out = {r.game_id: r for r in pregame_features(golden_log(spark), strategy).collect()}
    assert out["g1"].avg_pts_1 is None and out["g1"].avg_pts_opp_2 is None
    assert out["g2"].avg_pts_opp_1 is None
    assert out["g4"].avg_pts_opp_1 == pytest.approx(90)
    assert out["g4"].avg_pts_1 == pytest.approx(110)
    assert out["g8"].avg_pts_1 is None


@pytest.mark.parametrize("strategy", ["direct", "split"])
@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_matches_sql(spark, request, folder, strategy):
    data = request.getfixturevalue(folder)
    df = game_features(read_table(spark, data, "team_game_log"), strategy=strategy)
    check_against_sql(df, SQL, data, cols=GAME_COLUMNS)


def test_partition_count_does_not_matter(spark, sf01):
    log = read_table(spark, sf01, "team_game_log")
    a = game_features(log.repartition(1)).select(*GAME_COLUMNS)
    b = game_features(log.repartition(13)).select(*GAME_COLUMNS)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_job_writes_games_table(spark, sf001, scratch):
    out = games_job.game_features(spark, sf001, warehouse=scratch)
    assert out.count() == game_features(read_table(spark, sf001, "team_game_log")).count()
    assert out.where(F.col("result_1").isNull()).count() == 0
