import datetime
import json

import pytest
from pyspark.sql import functions as F

from courtside.operators import quality
from courtside.plans import ingest
from courtside.sources import responses as R
from courtside.sources.schemas import API_RESPONSES, PLAYER_BOX_SCORES, TEAM_GAME_LOG
from courtside.sources.tables import Warehouse, read_table

LOG_HEADERS = [f.name.upper() for f in TEAM_GAME_LOG.fields]


def _log_row(team, game, day, matchup, wl, pts, pm="2.0"):
    # made-up feed row in the game-log header order; numbers arrive as JSON numbers or text
    vals = {h: None for h in LOG_HEADERS}
    vals.update(SEASON_ID="22021", TEAM_ID=team, TEAM_ABBREVIATION="T%d" % team,
                TEAM_NAME="Team %d" % team, GAME_ID=game, GAME_DATE=day, MATCHUP=matchup,
                WL=wl, PTS=pts, MIN=240, FGM="40.0", PLUS_MINUS=pm)
    return [vals[h] for h in LOG_HEADERS]


def _body(rows, headers=LOG_HEADERS):
    return json.dumps({"resource": "leaguegamefinder", "parameters": {},
                       "resultSets": [{"name": "R", "headers": headers, "rowSet": rows}]})


def _responses(spark, rows):
    data = [(rid, ep, team, season, game, datetime.datetime(2027, 1, 8, hour), status, body)
            for rid, ep, team, season, game, hour, status, body in rows]
    return spark.createDataFrame(data, API_RESPONSES)


def made_up_responses(spark):
    # made up for the test: two responses for team 1 (the later one corrects g1),
    # one for team 2, and unusable bodies of every kind
    return _responses(spark, [
        (1, R.GAME_LOGS, 1, None, None, 6, 200, _body([
            _log_row(1, "g1", "2021-11-01", "A vs. B", "W", 100),
            _log_row(1, "g0", "2009-11-01", "A vs. B", "W", 90)])),
        (2, R.GAME_LOGS, 1, None, None, 7, 200, _body([
            _log_row(1, "g1", "2021-11-01", "A vs. B", "W", 101, pm="NaN")])),
        (3, R.GAME_LOGS, 2, None, None, 6, 200, _body([
            _log_row(2, "g1", "2021-11-01", "B @ A", "L", 95)])),
        (4, R.GAME_LOGS, 3, None, None, 6, 200, '{"resultSets": [{"headers": ["A"], "rowSet"'),
        (5, R.GAME_LOGS, 3, None, None, 7, 502, "<html>Bad gateway</html>"),
        (6, R.GAME_LOGS, 3, None, None, 8, 200, "   "),
        (7, R.GAME_LOGS, 3, None, None, 9, 200, None),
        (8, R.GAME_LOGS, 3, None, None, 10, 200, '{"resource": "x"}'),
    ])


def test_classify_reasons(spark):
    got = {r.response_id: r.reason for r in R.classify(made_up_responses(spark)).collect()}
    assert got == {1: None, 2: None, 3: None, 4: "not_json", 5: "not_json", 6: "empty",
                   7: "null_body", 8: "no_result_set"}


def test_a_body_is_one_json_value(spark):
    good = _body([_log_row(1, "g1", "2021-11-01", "A vs. B", "W", 100)])
    bodies = [good, f" {good}\n", good + good, good + " x}", good + "," + good, good + "]", good[:-1], "[" + good + "]"]
    rows = _responses(spark, [(i, R.GAME_LOGS, 1, None, None, 6, 200, b) for i, b in enumerate(bodies)])
    got = {r.response_id: r.reason for r in R.classify(rows).collect()}
    assert got == {0: None, 1: None, **dict.fromkeys(range(2, 7), "not_json"), 7: "no_result_set"}


def test_parse_game_logs_types_latest_and_years(spark):
    rows = ingest.parse_game_logs(R.classify(made_up_responses(spark)), as_of_year=2027).collect()
    by = {(r.team_id, r.game_id): r for r in rows}
    assert set(by) == {(1, "g1"), (2, "g1")}
    assert by[(1, "g1")].pts == 101  # later response wins
    assert by[(1, "g1")].plus_minus is None  # NaN becomes NULL
    assert by[(1, "g1")].fgm == 40  # "40.0" casts through DOUBLE
    assert by[(2, "g1")].game_date == datetime.date(2021, 11, 1)


def test_refresh_game_logs_twice_changes_nothing(spark, sf001, scratch):
    first = ingest.refresh_game_logs(spark, sf001, warehouse=scratch)
    a = first.collect()
    second = ingest.refresh_game_logs(spark, sf001, warehouse=scratch).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, second), key=str)
    games = Warehouse(spark, scratch).read("games")
    assert games.count() > 0
    q = Warehouse(spark, scratch).read(f"quarantine_{R.GAME_LOGS}")
    assert set(q.columns) >= {"response_id", "reason"}


def _games_and_box(spark, loaded):
    games = spark.createDataFrame(
        [("a", datetime.date(2024, 1, 1)), ("b", datetime.date(2024, 1, 2)),
         ("c", datetime.date(2024, 1, 2)), ("d", datetime.date(2024, 1, 3))],
        "game_id string, game_date date")
    day = {"a": 1, "b": 2, "c": 2, "d": 3}
    rows = []
    for g in loaded:
        row = {f.name: None for f in PLAYER_BOX_SCORES.fields}
        row.update(game_id=g, game_date=datetime.date(2024, 1, day[g]), player_id=1)
        rows.append(tuple(row[f.name] for f in PLAYER_BOX_SCORES.fields))
    return games, spark.createDataFrame(rows, PLAYER_BOX_SCORES)


@pytest.mark.parametrize("loaded,pending,backfill", [
    ([], {"a", "b", "c", "d"}, {"a", "b", "c", "d"}),
    (["b"], {"c", "d"}, {"a", "c", "d"}),
    (["a", "b", "c", "d"], set(), set()),
])
def test_pending_games(spark, loaded, pending, backfill):
    games, box = _games_and_box(spark, loaded)
    got = {r.game_id for r in ingest.pending_games(games, box).collect()}
    got_b = {r.game_id for r in ingest.pending_games(games, box, backfill=True).collect()}
    assert got == pending and got_b == backfill


@pytest.mark.parametrize("stored,year,want", [
    ([], 2012, ["2009-10", "2010-11", "2011-12"]),
    (["2021-22", "2019-20"], 2023, ["2021-22", "2022-23"]),
    (["2023-24"], 2023, []),
])
def test_seasons_to_fetch(spark, stored, year, want):
    df = spark.createDataFrame([(s,) for s in stored], "season string")
    got = [r.season for r in ingest.seasons_to_fetch(df, year).orderBy("season").collect()]
    assert got == want


def test_box_score_load_resumes_without_repeats(spark, sf001, scratch):
    first = ingest.refresh_box_scores(spark, sf001, warehouse=scratch)
    n_first = first.count()
    total = Warehouse(spark, scratch, sf001).read("player_box_scores").count()
    assert total == read_table(spark, sf001, "player_box_scores").count() + n_first
    second = ingest.refresh_box_scores(spark, sf001, warehouse=scratch)
    assert second.count() == 0
    assert Warehouse(spark, scratch, sf001).read("player_box_scores").count() == total


def test_backfill_includes_resumable_rows(spark, sf001, scratch):
    resumable = ingest.refresh_box_scores(spark, sf001, warehouse=f"{scratch}/r")
    backfill = ingest.backfill_box_scores(spark, sf001, warehouse=f"{scratch}/b")
    keys = ["game_id", "player_id"]
    assert resumable.select(*keys).exceptAll(backfill.select(*keys)).count() == 0


def test_merge_twice_equals_once(spark, sf001, scratch):
    once = ingest.merge_box_scores(spark, sf001, warehouse=scratch).collect()
    twice = ingest.merge_box_scores(spark, sf001, warehouse=scratch).collect()
    assert sorted(map(tuple, once), key=str) == sorted(map(tuple, twice), key=str)


def test_refresh_all_data_rerun_adds_nothing(spark, sf001, scratch):
    first = {r.table_name: r for r in ingest.refresh_all_data(spark, sf001, warehouse=scratch).collect()}
    again = {r.table_name: r for r in ingest.refresh_all_data(spark, sf001, warehouse=scratch).collect()}
    assert set(first) == {"team_game_log", "games", "team_seasons", "player_box_scores"}
    for t in first:
        assert first[t].rows == again[t].rows


def test_refresh_all_data_finishes_after_a_stop(spark, sf001, scratch):
    from courtside.plans.common import warehouse_for
    clean = {r.table_name: r.rows for r in
             ingest.refresh_all_data(spark, sf001, warehouse=f"{scratch}/clean").collect()}
    # a run that stopped after its first step: sizes recorded, game logs done
    wh = warehouse_for(spark, sf001, f"{scratch}/stopped")
    sizes = [(t, wh.read(t).count() if (t != "games" or wh.exists(t)) else 0)
             for t in ingest.TABLES]
    wh.replace("_refresh_0_sizes_before", spark.createDataFrame(sizes, "table_name string, rows bigint"))
    ingest._refresh_game_logs(wh, 2027)
    wh.replace("_refresh_0_done_game_logs", spark.createDataFrame([("game_logs",)], "step string"))
    resumed = {r.table_name: r for r in
               ingest.refresh_all_data(spark, sf001, warehouse=f"{scratch}/stopped").collect()}
    assert {t: r.rows for t, r in resumed.items()} == clean
    assert resumed["games"].added == resumed["games"].rows


# responses made up for the tests, some of them broken on purpose
GOOD = '{"resultSets": [{"name": "R", "headers": ["GP"], "rowSet": [["1"]]}]}'
BROKEN = {GOOD + "<html></html>": "not_json", GOOD.replace('"', "'"): "not_json", "\n \n": "empty", '{"resultSets": []}': "no_result_set",
          "[1]": "no_result_set", GOOD + "\n": None, GOOD: None}


def _landed(spark, data_dir, rows):
    schema = spark.read.parquet(f"{data_dir}/api_responses.parquet").schema
    empty = {f.name: None for f in schema.fields}
    when = datetime.datetime(2027, 1, 9)
    return spark.createDataFrame([tuple({**empty, "response_id": i, "fetched_at": when, "status": 200, **r}.values())
                                  for i, r in enumerate(rows, 900_000)], schema)


def _with_responses(spark, data_dir, folder, more):
    """A copy of the data folder in which further responses have landed."""
    for name in ("team_game_log", "player_box_scores", "team_seasons", "team_directory", "api_responses"):
        table = spark.read.parquet(f"{data_dir}/{name}.parquet")
        if name == "api_responses":
            table = table.unionByName(more)
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_broken_bodies_are_named_and_loads_go_on(spark, sf001, scratch):
    bodies = _landed(spark, sf001, [{"endpoint": R.GAME_LOGS, "team_id": 1, "body": b} for b in BROKEN])
    got = [r.reason for r in R.classify(bodies).orderBy("response_id").collect()]
    assert got == list(BROKEN.values())
    landed = _with_responses(spark, sf001, f"{scratch}/data", bodies.where("body NOT LIKE '%GP%'"))
    loaded = ingest.refresh_game_logs(spark, landed, warehouse=f"{scratch}/a").count()
    assert loaded == ingest.refresh_game_logs(spark, sf001, warehouse=f"{scratch}/b").count()


def test_refresh_all_data_sees_new_responses(spark, sf001, scratch):
    before = {r.table_name: r.rows for r in ingest.refresh_all_data(spark, sf001, warehouse=f"{scratch}/w").collect()}
    headers = ["TEAM_ID", "GAME_ID", "GAME_DATE", "MATCHUP", "SEASON_ID", "WL", "PTS"]
    row = [999, "0022600999999", "2027-01-05", "AAA vs. BBB", "22026", "W", 100]
    new = _landed(spark, sf001, [{"endpoint": R.GAME_LOGS, "team_id": 999, "body": _body([row], headers)}])
    landed = _with_responses(spark, sf001, f"{scratch}/data", new)
    after = {r.table_name: r for r in ingest.refresh_all_data(spark, landed, warehouse=f"{scratch}/w").collect()}
    assert after["team_game_log"].rows == before["team_game_log"] + 1
    assert after["team_game_log"].added == 1


def test_empty_marker_is_no_version(spark, sf001, scratch):
    from courtside.sources.tables import Warehouse
    wh = Warehouse(spark, scratch)
    wh.replace("numbers", spark.range(3))
    open(f"{scratch}/numbers/_commits/99999999999999999999-stopped", "w").close()  # as left by a stopped writer
    assert wh.read("numbers", spark.range(1).schema).count() == 3


def test_reload_changes_are_what_a_reload_does(spark, sf01, scratch):
    changes = {(r.team_id, r.game_id): r for r in ingest.reload_changes(spark, sf01).collect()}
    new = ingest.refresh_game_logs(spark, sf01, f"{scratch}/w")
    assert quality.log_changes(new, new).count() == 0

    def by_key(log):
        rows = {}
        for r in log.collect():
            values = {c: None if isinstance(v, float) and v != v else v for c, v in r.asDict().items()}
            rows.setdefault((r.team_id, r.game_id), []).append(values)
        return rows

    old, new, want = by_key(read_table(spark, sf01, "team_game_log")), by_key(new), {}
    for key in old.keys() | new.keys():
        rows = old.get(key, [])
        columns = sorted({c for r in rows for c in r if key in new and r[c] != new[key][0][c]})
        change = "added" if not rows else "dropped" if key not in new else "changed" if columns else None
        if change:
            want[key] = (change, len(rows), columns)
    assert {k: (r.change, r.stored_rows, r.changed_columns) for k, r in changes.items()} == want
    assert {r.change for r in changes.values()} >= {"added", "changed"}
