"""Jobs without a SQL statement of their result: laws, brute force and round trips."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtside.operators import features as feats
from courtside.operators import ratings
from courtside.plans import games, ingest, modeling, steps
from courtside.sources.tables import Warehouse, read_table


def test_ratings_solve_the_rating_equations(spark, sf01):
    out = games.opponent_adjusted_ratings(spark, sf01).toPandas()
    g = feats.game_features(read_table(spark, sf01, "team_game_log")) \
        .where(F.col("plus_minus_1").isNotNull()).toPandas()
    for season in out.season_id.unique()[:6]:
        s = g[g.season_id == season]
        r = out[out.season_id == season].set_index("team_id")["rating"]
        for team in r.index[:5]:
            home = s[s.team_id_1 == team]
            away = s[s.team_id_2 == team]
            margins = list(home.plus_minus_1) + list(away.plus_minus_2)
            opps = list(home.team_id_2) + list(away.team_id_1)
            want = np.mean(margins) + np.mean([r[o] for o in opps])
            assert r[team] == pytest.approx(want, abs=1e-4)


def test_each_part_of_a_schedule_has_its_own_mean(spark):
    # made-up games: teams 1 to 3 never meet 8 and 9
    rows = [("s", 1, 2, 100, 90), ("s", 2, 3, 100, 96), ("s", 1, 2, 80, 90), ("s", 8, 9, 70, 60), ("t", 1, 8, 50, 50)]
    frame = spark.createDataFrame([(*r, r[3] - r[4], r[4] - r[3], str(i)) for i, r in enumerate(rows)], (
        "season_id string, team_id_1 long, team_id_2 long, pts_1 int, pts_2 int, plus_minus_1 int, plus_minus_2 int, game_id string"))
    for name in ("team_name_1", "team_name_2"):
        frame = frame.withColumn(name, F.lit("x"))
    frame = frame.withColumns({"result_1": F.lit(1), "result_2": F.lit(0), "game_date": F.current_date()})
    got = {(r.season_id, r.team_id): round(r.rating, 6) for r in ratings.opponent_adjusted_ratings(spark, frame).collect()}
    third = {("s", 1): 2 / 3, ("s", 2): 2 / 3, ("s", 3): -10 / 3}
    assert got == {k: round(v, 6) for k, v in third.items()} | {("s", 8): 5, ("s", 9): -5, ("t", 1): 0, ("t", 8): 0}
    assert ratings.opponent_adjusted_ratings(spark, frame.limit(0)).count() == 0


def test_points_quantiles_are_within_rank_error(spark, sf01):
    out = {r.season_id: r for r in games.approx_points_quantiles(spark, sf01).collect()}
    log = read_table(spark, sf01, "team_game_log").where("pts IS NOT NULL AND wl IS NOT NULL")
    pdf = log.select("season_id", "pts").toPandas()
    for season, grp in pdf.groupby("season_id"):
        vals = np.sort(grp.pts.to_numpy())
        n = len(vals)
        r = out[season]
        assert r.n == n
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert v in vals
            lo, hi = np.searchsorted(vals, v, "left") + 1, np.searchsorted(vals, v, "right")
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_train_and_evaluate_laws(spark, sf001, scratch):
    rep = modeling.train_and_evaluate(spark, sf001, model_path=f"{scratch}/m").first()
    rows = feats.complete_features(feats.game_features(read_table(spark, sf001, "team_game_log")))
    assert rep.n_train + rep.n_val == rows.count()
    assert rep.val_home_wins + rep.val_other == rep.n_val
    for m in ("accuracy", "precision", "recall", "f1"):
        assert 0 <= getattr(rep, m) <= 100
    assert rep.val_log_loss > 0
    scored = modeling.score_games(spark, sf001, model_path=f"{scratch}/m")
    bad = scored.where((F.col("p") < 0) | (F.col("p") > 1)).count()
    assert bad == 0


def test_split_is_stable_and_near_share(spark, sf01):
    a = modeling.train_val_split(spark, sf01)
    b = modeling.train_val_split(spark, sf01).repartition(3)
    assert a.exceptAll(b).count() == 0
    n = a.count()
    share = a.where("is_validation").count() / n
    assert abs(share - 0.2) <= 3 / np.sqrt(n)


def test_payload_quarantine_marks_superseded(spark, sf01):
    out = ingest.payload_quarantine(spark, sf01).collect()
    assert out and all(r.reason in ("null_body", "empty", "not_json", "no_result_set") for r in out)


def test_refresh_team_seasons_replaces_latest_season(spark, sf01, scratch):
    stored = read_table(spark, sf01, "team_seasons")
    latest = stored.agg(F.max("season")).first()[0]
    new = ingest.refresh_team_seasons(spark, sf01, warehouse=scratch)
    kept = stored.where(F.col("season") != latest)
    assert kept.exceptAll(new.select(*kept.columns)).count() == 0
    plan = ingest.season_refresh_plan(spark, sf01).select("team_id", "season")
    fetched = new.where(F.col("season") >= latest).select("team_id", "season").distinct()
    assert fetched.exceptAll(plan).count() == 0


def test_absent_box_score_table_is_created_empty(spark, tmp_path):
    made = steps.ensure_table(spark, str(tmp_path / "data"), warehouse=str(tmp_path / "lake"))
    assert made.count() == 0 and "turnover" in made.columns
    assert Warehouse(spark, str(tmp_path / "lake")).exists("player_box_scores")


def test_appended_box_rows_are_dated_and_not_doubled(spark, sf01, scratch):
    stored = read_table(spark, sf01, "player_box_scores")
    once = steps.append_by_name(spark, sf01, warehouse=scratch)
    new = once.join(stored.select("game_id").distinct(), "game_id", "left_anti")
    assert new.count() == once.count() - stored.count() > 0
    assert new.where("game_date IS NULL").count() == 0
    assert steps.append_by_name(spark, sf01, warehouse=scratch).count() == once.count()
