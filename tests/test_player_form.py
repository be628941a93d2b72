"""Player form, forecasts and the models built on them."""

import datetime

import pytest

from courtside.operators import names
from courtside.operators.network import TrainConfig
from courtside.plans import modeling
from courtside.sources.schemas import PLAYER_BOX_SCORES, TEAM_GAME_LOG
from courtside.sources.tables import conform

QUICK = TrainConfig(epochs=1)


def error(rows, forecast):
    return (sum((r[forecast] - r.pts) ** 2 for r in rows) / len(rows)) ** 0.5


def box_rows(spark, rows):
    # made-up appearances: player, day of the season, game, minutes, points, comment
    data = [(p, datetime.date(2025, 11, d), g, m, pts, c, 1) for p, d, g, m, pts, c in rows]
    frame = spark.createDataFrame(data, "player_id long, game_date date, game_id string, min string, pts int, comment string, team_id long")
    return conform(frame, PLAYER_BOX_SCORES)


def log_rows(spark, rows):
    # made-up log rows: team, game, date, matchup, result
    data = [(t, g, datetime.date.fromisoformat(d), m, wl) for t, g, d, m, wl in rows]
    return conform(spark.createDataFrame(data, "team_id long, game_id string, game_date date, matchup string, wl string"), TEAM_GAME_LOG)


def test_the_first_rule_met_decides_a_name(spark):
    # made-up clubs; two share an abbreviation, and one bears another's old name
    directory = spark.createDataFrame([(1, "Élford Owls", "ELO"), (2, "York", "YRK"), (3, "Leeds", "YRK"), (4, "ELO", "XX")],
                                      "team_id long, full_name string, abbreviation string")
    log = spark.createDataFrame([(1, "Old Owls", "OWL"), (9, "Old Owls", "OW9"), (8, "Gone", "GON")],
                                "team_id long, team_name string, team_abbreviation string")
    used = spark.createDataFrame([(n,) for n in ["Élford Owls", "\télford owls ", "Elford Owls", "yrk", "elo", "owl", "Old Owls",
                                                 "old owls", "Gone", "gone", "Gone", "", None]], "name string")
    got = {r.name: (r.uses, r.match, r.team_id, r.full_name) for r in names.resolve_names(used, directory, log).collect()}
    owls = (1, "Élford Owls")
    assert got == {
        "Élford Owls": (1, "exact", *owls), "\télford owls ": (1, "spelling", *owls), "Elford Owls": (1, "none", None, None),
        "yrk": (1, "ambiguous", None, None), "elo": (1, "spelling", 4, "ELO"), "owl": (1, "abbreviation", *owls),
        "Old Owls": (1, "ambiguous", None, None), "old owls": (1, "ambiguous", None, None), "Gone": (2, "exact", 8, None),
        "gone": (1, "spelling", 8, None), "": (1, "none", None, None)}


def test_player_inputs_are_measured_on_the_same_games(spark, sf01):
    got = {r.feature_set: r for r in modeling.player_feature_model(spark, sf01, cfg=QUICK).collect()}
    few, all_ = got["team_averages"], got["with_players"]
    assert (few.n_inputs, all_.n_inputs) == (4, 14)
    assert few.n_train == all_.n_train > 0 and few.n_val == all_.n_val > 0
    assert all(0 <= r[c] <= 100 for r in got.values() for c in modeling.REPORTED)
    later = modeling.player_feature_model(spark, sf01, 2090, QUICK).collect()
    assert {(r.n_val, r.accuracy, r.val_log_loss) for r in later} == {(0, None, None)}
