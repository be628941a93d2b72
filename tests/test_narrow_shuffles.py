"""Jobs over whole box scores shuffle only the columns they need, and once where one key serves all steps."""

import datetime
from courtside.operators.windows import distinct_rows
from courtside.plans.common import saved_keys
from courtside.sources.schemas import PLAYER_BOX_SCORES


def _box(spark, *rows):
    """Made-up box-score rows; columns not given are null."""
    base = {"player_id": 1, "team_id": 5, "game_id": "g1", "game_date": datetime.date(2025, 11, 1), "min": "10:30", "pts": 8}
    return spark.createDataFrame([tuple((base | r).get(c) for c in PLAYER_BOX_SCORES.names) for r in rows], PLAYER_BOX_SCORES)


def _shuffles(df):
    plan = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]  # once run, it has both
    return [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]


def test_rows_that_differ_in_any_column_stay_apart(spark):
    box = _box(spark, {"fgm": 3}, {"fgm": 3}, {"fga": 3}, {"nickname": "x"}, {"comment": "x"}, {})
    assert distinct_rows(box, ["player_id", "pts"]).collect() == [(1, 8)] * 5
    assert distinct_rows(box, ["player_id", "pts"], by=["player_id"]).count() == 5


def test_few_keys_leave_the_large_table_in_place(spark):
    box = _box(spark, {}, {"game_id": "g2"})
    kept = box.join(saved_keys(box.where("game_id = 'g2'").select("game_id")), "game_id", "left_anti")
    assert [r.game_id for r in kept.collect()] == ["g1"] and not _shuffles(kept)
