"""Physical-plan checks: the flagship stays in the JVM and never windows a whole table."""

import re

import pytest

from courtside.operators.features import game_features
from courtside.plans import steps
from courtside.sources.tables import read_table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("strategy", ["direct", "split"])
def test_game_features_plan_has_no_python_and_partitioned_windows(spark, sf01, strategy):
    plan = _plan(game_features(read_table(spark, sf01, "team_game_log"), strategy=strategy))
    assert "EvalPython" not in plan and "MapInPandas" not in plan
    windows = [line for line in plan.splitlines() if re.search(r"\bWindow \[", line)]
    assert windows
    for line in windows:
        # the partition spec follows the window expressions: "], [keys], [order]"
        assert re.search(r"\], \[[^\]]+\], \[", line), line
        assert "], [], [" not in line, line


def test_date_filter_reaches_the_scan(spark, sf01):
    plan = _plan(steps.filter_year_range(spark, sf01))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "game_date" in scan.split("PushedFilters:")[1]


def test_projection_prunes_the_scan(spark, sf01):
    plan = _plan(steps.scan_table(spark, sf01, "team_game_log", ["game_id", "pts"]))
    assert "ReadSchema: struct<game_id:string,pts:int>" in plan
