"""Game-derived jobs against their reference SQL, on the sf0.01 and odd-row tables."""

import pytest

from courtside.plans import games
from courtside.plans.games_sql import REFERENCE_SQL
from tests.oracle import check_against_sql

JOBS = {
    "rest_days": games.rest_days,
    "resolve_team_names": games.resolve_team_names,
    "game_features": games.game_features,
    "pregame_features": games.pregame_features,
    "team_latest_form": games.team_latest_form,
    "matchup_features": games.matchup_features,
    "season_standings": games.season_standings,
    "head_to_head_records": games.head_to_head_records,
    "team_season_splits": games.team_season_splits,
    "league_season_summary": games.league_season_summary,
    "plus_minus_mismatches": games.plus_minus_mismatches,
    "unpaired_games": games.unpaired_games,
    "game_type_split": games.game_type_split,
    "team_name_history": games.team_name_history,
    "dashboard_reconciliation": games.dashboard_reconciliation,
    "game_log_quality_report": games.game_log_quality_report,
    "extended_team_form": games.extended_team_form,
}


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, request, folder, name, scratch):
    data = request.getfixturevalue(folder)
    fn = JOBS[name]
    df = fn(spark, data, warehouse=scratch) if name == "game_features" else fn(spark, data)
    from tests.oracle import duck
    cols = [d[0] for d in duck(data).execute(REFERENCE_SQL[name]).description]
    check_against_sql(df, REFERENCE_SQL[name], data, cols=cols)
