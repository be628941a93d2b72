"""Explicit schemas of every stored and landed table.

Tables are always read with these schemas so that partition discovery or a
stray file can never change a column's type (a text ``season_id`` would
otherwise come back as an integer).
"""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "STRING": T.StringType(), "BIGINT": T.LongType(), "INT": T.IntegerType(),
    "DOUBLE": T.DoubleType(), "DATE": T.DateType(), "TIMESTAMP": T.TimestampType(),
    "BOOLEAN": T.BooleanType(),
}


def _ddl(text: str) -> T.StructType:
    """A schema from 'name TYPE, ...' text with flat types; every column nullable."""
    fields = []
    for item in " ".join(text.split()).split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name.upper()], True))
    return T.StructType(fields)


# The 28 columns of one team's row for one game.
TEAM_GAME_LOG = _ddl("""
    season_id STRING, team_id BIGINT, team_abbreviation STRING, team_name STRING,
    game_id STRING, game_date DATE, matchup STRING, wl STRING, min INT, pts INT,
    fgm INT, fga INT, fg_pct DOUBLE, fg3m INT, fg3a INT, fg3_pct DOUBLE,
    ftm INT, fta INT, ft_pct DOUBLE, oreb INT, dreb INT, reb INT,
    ast INT, stl INT, blk INT, tov INT, pf INT, plus_minus DOUBLE""")

# One player's line in one game; the feed calls ``turnover`` ``TO``.
PLAYER_BOX_SCORES = _ddl("""
    player_id BIGINT, player_name STRING, nickname STRING, team_id BIGINT,
    team_abbreviation STRING, team_city STRING, player_position STRING,
    start_position STRING, comment STRING, min STRING,
    fgm INT, fga INT, fg_pct DOUBLE, fg3m INT, fg3a INT, fg3_pct DOUBLE,
    ftm INT, fta INT, ft_pct DOUBLE, oreb INT, dreb INT, reb INT,
    ast INT, stl INT, blk INT, turnover INT, pf INT, pts INT, plus_minus INT,
    game_id STRING, game_date DATE""")

# Regular-season totals dashboard, one row per team and season.
TEAM_SEASONS = _ddl("""
    team_id BIGINT, season STRING, group_set STRING, gp INT, w INT, l INT,
    w_pct DOUBLE, min INT, fgm INT, fga INT, fg_pct DOUBLE, fg3m INT, fg3a INT,
    fg3_pct DOUBLE, ftm INT, fta INT, ft_pct DOUBLE, oreb INT, dreb INT, reb INT,
    ast INT, tov INT, stl INT, blk INT, pf INT, pts INT, plus_minus INT""")

TEAM_DIRECTORY = _ddl("""
    team_id BIGINT, full_name STRING, abbreviation STRING, nickname STRING,
    city STRING, state STRING, year_founded INT""")

API_RESPONSES = _ddl("""
    response_id BIGINT, endpoint STRING, team_id BIGINT, season STRING,
    game_id STRING, fetched_at TIMESTAMP, status INT, body STRING""")

MATCHUP_REQUESTS = _ddl("""
    request_id BIGINT, requested_at TIMESTAMP, team_name_1 STRING,
    team_name_2 STRING, odds_1 DOUBLE, odds_2 DOUBLE""")

ODDS_LINES = _ddl("""
    line_id BIGINT, scrape_date DATE, home_team STRING, away_team STRING,
    book STRING, home_odds DOUBLE, away_odds DOUBLE, total_points DOUBLE,
    fetched_at TIMESTAMP""")

SCHEMAS: dict[str, T.StructType] = {
    "team_game_log": TEAM_GAME_LOG,
    "player_box_scores": PLAYER_BOX_SCORES,
    "team_seasons": TEAM_SEASONS,
    "team_directory": TEAM_DIRECTORY,
    "api_responses": API_RESPONSES,
    "matchup_requests": MATCHUP_REQUESTS,
    "odds_lines": ODDS_LINES,
}

# Log columns that belong to one side of a game and get a _1 / _2 suffix.
SIDE_COLUMNS = [
    "team_id", "team_abbreviation", "team_name", "wl", "min", "pts",
    "fgm", "fga", "fg_pct", "fg3m", "fg3a", "fg3_pct", "ftm", "fta", "ft_pct",
    "oreb", "dreb", "reb", "ast", "stl", "blk", "tov", "pf",
]
