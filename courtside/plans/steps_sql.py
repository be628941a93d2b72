"""Reference SQL (DuckDB dialect) for the single-step jobs."""

from courtside.plans.games_sql import GAMES_CTE

_GAME_DATES = GAMES_CTE + """, g AS (SELECT game_id, min(game_date) AS game_date FROM games GROUP BY game_id),
mark AS (SELECT max(game_date) AS mark FROM player_box_scores)
"""

REFERENCE_SQL = {
    "team_dimension": """SELECT team_id, full_name, (SELECT count(*) FROM team_directory) AS teams
FROM team_directory""",
    "filter_year_range": """SELECT * FROM team_game_log
WHERE game_date BETWEEN DATE '2010-01-01' AND DATE '2027-12-31'""",
    "drop_unfinished": "SELECT * FROM team_game_log WHERE wl IS NOT NULL",
    "home_rows": "SELECT * FROM team_game_log WHERE wl IS NOT NULL AND regexp_matches(matchup, 'vs.')",
    "away_rows": "SELECT * FROM team_game_log WHERE wl IS NOT NULL AND contains(matchup, '@')",
    "pair_home_away": """SELECT h.game_id, h.season_id, h.game_date, h.team_id AS team_id_1,
  h.pts AS pts_1, a.team_id AS team_id_2, a.pts AS pts_2
FROM team_game_log h JOIN team_game_log a ON h.game_id = a.game_id
WHERE h.wl IS NOT NULL AND regexp_matches(h.matchup, 'vs.')
  AND a.wl IS NOT NULL AND contains(a.matchup, '@')""",
    "home_avg_scored": """SELECT game_id, team_id, season_id, game_date, pts,
  avg(pts) OVER (PARTITION BY team_id, season_id ORDER BY game_date, game_id, pts NULLS FIRST
    ROWS UNBOUNDED PRECEDING) AS avg_pts_1
FROM team_game_log WHERE wl IS NOT NULL AND regexp_matches(matchup, 'vs.')""",
    "away_avg_scored": """SELECT game_id, team_id, season_id, game_date, pts,
  avg(pts) OVER (PARTITION BY team_id, season_id ORDER BY game_date, game_id, pts NULLS FIRST
    ROWS UNBOUNDED PRECEDING) AS avg_pts_2
FROM team_game_log WHERE wl IS NOT NULL AND contains(matchup, '@')""",
    "point_margin": GAMES_CTE + """SELECT game_id, pts_1, pts_2, plus_minus, plus_minus_1,
  plus_minus_2 FROM games""",
    "win_labels": GAMES_CTE + "SELECT game_id, plus_minus_1, result_1, result_2 FROM games",
    "latest_season": "SELECT coalesce(max(season), '2009-10') AS latest FROM team_seasons",
    "latest_loaded_date": "SELECT max(game_date) AS latest_loaded_date FROM player_box_scores",
    "loaded_games_on_date": """SELECT DISTINCT game_id FROM player_box_scores
WHERE game_date = (SELECT max(game_date) FROM player_box_scores)""",
    "dedup_games": _GAME_DATES + "SELECT game_id, game_date FROM g",
    "games_after_mark": _GAME_DATES + """SELECT g.game_id, g.game_date FROM g, mark
WHERE mark.mark IS NULL OR g.game_date > mark.mark""",
    "unloaded_same_day": _GAME_DATES + """SELECT g.game_id, g.game_date FROM g, mark
WHERE g.game_date = mark.mark AND g.game_id NOT IN (
  SELECT game_id FROM player_box_scores WHERE game_date = (SELECT mark FROM mark))""",
    "pending_games": _GAME_DATES + """SELECT g.game_id, g.game_date FROM g, mark
WHERE mark.mark IS NULL OR g.game_date > mark.mark
UNION ALL
SELECT g.game_id, g.game_date FROM g, mark
WHERE g.game_date = mark.mark AND g.game_id NOT IN (
  SELECT game_id FROM player_box_scores WHERE game_date = (SELECT mark FROM mark))""",
    "season_label": """SELECT DISTINCT CAST(substr(season_id, 2) AS INTEGER) AS start_year,
  printf('%d-%02d', CAST(substr(season_id, 2) AS INTEGER),
         (CAST(substr(season_id, 2) AS INTEGER) + 1) % 100) AS season
FROM team_game_log""",
    "order_games": """SELECT team_id, season_id, game_date, game_id,
  row_number() OVER (PARTITION BY team_id ORDER BY season_id, game_date, game_id) AS position
FROM team_game_log""",
}
