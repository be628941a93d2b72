"""Reference SQL (DuckDB dialect) for the load-planning views."""

from courtside.plans.games_sql import GAMES_CTE

SEASON_REFRESH_PLAN_SQL = """WITH latest AS (SELECT coalesce(max(season), '2009-10') AS latest FROM team_seasons),
years AS (SELECT latest, unnest(range(CAST(substr(latest, 1, 4) AS INTEGER), 2027)) AS y FROM latest)
SELECT d.team_id, d.full_name, printf('%d-%02d', y, (y + 1) % 100) AS season,
  printf('%d-%02d', y, (y + 1) % 100) = latest AS replaces_stored
FROM team_directory d, years"""

BOX_SCORE_WORK_LIST_SQL = GAMES_CTE + """, g AS (SELECT game_id, min(game_date) AS game_date FROM games GROUP BY game_id),
mark AS (SELECT max(game_date) AS mark FROM player_box_scores),
pending AS (
  SELECT g.* FROM g, mark WHERE mark.mark IS NULL OR g.game_date > mark.mark
  UNION ALL
  SELECT g.* FROM g, mark WHERE g.game_date = mark.mark AND g.game_id NOT IN (
    SELECT game_id FROM player_box_scores, mark WHERE game_date = mark.mark))
SELECT game_id, game_date, row_number() OVER (ORDER BY game_date, game_id) AS position FROM pending"""

REFERENCE_SQL = {
    "season_refresh_plan": SEASON_REFRESH_PLAN_SQL,
    "box_score_work_list": BOX_SCORE_WORK_LIST_SQL,
}
