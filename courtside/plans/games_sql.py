"""Reference SQL (DuckDB dialect) for the game-feature jobs, used to cross-check them.

Each constant is a complete query over the stored tables registered as views.
"""

from importlib import resources


def _games_cte(frame: str) -> str:
    """The labelled games of the team game log as a CTE named ``games``."""
    return f"""WITH done AS (SELECT * FROM team_game_log WHERE wl IS NOT NULL),
h AS (SELECT *, avg(pts) OVER (PARTITION BY team_id, season_id ORDER BY game_date, game_id, pts NULLS FIRST
        {frame}) AS avg_pts FROM done WHERE regexp_matches(matchup, 'vs.')),
a AS (SELECT *, avg(pts) OVER (PARTITION BY team_id, season_id ORDER BY game_date, game_id, pts NULLS FIRST
        {frame}) AS avg_pts FROM done WHERE contains(matchup, '@')),
paired AS (SELECT h.game_id, h.season_id, h.game_date, h.team_id AS team_id_1,
        h.team_name AS team_name_1, a.team_id AS team_id_2, a.team_name AS team_name_2,
        h.pts AS pts_1, a.pts AS pts_2, h.avg_pts AS avg_pts_1, a.avg_pts AS avg_pts_2,
        h.plus_minus AS plus_minus,
        row_number() OVER (PARTITION BY h.game_id ORDER BY h.avg_pts NULLS FIRST,
          a.avg_pts NULLS FIRST, h.pts NULLS FIRST, a.pts NULLS FIRST) AS copy
      FROM h JOIN a ON h.game_id = a.game_id),
games AS (SELECT game_id, season_id, game_date, team_id_1, team_name_1, team_id_2, team_name_2,
        pts_1, pts_2, avg_pts_1, avg_pts_2,
        avg(pts_2) OVER (PARTITION BY team_id_1, season_id ORDER BY game_date, game_id, copy
          {frame}) AS avg_pts_opp_1,
        avg(pts_1) OVER (PARTITION BY team_id_2, season_id ORDER BY game_date, game_id, copy
          {frame}) AS avg_pts_opp_2,
        pts_1 - pts_2 AS plus_minus_1, pts_2 - pts_1 AS plus_minus_2,
        CASE WHEN pts_1 > pts_2 THEN 1 ELSE 0 END AS result_1,
        CASE WHEN pts_2 > pts_1 THEN 1 ELSE 0 END AS result_2, plus_minus
      FROM paired)
"""


GAMES_CTE = _games_cte("ROWS UNBOUNDED PRECEDING")
PREGAME_CTE = _games_cte("ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING")

GAME_FEATURES_SQL = resources.files("courtside.operators").joinpath("game_features.sql").read_text()

PREGAME_FEATURES_SQL = PREGAME_CTE + """SELECT game_id, season_id, game_date, team_id_1, team_id_2,
  avg_pts_1, avg_pts_2, avg_pts_opp_1, avg_pts_opp_2, result_1, result_2 FROM games"""

_FORM = """, home AS (
  SELECT team_name_1 AS team_name, avg_pts_1 AS home_avg_pts, avg_pts_opp_1 AS home_avg_pts_opp,
         game_date AS home_date
  FROM (SELECT *, row_number() OVER (PARTITION BY team_name_1 ORDER BY game_date DESC,
          game_id DESC, avg_pts_1 DESC NULLS LAST, avg_pts_opp_1 DESC NULLS LAST) AS rn
        FROM games WHERE team_name_1 IS NOT NULL) WHERE rn = 1),
away AS (
  SELECT team_name_2 AS team_name, avg_pts_2 AS away_avg_pts, avg_pts_opp_2 AS away_avg_pts_opp,
         game_date AS away_date
  FROM (SELECT *, row_number() OVER (PARTITION BY team_name_2 ORDER BY game_date DESC,
          game_id DESC, avg_pts_2 DESC NULLS LAST, avg_pts_opp_2 DESC NULLS LAST) AS rn
        FROM games WHERE team_name_2 IS NOT NULL) WHERE rn = 1)
"""

TEAM_LATEST_FORM_SQL = GAMES_CTE + _FORM + """SELECT coalesce(home.team_name, away.team_name) AS team_name,
  home_avg_pts, home_avg_pts_opp, home_date, away_avg_pts, away_avg_pts_opp, away_date
FROM home FULL OUTER JOIN away ON home.team_name = away.team_name"""

MATCHUP_FEATURES_SQL = GAMES_CTE + _FORM + """SELECT r.request_id, r.team_name_1, r.team_name_2,
  home.home_avg_pts AS avg_pts_1, away.away_avg_pts AS avg_pts_2,
  home.home_avg_pts_opp AS avg_pts_opp_1, away.away_avg_pts_opp AS avg_pts_opp_2,
  (home.home_avg_pts IS NOT NULL AND away.away_avg_pts IS NOT NULL
   AND home.home_avg_pts_opp IS NOT NULL AND away.away_avg_pts_opp IS NOT NULL) AS complete
FROM matchup_requests r LEFT JOIN home ON r.team_name_1 = home.team_name
LEFT JOIN away ON r.team_name_2 = away.team_name"""

_SIDES = """, rec AS (
  SELECT season_id, team_id_1 AS team_id, team_id_2 AS opponent_id, 'home' AS venue,
         pts_1 AS pts_for, pts_2 AS pts_against, result_1 AS won, result_2 AS lost FROM games
  UNION ALL
  SELECT season_id, team_id_2, team_id_1, 'away', pts_2, pts_1, result_2, result_1 FROM games)
"""

SEASON_STANDINGS_SQL = GAMES_CTE + _SIDES + """SELECT season_id, team_id, count(*) AS games,
  sum(won) AS wins, sum(lost) AS losses, count(*) - sum(won) - sum(lost) AS ties,
  count(*) FILTER (WHERE venue = 'home' AND won = 1) AS home_wins,
  count(*) FILTER (WHERE venue = 'away' AND won = 1) AS away_wins,
  sum(won) / count(*) AS win_share
FROM rec GROUP BY season_id, team_id"""

HEAD_TO_HEAD_RECORDS_SQL = GAMES_CTE + _SIDES + """SELECT season_id, team_id, opponent_id,
  count(*) AS games, sum(won) AS wins, avg(pts_for) AS avg_pts_for,
  avg(pts_against) AS avg_pts_against
FROM rec GROUP BY season_id, team_id, opponent_id"""

TEAM_SEASON_SPLITS_SQL = GAMES_CTE + _SIDES + """SELECT season_id, team_id, venue, count(*) AS games,
  avg(pts_for) AS avg_scored, avg(pts_against) AS avg_allowed,
  avg(pts_for - pts_against) AS avg_margin
FROM rec GROUP BY season_id, team_id, venue"""

LEAGUE_SEASON_SUMMARY_SQL = GAMES_CTE + _SIDES + """, teams AS (
  SELECT season_id, count(DISTINCT team_id) AS teams FROM rec GROUP BY season_id)
SELECT g.season_id, count(*) AS games, any_value(t.teams) AS teams,
  avg(pts_1 + pts_2) AS avg_total_pts, avg(plus_minus_1) AS avg_home_margin,
  avg(result_1) AS home_win_share
FROM games g LEFT JOIN teams t ON g.season_id = t.season_id GROUP BY g.season_id"""

PLUS_MINUS_MISMATCHES_SQL = GAMES_CTE + """SELECT game_id, game_date,
  CASE WHEN isnan(plus_minus) THEN NULL ELSE plus_minus END AS feed_margin, plus_minus_1,
  CASE WHEN isnan(plus_minus) THEN NULL ELSE plus_minus END - plus_minus_1 AS diff
FROM games
WHERE plus_minus_1 IS NOT NULL
  AND (plus_minus IS NULL OR isnan(plus_minus) OR plus_minus <> plus_minus_1)"""

UNPAIRED_GAMES_SQL = """SELECT game_id, count(*) AS rows,
  count(*) FILTER (WHERE regexp_matches(matchup, 'vs.')) AS home_rows,
  count(*) FILTER (WHERE contains(matchup, '@')) AS away_rows
FROM team_game_log WHERE wl IS NOT NULL GROUP BY game_id
HAVING count(*) FILTER (WHERE regexp_matches(matchup, 'vs.')) = 0
    OR count(*) FILTER (WHERE contains(matchup, '@')) = 0"""

GAME_TYPE_SPLIT_SQL = """SELECT DISTINCT game_id, season_id,
  CASE substr(season_id, 1, 1) WHEN '1' THEN 'preseason' WHEN '2' THEN 'regular'
    WHEN '4' THEN 'playoffs' WHEN '5' THEN 'play_in' WHEN '9' THEN 'summer' ELSE 'unknown' END
    AS game_type,
  CASE WHEN regexp_matches(substr(season_id, 2), '^[0-9]+$')
    THEN CAST(substr(season_id, 2) AS INTEGER) END AS season_start,
  substr(season_id, 1, 1) IN ('2', '4', '5') AS keep_for_training
FROM team_game_log"""

TEAM_NAME_HISTORY_SQL = """SELECT l.team_id, l.team_name, l.team_abbreviation,
  min(game_date) AS first_date, max(game_date) AS last_date, count(*) AS rows,
  CASE WHEN any_value(d.full_name) IS NOT NULL THEN l.team_name = any_value(d.full_name) END
    AS is_current
FROM team_game_log l LEFT JOIN team_directory d ON l.team_id = d.team_id
GROUP BY l.team_id, l.team_name, l.team_abbreviation"""

DASHBOARD_RECONCILIATION_SQL = """WITH reg AS (
  SELECT DISTINCT * FROM team_game_log WHERE starts_with(season_id, '2') AND wl IS NOT NULL),
totals AS (
  SELECT team_id, CAST(substr(season_id, 2) AS INTEGER) AS y, count(*) AS log_gp,
         count(*) FILTER (WHERE wl = 'W') AS log_w, sum(pts) AS log_pts
  FROM reg GROUP BY ALL),
labelled AS (
  SELECT team_id, printf('%d-%02d', y, (y + 1) % 100) AS season, log_gp, log_w, log_pts
  FROM totals),
stored AS (SELECT DISTINCT * FROM team_seasons)
SELECT s.team_id, s.season, s.gp AS stored_gp, t.log_gp, s.w AS stored_w, t.log_w,
  s.pts AS stored_pts, t.log_pts
FROM stored s LEFT JOIN labelled t ON s.team_id = t.team_id AND s.season = t.season
WHERE t.log_gp IS NULL OR s.gp IS DISTINCT FROM t.log_gp OR s.w IS DISTINCT FROM t.log_w
   OR s.pts IS DISTINCT FROM t.log_pts"""

GAME_LOG_QUALITY_REPORT_SQL = """WITH per_game AS (
  SELECT game_id, count(*) AS n, count(DISTINCT team_id) AS t, count(pts) AS np,
         min(pts) AS lo, max(pts) AS hi, sum(pts) AS s
  FROM team_game_log GROUP BY game_id),
finished AS (
  SELECT game_id, count(DISTINCT team_id) AS t FROM team_game_log WHERE wl IS NOT NULL
  GROUP BY game_id)
SELECT 'null_wl' AS check_name, count(*) FILTER (WHERE wl IS NULL) AS n FROM team_game_log
UNION ALL SELECT 'null_pts', count(*) FILTER (WHERE pts IS NULL) FROM team_game_log
UNION ALL SELECT 'repeated_row', (SELECT count(*) FROM team_game_log)
  - (SELECT count(*) FROM (SELECT DISTINCT * FROM team_game_log))
UNION ALL SELECT 'one_sided_game', count(*) FILTER (WHERE t = 1) FROM finished
UNION ALL SELECT 'no_side', count(*) FILTER (WHERE NOT contains(matchup, 'vs')
  AND NOT contains(matchup, '@')) FROM team_game_log
UNION ALL SELECT 'home_without_dot', count(*) FILTER (WHERE regexp_matches(matchup, 'vs([^.]|$)'))
  FROM team_game_log
UNION ALL SELECT 'plus_minus_nan', count(*) FILTER (WHERE isnan(plus_minus)) FROM team_game_log
UNION ALL SELECT 'plus_minus_mismatch', count(*) FILTER (WHERE l.plus_minus IS NOT NULL
  AND NOT isnan(l.plus_minus) AND l.pts - (g.s - l.pts) IS NOT NULL
  AND l.plus_minus <> l.pts - (g.s - l.pts))
  FROM team_game_log l JOIN per_game g ON l.game_id = g.game_id WHERE g.n = 2 AND g.t = 2 AND g.np = 2
UNION ALL SELECT 'equal_points', count(*) FILTER (WHERE t = 2 AND np = n AND lo = hi) FROM per_game
UNION ALL SELECT 'before_2010', count(*) FILTER (WHERE game_date < DATE '2010-01-01')
  FROM team_game_log"""

EXTENDED_TEAM_FORM_SQL = """WITH rows AS (SELECT DISTINCT * FROM team_game_log WHERE wl IS NOT NULL),
w AS (SELECT team_id, season_id, game_id, game_date,
  count(*) OVER f AS games_to_date, avg(reb) OVER f AS avg_reb, avg(ast) OVER f AS avg_ast,
  avg(tov) OVER f AS avg_tov,
  sum(CASE WHEN fgm IS NOT NULL AND fga IS NOT NULL THEN fgm END) OVER f AS sm,
  sum(CASE WHEN fgm IS NOT NULL AND fga IS NOT NULL THEN fga END) OVER f AS sa
  FROM rows WINDOW f AS (PARTITION BY team_id, season_id ORDER BY game_date, game_id,
    pts NULLS FIRST, reb NULLS FIRST, ast NULLS FIRST, tov NULLS FIRST, fgm NULLS FIRST,
    fga NULLS FIRST ROWS UNBOUNDED PRECEDING))
SELECT team_id, season_id, game_id, game_date, games_to_date, avg_reb, avg_ast, avg_tov,
  CASE WHEN sa > 0 THEN sm / sa END AS fg_pct_to_date FROM w"""

REST_DAYS_SQL = """WITH dates AS (SELECT game_id, min(game_date) AS game_date FROM team_game_log GROUP BY game_id),
played AS (SELECT DISTINCT team_id, game_id, game_date FROM (SELECT team_id, game_id FROM team_game_log) JOIN dates USING (game_id)),
rest AS (SELECT team_id, game_id, game_date, CAST(date_diff('day', lag(game_date) OVER (PARTITION BY team_id
  ORDER BY game_date, game_id), game_date) AS INTEGER) AS days FROM played),
done AS (SELECT * FROM team_game_log WHERE wl IS NOT NULL),
pairs AS (SELECT DISTINCT h.game_id, h.team_id AS team_id_1, a.team_id AS team_id_2 FROM done h JOIN done a
  ON h.game_id = a.game_id AND regexp_matches(h.matchup, 'vs.') AND contains(a.matchup, '@'))
SELECT p.game_id, r1.game_date, team_id_1, team_id_2, r1.days AS rest_days_1, r2.days AS rest_days_2
FROM pairs p JOIN rest r1 ON r1.game_id = p.game_id AND r1.team_id = team_id_1
JOIN rest r2 ON r2.game_id = p.game_id AND r2.team_id = team_id_2"""

RESOLVE_TEAM_NAMES_SQL = """WITH used AS (SELECT team_name_1 AS name FROM matchup_requests
  UNION ALL SELECT team_name_2 FROM matchup_requests UNION ALL SELECT home_team FROM odds_lines
  UNION ALL SELECT away_team FROM odds_lines),
names AS (SELECT name, count(*) AS uses, lower(trim(name, E' \\t\\n\\r')) AS loose FROM used WHERE name IS NOT NULL GROUP BY name),
full_names AS (SELECT team_id, full_name AS known FROM team_directory UNION SELECT team_id, team_name FROM team_game_log),
short AS (SELECT team_id, abbreviation AS known FROM team_directory UNION SELECT team_id, team_abbreviation FROM team_game_log),
met AS (SELECT name, 1 AS rule, team_id FROM names JOIN full_names ON name = known
  UNION SELECT name, 2, team_id FROM names JOIN full_names ON loose = lower(trim(known))
  UNION SELECT name, 3, team_id FROM names JOIN short ON loose = lower(trim(known))),
first AS (SELECT name, rule, count(*) AS teams, min(team_id) AS team_id FROM met m
  WHERE rule = (SELECT min(rule) FROM met WHERE name = m.name) GROUP BY name, rule)
SELECT n.name, uses, CASE WHEN f.name IS NULL THEN 'none' WHEN teams > 1 THEN 'ambiguous' WHEN rule = 1 THEN 'exact'
  WHEN rule = 2 THEN 'spelling' ELSE 'abbreviation' END AS match,
  CASE WHEN teams = 1 THEN f.team_id END AS team_id, CASE WHEN teams = 1 THEN d.full_name END AS full_name
FROM names n LEFT JOIN first f USING (name) LEFT JOIN team_directory d ON d.team_id = f.team_id"""

REFERENCE_SQL = {
    "rest_days": REST_DAYS_SQL,
    "resolve_team_names": RESOLVE_TEAM_NAMES_SQL,
    "game_features": GAME_FEATURES_SQL,
    "pregame_features": PREGAME_FEATURES_SQL,
    "team_latest_form": TEAM_LATEST_FORM_SQL,
    "matchup_features": MATCHUP_FEATURES_SQL,
    "season_standings": SEASON_STANDINGS_SQL,
    "head_to_head_records": HEAD_TO_HEAD_RECORDS_SQL,
    "team_season_splits": TEAM_SEASON_SPLITS_SQL,
    "league_season_summary": LEAGUE_SEASON_SUMMARY_SQL,
    "plus_minus_mismatches": PLUS_MINUS_MISMATCHES_SQL,
    "unpaired_games": UNPAIRED_GAMES_SQL,
    "game_type_split": GAME_TYPE_SPLIT_SQL,
    "team_name_history": TEAM_NAME_HISTORY_SQL,
    "dashboard_reconciliation": DASHBOARD_RECONCILIATION_SQL,
    "game_log_quality_report": GAME_LOG_QUALITY_REPORT_SQL,
    "extended_team_form": EXTENDED_TEAM_FORM_SQL,
}
