"""Reference SQL (DuckDB dialect) for the player box-score jobs."""

from courtside.plans.games_sql import PREGAME_CTE

# Minutes text forms: M:SS, M.000000:SS, plain M; a leading '-' marks a negative value.
_SECONDS = """CASE
  WHEN regexp_matches(trim(min), '^[0-9]+:[0-5][0-9]$')
    OR regexp_matches(trim(min), '^[0-9]+\\.000000:[0-5][0-9]$')
    THEN CAST(regexp_extract(trim(min), '^([0-9]+)', 1) AS INTEGER) * 60
       + CAST(regexp_extract(trim(min), ':([0-5][0-9])$', 1) AS INTEGER)
  WHEN regexp_matches(trim(min), '^[0-9]+$') THEN CAST(trim(min) AS INTEGER) * 60 END"""

_SEASON = """printf('%d-%02d', year(game_date) - CASE WHEN month(game_date) < 7 THEN 1 ELSE 0 END,
  (year(game_date) - CASE WHEN month(game_date) < 7 THEN 1 ELSE 0 END + 1) % 100)"""

PARSE_PLAYER_MINUTES_SQL = f"""SELECT game_id, player_id, min,
  CASE WHEN min IS NULL THEN 'none'
    WHEN starts_with(trim(min), '-') AND (regexp_matches(substr(trim(min), 2), '^[0-9]+:[0-5][0-9]$')
      OR regexp_matches(substr(trim(min), 2), '^[0-9]+\\.000000:[0-5][0-9]$')
      OR regexp_matches(substr(trim(min), 2), '^[0-9]+$')) THEN 'negative'
    WHEN regexp_matches(trim(min), '^[0-9]+:[0-5][0-9]$') THEN 'clock'
    WHEN regexp_matches(trim(min), '^[0-9]+\\.000000:[0-5][0-9]$') THEN 'decimal_clock'
    WHEN regexp_matches(trim(min), '^[0-9]+$') THEN 'minutes' ELSE 'invalid' END AS form,
  {_SECONDS} AS seconds
FROM player_box_scores"""

PLAYER_SEASON_STATS_SQL = f"""WITH rows AS (SELECT DISTINCT * FROM player_box_scores),
s AS (SELECT *, {_SEASON} AS season, {_SECONDS} AS seconds FROM rows)
SELECT player_id, season, arg_max(player_name, (game_date, game_id, player_name)) AS player_name,
  count(seconds) AS games_played, count(*) FILTER (WHERE trim(comment) <> '') AS games_missed,
  sum(seconds) AS seconds, sum(pts) AS pts, sum(reb) AS reb, sum(ast) AS ast,
  sum(pts) / nullif(count(seconds), 0) AS ppg, sum(reb) / nullif(count(seconds), 0) AS rpg,
  sum(ast) / nullif(count(seconds), 0) AS apg
FROM s GROUP BY player_id, season"""

TOP_SCORERS_SQL = f"""WITH stats AS ({PLAYER_SEASON_STATS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY season ORDER BY ppg DESC, player_id ASC) AS rank
      FROM stats WHERE games_played >= 10)
SELECT season, CAST(rank AS INTEGER) AS rank, player_id, player_name, games_played, ppg
FROM r WHERE rank <= 10"""

PLAYER_AVAILABILITY_SQL = """WITH rows AS (SELECT DISTINCT * FROM player_box_scores),
r AS (SELECT *, regexp_extract(trim(comment), '^((DNP|DND|NWT) - .*?)( - |$)', 1) AS reason FROM rows)
SELECT game_id, team_id, count(DISTINCT player_id) AS listed,
  count(DISTINCT player_id) FILTER (WHERE min IS NOT NULL) AS played,
  count(DISTINCT player_id) FILTER (WHERE trim(start_position) IN ('F', 'C', 'G')) AS starters,
  count(DISTINCT player_id) FILTER (WHERE coalesce(trim(comment), '') <> '') AS out,
  coalesce(list_sort(list_distinct(list(reason) FILTER (WHERE reason <> ''))), []) AS reasons
FROM r GROUP BY game_id, team_id"""

BOX_SCORE_RECONCILIATION_SQL = """WITH box AS (
  SELECT game_id, team_id, sum(pts) AS box_pts FROM (SELECT DISTINCT * FROM player_box_scores)
  GROUP BY ALL),
log AS (SELECT game_id, team_id, CASE WHEN count(*) = 1 THEN max(pts) END AS log_pts
  FROM (SELECT DISTINCT * FROM team_game_log) GROUP BY ALL)
SELECT game_id, team_id, log_pts, box_pts, log_pts - box_pts AS diff
FROM log JOIN box USING (game_id, team_id)
WHERE log_pts IS NULL OR log_pts <> box_pts"""

APPROX_DISTINCT_PLAYERS_SQL = """SELECT
  CAST(year(game_date) - CASE WHEN month(game_date) < 7 THEN 1 ELSE 0 END AS INTEGER) AS season_start,
  team_id, count(DISTINCT player_id) AS players, count(*) AS rows
FROM player_box_scores GROUP BY ALL"""

PLAYER_PREGAME_FORM_SQL = f"""WITH rows AS (SELECT DISTINCT * FROM player_box_scores),
s AS (SELECT *, {_SEASON} AS season, {_SECONDS} AS seconds FROM rows)
SELECT player_id, game_id, game_date, season,
  count(seconds) OVER w AS prior_games,
  avg(CASE WHEN seconds IS NOT NULL THEN pts END) OVER w AS prior_ppg,
  avg(seconds / 60.0) OVER w AS prior_mpg
FROM s WINDOW w AS (PARTITION BY player_id, season ORDER BY game_date, game_id,
  seconds NULLS FIRST, pts NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

PLAYER_FEATURE_GAMES_SQL = PREGAME_CTE + f""", rows AS (SELECT DISTINCT * FROM player_box_scores),
s AS (SELECT *, {_SEASON} AS season, {_SECONDS} AS seconds FROM rows),
form AS (SELECT *, (SELECT avg(e.pts) FROM s e WHERE e.player_id = s.player_id AND e.season = s.season
    AND e.seconds IS NOT NULL AND (e.game_date, e.game_id) < (s.game_date, s.game_id)) AS ppg FROM s),
players AS (SELECT game_id, team_id, player_id, max(ppg) AS ppg, bool_or(trim(coalesce(comment, '')) <> ''
    AND NOT starts_with(trim(comment), 'DNP - Coach''s Decision')) AS missing FROM form GROUP BY ALL),
side AS (SELECT game_id, team_id, count(*) FILTER (WHERE NOT missing) AS available, count(*) FILTER (WHERE missing) AS gone,
    sum(ppg) FILTER (WHERE NOT missing) AS available_ppg, coalesce(sum(ppg) FILTER (WHERE missing), 0) AS out_ppg
  FROM players GROUP BY ALL)
SELECT g.game_id, season_id, game_date, team_id_1, team_id_2, avg_pts_1, avg_pts_2, avg_pts_opp_1, avg_pts_opp_2,
  h.available AS available_1, h.gone AS out_1, h.available_ppg AS available_ppg_1, h.out_ppg AS out_ppg_1,
  a.available AS available_2, a.gone AS out_2, a.available_ppg AS available_ppg_2, a.out_ppg AS out_ppg_2, result_1, result_2
FROM games g LEFT JOIN side h ON h.game_id = g.game_id AND h.team_id = team_id_1
LEFT JOIN side a ON a.game_id = g.game_id AND a.team_id = team_id_2"""

REFERENCE_SQL = {
}
