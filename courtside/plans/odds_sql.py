"""Reference SQL (DuckDB dialect) for the bookmaker-quote jobs."""

from courtside.plans.games_sql import GAMES_CTE

ODDS_BY_DATE_SQL = "SELECT * FROM odds_lines WHERE scrape_date = DATE '2026-12-01'"

_CLOSING = """closing AS (
  SELECT scrape_date, home_team, away_team, book, line_id, home_odds, away_odds, fetched_at
  FROM (SELECT *, row_number() OVER (PARTITION BY scrape_date, home_team, away_team, book
          ORDER BY fetched_at DESC, line_id DESC) AS rn
        FROM odds_lines WHERE fetched_at < CAST(scrape_date + INTERVAL 1 DAY AS TIMESTAMP))
  WHERE rn = 1)
"""

CLOSING_LINES_SQL = "WITH " + _CLOSING + "SELECT * FROM closing"

BOOKMAKER_OVERROUND_SQL = "WITH " + _CLOSING + """SELECT book,
  CAST(year(scrape_date) - CASE WHEN month(scrape_date) < 7 THEN 1 ELSE 0 END AS INTEGER)
    AS season_start,
  count(*) AS quotes, avg(1 / home_odds + 1 / away_odds - 1) AS mean_overround,
  avg((1 / home_odds) / (1 / home_odds + 1 / away_odds)) AS mean_fair_home
FROM closing WHERE home_odds > 1 AND away_odds > 1 GROUP BY ALL"""

MARKET_CALIBRATION_SQL = GAMES_CTE + ", " + _CLOSING + """, keyed AS (
  SELECT game_date, team_name_1, team_name_2, count(DISTINCT game_id) AS ids, max(game_id) AS game_id,
         max(season_id) AS season_id, max(result_1) AS result_1
  FROM games GROUP BY ALL HAVING count(DISTINCT game_id) = 1),
q AS (SELECT k.season_id, k.game_id, k.result_1,
    (1 / home_odds) / (1 / home_odds + 1 / away_odds) AS fair
  FROM closing c JOIN keyed k ON c.scrape_date = k.game_date AND c.home_team = k.team_name_1
    AND c.away_team = k.team_name_2
  WHERE home_odds > 1 AND away_odds > 1)
SELECT season_id, count(*) AS quotes, count(DISTINCT game_id) AS games,
  avg((fair - result_1) * (fair - result_1)) AS brier,
  avg(CASE WHEN fair = 0.5 THEN 0.0 WHEN (fair > 0.5) = (result_1 = 1) THEN 1.0 ELSE 0.0 END)
    AS favourite_hit
FROM q GROUP BY season_id"""

REFERENCE_SQL = {
    "odds_by_date": ODDS_BY_DATE_SQL,
    "closing_lines": CLOSING_LINES_SQL,
    "bookmaker_overround": BOOKMAKER_OVERROUND_SQL,
    "market_calibration": MARKET_CALIBRATION_SQL,
}
