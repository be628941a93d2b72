-- Labelled game features: season-to-date points scored per venue before the
-- home/away pairing, points allowed after it, labels from the points margin.
WITH done AS (SELECT * FROM team_game_log WHERE wl IS NOT NULL),
h AS (SELECT *, avg(pts) OVER (PARTITION BY team_id, season_id ORDER BY game_date, game_id, pts NULLS FIRST
        ROWS UNBOUNDED PRECEDING) AS avg_pts FROM done WHERE regexp_matches(matchup, 'vs.')),
a AS (SELECT *, avg(pts) OVER (PARTITION BY team_id, season_id ORDER BY game_date, game_id, pts NULLS FIRST
        ROWS UNBOUNDED PRECEDING) AS avg_pts FROM done WHERE contains(matchup, '@'))
SELECT game_id, season_id, game_date, team_id_1, team_name_1, team_id_2, team_name_2,
       pts_1, pts_2, avg_pts_1, avg_pts_2,
       avg(pts_2) OVER (PARTITION BY team_id_1, season_id ORDER BY game_date, game_id, copy
         ROWS UNBOUNDED PRECEDING) AS avg_pts_opp_1,
       avg(pts_1) OVER (PARTITION BY team_id_2, season_id ORDER BY game_date, game_id, copy
         ROWS UNBOUNDED PRECEDING) AS avg_pts_opp_2,
       pts_1 - pts_2 AS plus_minus_1, pts_2 - pts_1 AS plus_minus_2,
       CASE WHEN pts_1 > pts_2 THEN 1 ELSE 0 END AS result_1,
       CASE WHEN pts_2 > pts_1 THEN 1 ELSE 0 END AS result_2
FROM (SELECT h.game_id, h.season_id, h.game_date, h.team_id AS team_id_1, h.team_name AS team_name_1,
             a.team_id AS team_id_2, a.team_name AS team_name_2, h.pts AS pts_1, a.pts AS pts_2,
             h.avg_pts AS avg_pts_1, a.avg_pts AS avg_pts_2,
             row_number() OVER (PARTITION BY h.game_id ORDER BY h.avg_pts NULLS FIRST,
               a.avg_pts NULLS FIRST, h.pts NULLS FIRST, a.pts NULLS FIRST) AS copy
      FROM h JOIN a ON h.game_id = a.game_id) paired
