, s AS (
  SELECT game_id, team_id, team, pts - pts_opp AS margin,
         avg(pts - pts_opp) OVER w AS mu, stddev_samp(pts - pts_opp) OVER w AS sd, count(pts - pts_opp) OVER w AS n
  FROM tg
  WINDOW w AS (PARTITION BY league_id, team, season ORDER BY game_date, game_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
)
SELECT game_id, team_id, team,
       CASE WHEN n >= 3 AND margin IS NOT NULL
            THEN least(abs(margin - mu) / CASE WHEN sd = 0 THEN 1.0e0 ELSE sd END, 3.0e0) ELSE 0.0e0 END AS shock_index
FROM s
