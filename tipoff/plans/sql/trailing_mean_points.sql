SELECT game_id, team_id, team,
       CASE WHEN count(pts) OVER w = 5 THEN avg(pts) OVER w END AS prev_avg_pts
FROM clean
WINDOW w AS (PARTITION BY league_id, team, season ORDER BY game_date, game_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
