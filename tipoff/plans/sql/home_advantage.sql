SELECT game_id, league_id,
       CASE WHEN count(*) OVER w >= 100 THEN 100.0e0 * (avg(home_win) OVER w / 0.60e0) ELSE 100.0e0 END AS hca
FROM games
WINDOW w AS (PARTITION BY league_id ORDER BY game_date, game_id ROWS BETWEEN 500 PRECEDING AND 1 PRECEDING)
