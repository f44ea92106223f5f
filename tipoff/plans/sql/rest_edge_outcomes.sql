, r AS (
  SELECT game_id, is_home,
         least(coalesce(game_date - lag(game_date) OVER (PARTITION BY league_id, team, season ORDER BY game_date, game_id) - 1, 3), 10) AS rest
  FROM tg
),
e AS (
  SELECT g.game_id, g.home_win, CAST(max(rest) FILTER (WHERE is_home = 1) - max(rest) FILTER (WHERE is_home = 0) AS INTEGER) AS rest_edge
  FROM games g JOIN r USING (game_id) GROUP BY g.game_id, g.home_win
)
SELECT rest_edge, count(*) AS games, avg(home_win) AS home_win_rate FROM e GROUP BY ALL
