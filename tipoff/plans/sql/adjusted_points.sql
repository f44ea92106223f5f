, a AS (SELECT league_id, avg(pts) AS la FROM tg GROUP BY ALL),
p AS (
  SELECT t.*, a.la, lag(pts_opp) OVER (PARTITION BY t.league_id, team, season ORDER BY game_date, game_id) AS prev_allowed
  FROM tg t JOIN a USING (league_id)
),
r AS (
  SELECT *, count(prev_allowed) OVER w AS n, avg(prev_allowed) OVER w AS m
  FROM p WINDOW w AS (PARTITION BY league_id ORDER BY team, game_date, game_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
)
SELECT game_id, team_id, pts / ((CASE WHEN n >= 3 THEN m ELSE la END) / la) AS pts_opp_adj FROM r
