, a AS (SELECT league_id, avg(pts) AS la FROM tg GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY league_id, team ORDER BY game_date DESC, game_id DESC) AS recency FROM tg),
c AS (SELECT *, avg(pts_opp) OVER (PARTITION BY league_id, team) AS d FROM r WHERE recency <= 10)
SELECT c.league_id, c.team, CAST(c.recency AS INTEGER) AS recency, c.game_id, c.pts / (c.d / a.la) AS pts_opp_adj
FROM c JOIN a USING (league_id)
