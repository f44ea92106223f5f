, r AS (SELECT *, row_number() OVER (PARTITION BY league_id, team ORDER BY game_date DESC, game_id DESC) AS recency FROM tg)
SELECT league_id, team, CAST(recency AS INTEGER) AS recency, game_id, game_date, pts, pts_opp, pts - pts_opp AS margin
FROM r WHERE recency <= 10
