, latest AS (SELECT league_id, max(season) AS season FROM clean GROUP BY ALL),
rs AS (SELECT c.* FROM clean c JOIN latest l USING (league_id, season) WHERE c.season_type = 'RS'),
w AS (
  SELECT *, CASE WHEN count(pts) OVER p = 5 THEN avg(pts) OVER p END AS prev5_avg_pts,
         row_number() OVER (PARTITION BY league_id, team ORDER BY game_date DESC, game_id DESC) AS k
  FROM rs WINDOW p AS (PARTITION BY league_id, team ORDER BY game_date, game_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
)
SELECT league_id, team, CAST(row_number() OVER (PARTITION BY league_id, team ORDER BY game_date, game_id) AS INTEGER) AS position,
       game_id, strftime(game_date, '%b %d, %Y') AS game_date, matchup, pts, prev5_avg_pts
FROM w WHERE k <= 10
