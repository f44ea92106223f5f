, latest AS (SELECT league_id, max(season) AS season FROM clean GROUP BY ALL),
one AS (
  SELECT * FROM (
    SELECT c.*, row_number() OVER (PARTITION BY game_id ORDER BY CASE WHEN is_h THEN 0 ELSE 1 END, team_id) AS k
    FROM clean c JOIN latest l USING (league_id, season)
  ) WHERE k = 1
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY league_id ORDER BY game_date DESC, game_id DESC) AS recency FROM one)
SELECT league_id, CAST(recency AS INTEGER) AS recency, game_id, matchup, strftime(game_date, '%Y-%m-%d') AS game_date, wl
FROM ranked WHERE recency <= 10
