, p AS (
  SELECT * FROM (
    SELECT league_id, season, player_id, CAST(coalesce(try_strptime(game_date, '%Y-%m-%d'), try_strptime(game_date, '%Y-%m-%dT%H:%M:%S'),
             try_strptime(game_date, '%b %d, %Y')) AS DATE) AS d,
           row_number() OVER (PARTITION BY game_id, player_id ORDER BY ingested_at DESC) AS k
    FROM player_logs
  ) WHERE k = 1 AND d IS NOT NULL
),
m AS (SELECT league_id, season, player_id, CAST(date_trunc('month', d) AS DATE) AS month, count(*) AS games FROM p GROUP BY ALL),
grid AS (
  SELECT * FROM (SELECT DISTINCT league_id, season, player_id FROM m) JOIN (SELECT DISTINCT league_id, season, month FROM m) USING (league_id, season)
),
t AS (
  SELECT g.*, coalesce(m.games, 0) AS games,
         CAST(sum(coalesce(m.games, 0)) OVER (PARTITION BY g.league_id, g.season, g.player_id ORDER BY g.month) AS BIGINT) AS games_to_date
  FROM grid g LEFT JOIN m USING (league_id, season, player_id, month)
)
SELECT *, CASE WHEN games_to_date = 0 THEN 'OUT' WHEN games_to_date < 15 THEN 'DAY-TO-DAY' ELSE 'ACTIVE' END AS status FROM t
