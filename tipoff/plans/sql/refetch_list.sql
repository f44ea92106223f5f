, cp AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY game_id, player_id ORDER BY ingested_at DESC) AS k FROM player_logs) WHERE k = 1
),
sums AS (SELECT game_id, team_id, sum(pts) AS s FROM cp GROUP BY ALL HAVING count(pts) = count(*)),
differ AS (SELECT DISTINCT c.league_id, c.game_id FROM clean c JOIN sums USING (game_id, team_id) WHERE c.pts <> s),
ok AS (SELECT * FROM scoreboards WHERE json_valid(doc) AND json_type(doc, '$.scoreboard.games') = 'ARRAY'),
g AS (SELECT league_id, fetched_at, scoreboard_id, unnest(CAST(json_extract(doc, '$.scoreboard.games') AS JSON[])) AS x FROM ok),
final AS (
  SELECT league_id, game_id FROM (
    SELECT league_id, json_extract_string(x, '$.gameId') AS game_id, CAST(json_extract(x, '$.gameStatus') AS INTEGER) AS status,
           row_number() OVER (PARTITION BY league_id, json_extract_string(x, '$.gameId') ORDER BY fetched_at DESC, scoreboard_id DESC) AS k FROM g
  ) WHERE k = 1 AND status = 3
),
ids AS (
  SELECT league_id, game_id FROM team_logs UNION SELECT league_id, game_id FROM player_logs UNION SELECT league_id, game_id FROM final
),
t AS (SELECT league_id, game_id, count(DISTINCT team_id) AS n, max(season) AS season FROM team_logs GROUP BY ALL),
p AS (SELECT league_id, game_id, count(DISTINCT team_id) AS n, max(season) AS season FROM player_logs GROUP BY ALL),
seen AS (SELECT DISTINCT league_id, season FROM player_logs)
SELECT i.league_id, i.game_id, coalesce(t.n, 0) AS team_sides, coalesce(p.n, 0) AS player_sides, d.game_id IS NOT NULL AS points_differ
FROM ids i LEFT JOIN t USING (league_id, game_id) LEFT JOIN p USING (league_id, game_id) LEFT JOIN differ d USING (league_id, game_id)
LEFT JOIN seen s ON s.league_id = i.league_id AND s.season = coalesce(t.season, p.season)
WHERE coalesce(t.n, 0) <> 2 OR d.game_id IS NOT NULL OR (coalesce(p.n, 0) <> 2 AND s.league_id IS NOT NULL)
