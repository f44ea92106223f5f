, cp AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id, player_id ORDER BY ingested_at DESC) AS rn FROM player_logs
  ) WHERE rn = 1
)
SELECT league_id, season, season_type, player_id,
       arg_max_null(player_name, (ingested_at, game_id)) AS player_name,
       count(*) AS gp, count(DISTINCT team_id) AS teams,
       avg("min") AS "min", avg(pts) AS pts, avg(reb) AS reb, avg(ast) AS ast, avg(stl) AS stl, avg(blk) AS blk, avg(tov) AS tov,
       CASE WHEN sum(fga) <> 0 THEN sum(fgm) / sum(fga) END AS fg_pct
FROM cp GROUP BY ALL
