, cp AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id, player_id ORDER BY ingested_at DESC) AS rn FROM player_logs
  ) WHERE rn = 1
)
SELECT game_id, team_id,
       CAST(coalesce(sum(pts), 0) AS BIGINT) AS player_total_pts, CAST(coalesce(sum(reb), 0) AS BIGINT) AS player_total_reb,
       CAST(coalesce(sum(ast), 0) AS BIGINT) AS player_total_ast, CAST(coalesce(sum(stl), 0) AS BIGINT) AS player_total_stl,
       CAST(coalesce(sum(blk), 0) AS BIGINT) AS player_total_blk, CAST(coalesce(sum(tov), 0) AS BIGINT) AS player_total_tov,
       coalesce(sum(CASE WHEN isnan(plus_minus) THEN NULL ELSE plus_minus END), 0.0) AS player_pm,
       avg(CASE WHEN isnan(fg_pct) THEN NULL ELSE fg_pct END) AS fg_pct_players,
       avg(CASE WHEN isnan(fg3_pct) THEN NULL ELSE fg3_pct END) AS fg3_pct_players,
       avg(CASE WHEN isnan(ft_pct) THEN NULL ELSE ft_pct END) AS ft_pct_players,
       count(DISTINCT player_id) AS num_players
FROM cp GROUP BY ALL
