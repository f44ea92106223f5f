, cp AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id, player_id ORDER BY ingested_at DESC) AS rn FROM player_logs
  ) WHERE rn = 1
),
pt AS (
  SELECT game_id, team_id,
         CAST(coalesce(sum(pts), 0) AS BIGINT) AS pts, CAST(coalesce(sum(reb), 0) AS BIGINT) AS reb,
         CAST(coalesce(sum(ast), 0) AS BIGINT) AS ast, CAST(coalesce(sum(stl), 0) AS BIGINT) AS stl,
         CAST(coalesce(sum(blk), 0) AS BIGINT) AS blk, CAST(coalesce(sum(tov), 0) AS BIGINT) AS tov,
         coalesce(sum(CASE WHEN isnan(plus_minus) THEN NULL ELSE plus_minus END), 0.0) AS pm,
         avg(CASE WHEN isnan(fg_pct) THEN NULL ELSE fg_pct END) AS fg,
         avg(CASE WHEN isnan(fg3_pct) THEN NULL ELSE fg3_pct END) AS fg3,
         avg(CASE WHEN isnan(ft_pct) THEN NULL ELSE ft_pct END) AS ft,
         count(DISTINCT player_id) AS n
  FROM cp GROUP BY ALL
)
SELECT t.game_id, t.team_id,
       coalesce(pt.pts, t.pts) AS player_total_pts, coalesce(pt.reb, t.reb) AS player_total_reb,
       coalesce(pt.ast, t.ast) AS player_total_ast, coalesce(pt.stl, t.stl) AS player_total_stl,
       coalesce(pt.blk, t.blk) AS player_total_blk, coalesce(pt.tov, t.tov) AS player_total_tov,
       coalesce(pt.pm, 5.0e0 * (t.pts - t.pts_opp)) AS player_pm,
       coalesce(pt.fg, t.fg_pct) AS fg_pct_players, coalesce(pt.fg3, t.fg3_pct) AS fg3_pct_players,
       coalesce(pt.ft, t.ft_pct) AS ft_pct_players, coalesce(pt.n, 10) AS num_players,
       pt.game_id IS NULL AS imputed
FROM tg t LEFT JOIN pt USING (game_id, team_id)
