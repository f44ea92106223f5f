, s AS (
  SELECT avg(pts) AS m_pts, stddev_pop(pts) AS s_pts, avg(reb) AS m_reb, stddev_pop(reb) AS s_reb,
         avg(ast) AS m_ast, stddev_pop(ast) AS s_ast, avg(tov) AS m_tov, stddev_pop(tov) AS s_tov,
         avg(stl) AS m_stl, stddev_pop(stl) AS s_stl, avg(blk) AS m_blk, stddev_pop(blk) AS s_blk,
         avg(fg_pct) AS m_fg, stddev_pop(fg_pct) AS s_fg
  FROM tg WHERE season NOT IN ('2024-25', '2025-26')
)
SELECT game_id, team_id,
       (pts - m_pts) / CASE WHEN s_pts IS NULL OR s_pts = 0 THEN 1 ELSE s_pts END AS z_pts,
       (reb - m_reb) / CASE WHEN s_reb IS NULL OR s_reb = 0 THEN 1 ELSE s_reb END AS z_reb,
       (ast - m_ast) / CASE WHEN s_ast IS NULL OR s_ast = 0 THEN 1 ELSE s_ast END AS z_ast,
       (tov - m_tov) / CASE WHEN s_tov IS NULL OR s_tov = 0 THEN 1 ELSE s_tov END AS z_tov,
       (stl - m_stl) / CASE WHEN s_stl IS NULL OR s_stl = 0 THEN 1 ELSE s_stl END AS z_stl,
       (blk - m_blk) / CASE WHEN s_blk IS NULL OR s_blk = 0 THEN 1 ELSE s_blk END AS z_blk,
       (fg_pct - m_fg) / CASE WHEN s_fg IS NULL OR s_fg = 0 THEN 1 ELSE s_fg END AS z_fg_pct
FROM tg, s
