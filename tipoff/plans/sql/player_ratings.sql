, s AS (
  SELECT league_id, season, ordinal, player_id, gp,
         1000.0e0 + 14.0e0 * coalesce(pts, 0) + 9.0e0 * coalesce(reb, 0) + 11.0e0 * coalesce(ast, 0) + 20.0e0 * coalesce(stl, 0)
         + 16.0e0 * coalesce(blk, 0) - 10.0e0 * coalesce(tov, 0)
         + CASE WHEN coalesce(CASE WHEN isnan(fg_pct) THEN NULL ELSE fg_pct END, 0) > 0.30e0 THEN 80.0e0 * fg_pct ELSE 0.0e0 END AS score
  FROM season_averages
)
SELECT league_id, season, ordinal, player_id,
       CAST(greatest(round_even(score, 0), 600) AS INTEGER) AS rating,
       CASE WHEN gp = 0 THEN 'OUT' WHEN gp < 15 THEN 'DAY-TO-DAY' ELSE 'ACTIVE' END AS status,
       CASE WHEN gp = 0 THEN '0 GP this season' WHEN gp < 15 THEN CAST(gp AS VARCHAR) || ' GP' END AS note
FROM s
