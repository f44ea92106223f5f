, o AS (
  SELECT league_id, season, team, wl,
         row_number() OVER (PARTITION BY league_id, season, team ORDER BY game_date, game_id)
         - row_number() OVER (PARTITION BY league_id, season, team, coalesce(wl, '-') ORDER BY game_date, game_id) AS grp
  FROM clean
),
runs AS (SELECT league_id, season, team, wl, grp, count(*) AS n FROM o GROUP BY ALL)
SELECT league_id, season, team,
       CAST(coalesce(max(n) FILTER (WHERE wl = 'W'), 0) AS INTEGER) AS longest_win,
       CAST(coalesce(max(n) FILTER (WHERE wl = 'L'), 0) AS INTEGER) AS longest_loss
FROM runs GROUP BY ALL
