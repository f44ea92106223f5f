, av AS (
  SELECT * EXCLUDE (k) FROM (
    SELECT league_id, season, player_id, gp, pts, reb, ast, stl, blk, tov,
           CASE WHEN isnan(fg_pct) THEN NULL ELSE fg_pct END AS fg_pct,
           row_number() OVER (PARTITION BY league_id, season, player_id ORDER BY ordinal) AS k
    FROM season_averages
  ) WHERE k = 1
),
j AS (
  SELECT r.league_id, r.season, r.team_id, r.ordinal, r.player_id, coalesce(r.player, 'Unknown') AS name,
         CASE WHEN r.position IS NULL OR r.position = '' THEN 'N/A' ELSE r.position END AS position,
         CASE WHEN r.age = 0 THEN NULL ELSE r.age END AS age,
         CAST(coalesce(a.gp, 0) AS INTEGER) AS gp,
         coalesce(a.pts, 0) AS pts, coalesce(a.reb, 0) AS reb, coalesce(a.ast, 0) AS ast, coalesce(a.stl, 0) AS stl,
         coalesce(a.blk, 0) AS blk, coalesce(a.tov, 0) AS tov, coalesce(a.fg_pct, 0) AS fg_pct
  FROM rosters r LEFT JOIN av a USING (league_id, season, player_id)
),
rated AS (
  SELECT *, CAST(greatest(round_even(1000.0e0 + 14.0e0 * pts + 9.0e0 * reb + 11.0e0 * ast + 20.0e0 * stl + 16.0e0 * blk - 10.0e0 * tov
                   + CASE WHEN fg_pct > 0.30e0 THEN 80.0e0 * fg_pct ELSE 0.0e0 END, 0), 600) AS INTEGER) AS rating
  FROM j
),
hc AS (
  SELECT league_id, season, team_id,
         arg_min(trim(coalesce(first_name, '') || ' ' || coalesce(last_name, '')), ordinal) FILTER (WHERE coach_type = 'Head Coach') AS coach
  FROM coaches GROUP BY ALL
)
SELECT r.league_id, r.season, r.team_id, r.ordinal, r.player_id, r.name, r.position, r.age, r.gp,
       round_even(r.pts, 1) AS pts, round_even(r.reb, 1) AS reb, round_even(r.ast, 1) AS ast, round_even(r.stl, 1) AS stl,
       round_even(r.blk, 1) AS blk, round_even(r.tov, 1) AS tov, round_even(r.fg_pct, 1) AS fg_pct, r.rating,
       CASE WHEN r.gp = 0 THEN 'OUT' WHEN r.gp < 15 THEN 'DAY-TO-DAY' ELSE 'ACTIVE' END AS status,
       CAST(row_number() OVER (PARTITION BY r.league_id, r.season, r.team_id ORDER BY r.rating DESC, r.ordinal) AS INTEGER) AS rank,
       coalesce(hc.coach, 'N/A') AS coach
FROM rated r LEFT JOIN hc USING (league_id, season, team_id)
