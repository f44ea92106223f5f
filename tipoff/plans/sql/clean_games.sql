-- Shared definitions: clean team rows (latest landing per game and team, NaN
-- as NULL, dates parsed from their three styles), paired games and the two
-- team-perspective rows of each paired game.
WITH clean AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT game_id, league_id, season, season_type, team_id, team, team_name,
           CAST(coalesce(try_strptime(game_date, '%Y-%m-%d'),
                         try_strptime(game_date, '%Y-%m-%dT%H:%M:%S'),
                         try_strptime(game_date, '%b %d, %Y')) AS DATE) AS game_date,
           matchup, wl, "min", fgm, fga,
           CASE WHEN isnan(fg_pct) THEN NULL ELSE fg_pct END AS fg_pct,
           fg3m, fg3a,
           CASE WHEN isnan(fg3_pct) THEN NULL ELSE fg3_pct END AS fg3_pct,
           ftm, fta,
           CASE WHEN isnan(ft_pct) THEN NULL ELSE ft_pct END AS ft_pct,
           oreb, dreb, reb, ast, stl, blk, tov, pf, pts,
           CASE WHEN isnan(plus_minus) THEN NULL ELSE plus_minus END AS plus_minus,
           ingested_at,
           coalesce(contains(matchup, ' vs. '), false) AS is_h,
           coalesce(contains(matchup, ' @ '), false) AS is_a,
           row_number() OVER (PARTITION BY game_id, team_id ORDER BY ingested_at DESC) AS rn
    FROM team_logs
  ) WHERE rn = 1
),
pair_ids AS (
  SELECT game_id FROM clean GROUP BY game_id
  HAVING count(*) FILTER (WHERE is_h) = 1 AND count(*) FILTER (WHERE is_a) = 1
),
games AS (
  SELECT h.game_id, h.league_id, h.season, h.season_type, h.game_date,
         h.team_id AS home_team_id, h.team AS home_team, a.team_id AS away_team_id, a.team AS away_team,
         h.pts AS home_pts, a.pts AS away_pts, h.wl AS home_wl,
         CASE WHEN h.wl = 'W' THEN 1 ELSE 0 END AS home_win
  FROM pair_ids p
  JOIN clean h ON h.game_id = p.game_id AND h.is_h
  JOIN clean a ON a.game_id = p.game_id AND a.is_a
),
tg AS (
  SELECT g.game_id, g.league_id, g.season, g.season_type, g.game_date,
         c.team_id, c.team, CASE WHEN c.is_h THEN g.away_team ELSE g.home_team END AS opp_team,
         CASE WHEN c.is_h THEN 1 ELSE 0 END AS is_home,
         c.pts, CASE WHEN c.is_h THEN g.away_pts ELSE g.home_pts END AS pts_opp,
         c.wl, c.plus_minus, c.fg_pct, c.fg3_pct, c.ft_pct, c.reb, c.ast, c.tov, c.stl, c.blk, c.fga, c.fta, c.oreb
  FROM games g JOIN clean c ON c.game_id = g.game_id AND ((c.is_h AND c.team_id = g.home_team_id) OR (c.is_a AND c.team_id = g.away_team_id))
)
