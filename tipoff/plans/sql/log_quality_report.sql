, raw AS (
  SELECT * REPLACE (CASE WHEN isnan(fg_pct) THEN NULL ELSE fg_pct END AS fg_pct,
                    CASE WHEN isnan(fg3_pct) THEN NULL ELSE fg3_pct END AS fg3_pct,
                    CASE WHEN isnan(ft_pct) THEN NULL ELSE ft_pct END AS ft_pct,
                    CASE WHEN isnan(plus_minus) THEN NULL ELSE plus_minus END AS plus_minus)
  FROM team_logs
),
base AS (SELECT league_id, season, season_type, count(*) AS landed_rows FROM raw GROUP BY ALL),
d AS (SELECT DISTINCT * FROM raw),
dcount AS (SELECT league_id, season, season_type, count(*) AS nd FROM d GROUP BY ALL),
side AS (SELECT league_id, season, season_type, game_id, team_id, count(*) AS v FROM d GROUP BY ALL),
sides AS (
  SELECT league_id, season, season_type, count(*) AS clean_sides, count(*) FILTER (WHERE v > 1) AS corrected_sides,
         count(DISTINCT game_id) AS games
  FROM side GROUP BY ALL
),
pg AS (
  SELECT league_id, season, season_type, game_id, count(*) FILTER (WHERE is_h) AS h, count(*) FILTER (WHERE is_a) AS a, count(*) AS n
  FROM clean GROUP BY ALL
),
games_q AS (
  SELECT league_id, season, season_type, count(*) FILTER (WHERE h = 1 AND a = 1) AS paired_games,
         count(*) FILTER (WHERE n = 1) AS one_sided_games
  FROM pg GROUP BY ALL
),
ps AS (SELECT DISTINCT game_id, team_id FROM player_logs),
nop AS (
  SELECT c.league_id, c.season, c.season_type, count(*) AS sides_without_players
  FROM clean c WHERE NOT EXISTS (SELECT 1 FROM ps WHERE ps.game_id = c.game_id AND ps.team_id = c.team_id) GROUP BY ALL
),
ts AS (SELECT DISTINCT game_id, team_id FROM team_logs),
orph AS (
  SELECT p.league_id, p.season, p.season_type, count(*) AS orphan_player_rows
  FROM player_logs p WHERE NOT EXISTS (SELECT 1 FROM ts WHERE ts.game_id = p.game_id AND ts.team_id = p.team_id) GROUP BY ALL
)
SELECT b.league_id, b.season, b.season_type, b.landed_rows, b.landed_rows - dc.nd AS exact_repeats,
       s.clean_sides, s.corrected_sides, s.games,
       coalesce(g.paired_games, 0) AS paired_games, coalesce(g.one_sided_games, 0) AS one_sided_games,
       coalesce(n.sides_without_players, 0) AS sides_without_players, coalesce(o.orphan_player_rows, 0) AS orphan_player_rows
FROM base b
JOIN dcount dc USING (league_id, season, season_type)
JOIN sides s USING (league_id, season, season_type)
LEFT JOIN games_q g USING (league_id, season, season_type)
LEFT JOIN nop n USING (league_id, season, season_type)
LEFT JOIN orph o USING (league_id, season, season_type)
