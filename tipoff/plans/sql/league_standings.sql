, latest AS (SELECT league_id, max(season) AS season FROM clean GROUP BY ALL),
rs AS (SELECT c.* FROM clean c JOIN latest l USING (league_id, season) WHERE c.season_type = 'RS'),
rec AS (
  SELECT league_id, team, max(season) AS season,
         count(*) FILTER (WHERE wl = 'W') AS wins, count(*) FILTER (WHERE wl = 'L') AS losses,
         arg_max(team_id, (game_date, game_id)) AS team_id
  FROM rs GROUP BY ALL
),
decided AS (
  SELECT league_id, team, wl,
         row_number() OVER (PARTITION BY league_id, team ORDER BY game_date DESC, game_id DESC) AS k
  FROM rs WHERE wl IN ('W', 'L')
),
firstwl AS (SELECT league_id, team, wl FROM decided WHERE k = 1),
streak AS (
  SELECT d.league_id, d.team, f.wl || CAST(coalesce(min(d.k) FILTER (WHERE d.wl <> f.wl), max(d.k) + 1) - 1 AS VARCHAR) AS current_streak
  FROM decided d JOIN firstwl f USING (league_id, team) GROUP BY d.league_id, d.team, f.wl
)
SELECT r.league_id, r.season, r.team, r.team_id, t.name AS team_name, t.city AS team_city, t.conference,
       r.wins, r.losses, CASE WHEN r.wins + r.losses > 0 THEN r.wins / (r.wins + r.losses) ELSE 0.0 END AS win_pct,
       s.current_streak
FROM rec r LEFT JOIN streak s USING (league_id, team) LEFT JOIN teams t ON t.team_id = r.team_id
