, latest AS (SELECT league_id, max(season) AS season FROM clean GROUP BY ALL),
rs AS (SELECT c.* FROM clean c JOIN latest l USING (league_id, season) WHERE c.season_type = 'RS'),
rec AS (
  SELECT league_id, team, count(*) FILTER (WHERE wl = 'W') AS wins, count(*) FILTER (WHERE wl = 'L') AS losses,
         arg_max(team_id, (game_date, game_id)) AS team_id
  FROM rs GROUP BY ALL
),
x AS (
  SELECT r.league_id, coalesce(t.conference, 'Unk') AS conference, r.team,
         CASE WHEN r.wins + r.losses > 0 THEN r.wins / (r.wins + r.losses) ELSE 0.0 END AS win_pct
  FROM rec r LEFT JOIN teams t ON t.team_id = r.team_id
)
SELECT league_id, conference, team, win_pct,
       CAST(row_number() OVER (PARTITION BY league_id, conference ORDER BY win_pct DESC, team) AS INTEGER) AS rank
FROM x
