, rec AS (
  SELECT r.league_id, r.season, r.team, r.wins / greatest(r.games, 1) AS win_pct, coalesce(t.division, 'Unk') AS division
  FROM (SELECT league_id, season, team, count(*) FILTER (WHERE wl = 'W') AS wins, count(*) AS games
        FROM clean WHERE season_type = 'RS' GROUP BY ALL) r
  LEFT JOIN teams t ON t.league_id = r.league_id AND t.team = r.team
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY league_id, season, division ORDER BY win_pct DESC, team) AS k FROM rec
)
SELECT league_id, season, division, team, win_pct FROM ranked WHERE k = 1
