, rec AS (
  SELECT league_id, season, team, count(*) FILTER (WHERE wl = 'W') AS wins, count(*) AS games
  FROM clean WHERE season_type = 'RS' GROUP BY ALL
)
SELECT r.league_id, r.season, r.team, r.wins, r.games, r.wins / greatest(r.games, 1) AS win_pct,
       coalesce(t.division, 'Unk') AS division
FROM rec r LEFT JOIN teams t ON t.league_id = r.league_id AND t.team = r.team
