, latest AS (SELECT league_id, max(season) AS season FROM clean GROUP BY ALL),
rec AS (
  SELECT c.league_id, c.team, count(*) FILTER (WHERE wl = 'W') AS wins, count(*) FILTER (WHERE wl = 'L') AS losses
  FROM clean c JOIN latest l USING (league_id, season) WHERE c.season_type = 'RS' GROUP BY ALL
)
SELECT f.request_id, h.wins AS home_wins, h.losses AS home_losses,
       CASE WHEN h.wins + h.losses > 0 THEN 100.0e0 * h.wins / (h.wins + h.losses) ELSE 50.0e0 END AS home_win_pct,
       a.wins AS away_wins, a.losses AS away_losses,
       CASE WHEN a.wins + a.losses > 0 THEN 100.0e0 * a.wins / (a.wins + a.losses) ELSE 50.0e0 END AS away_win_pct
FROM fixtures f
LEFT JOIN rec h ON h.league_id = f.league_id AND h.team = upper(trim(f.home_team))
LEFT JOIN rec a ON a.league_id = f.league_id AND a.team = upper(trim(f.away_team))
