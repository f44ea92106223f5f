, req AS (
  SELECT request_id, league_id, upper(trim(home_team)) AS home_team, upper(trim(away_team)) AS away_team,
         CASE WHEN regexp_full_match(game_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(game_date, '%Y-%m-%d') AS DATE) END AS d,
         requested_at
  FROM fixtures
),
known AS (SELECT DISTINCT league_id, team FROM team_logs)
SELECT r.request_id, r.league_id, r.home_team, r.away_team,
       coalesce(r.d, CAST(r.requested_at AS DATE)) AS game_date, r.d IS NULL AS date_defaulted,
       (h.team IS NOT NULL AND a.team IS NOT NULL) AS accepted,
       CASE WHEN h.team IS NULL THEN 'unknown home team' WHEN a.team IS NULL THEN 'unknown away team' END AS reason
FROM req r
LEFT JOIN known h ON h.league_id = r.league_id AND h.team = r.home_team
LEFT JOIN known a ON a.league_id = r.league_id AND a.team = r.away_team
