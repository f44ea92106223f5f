, seen AS (SELECT league_id, team, arg_max(team_id, (ingested_at, game_id)) AS log_team_id FROM team_logs GROUP BY ALL),
listed AS (SELECT * FROM teams)
SELECT coalesce(l.league_id, s.league_id) AS league_id, coalesce(l.team, s.team) AS team,
       CASE WHEN l.team IS NOT NULL THEN l.team_id ELSE s.log_team_id END AS team_id,
       CASE WHEN l.team IS NOT NULL THEN l.name ELSE s.team END AS name,
       l.nickname,
       coalesce(l.conference, 'Unk') AS conference, coalesce(l.division, 'Unk') AS division,
       l.team IS NOT NULL AS in_dimension
FROM listed l FULL OUTER JOIN seen s ON l.league_id = s.league_id AND l.team = s.team
