SELECT season_type, count(*) AS "rows" FROM team_logs GROUP BY season_type
UNION ALL
SELECT NULL, count(*) FROM team_logs
