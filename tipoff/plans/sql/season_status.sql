, leagues AS (SELECT league_id FROM teams UNION SELECT league_id FROM fixtures),
o AS (SELECT league_id, count(*) FILTER (WHERE status IN ('LIVE', 'UPCOMING')) AS n FROM fixtures GROUP BY ALL)
SELECT l.league_id, CASE WHEN coalesce(o.n, 0) > 0 THEN 'IN-SEASON' ELSE 'OFF-SEASON' END AS status, CAST(coalesce(o.n, 0) AS BIGINT) AS open_requests
FROM leagues l LEFT JOIN o USING (league_id)
