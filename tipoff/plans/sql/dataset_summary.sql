, po AS (SELECT DISTINCT league_id, season, team FROM clean WHERE season_type = 'PO'),
g AS (
  SELECT g.*, CASE WHEN regexp_full_match(substr(g.season, 1, 4), '[0-9]{4}')
                   THEN printf('%d-%02d', CAST(substr(g.season, 1, 4) AS INTEGER) - 1, CAST(substr(g.season, 1, 4) AS INTEGER) % 100) END AS prev
  FROM games g
),
t AS (SELECT league_id, count(DISTINCT team) AS teams FROM (SELECT league_id, home_team AS team FROM games UNION ALL SELECT league_id, away_team FROM games) GROUP BY ALL)
SELECT g.league_id, count(*) AS games, any_value(t.teams) AS teams, max(g.season) AS latest_season,
       avg(CASE WHEN po.team IS NOT NULL THEN 1.0 ELSE 0.0 END) AS home_prev_playoffs
FROM g LEFT JOIN po ON po.league_id = g.league_id AND po.season = g.prev AND po.team = g.home_team
JOIN t ON t.league_id = g.league_id
GROUP BY g.league_id
