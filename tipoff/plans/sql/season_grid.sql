, grid AS (
  SELECT printf('%d-%02d', y, (y + 1) % 100) AS season, t AS season_type, CAST(y AS INTEGER) AS start_year
  FROM range(2000, 2026) r(y), (VALUES ('RS'), ('PO')) v(t)
),
landed AS (SELECT season, season_type, count(*) AS n FROM team_logs GROUP BY ALL)
SELECT g.season, g.season_type, g.start_year, coalesce(l.n, 0) AS landed_rows
FROM grid g LEFT JOIN landed l USING (season, season_type)
