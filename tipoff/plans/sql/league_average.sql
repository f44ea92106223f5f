SELECT league_id, avg(pts) AS league_avg_pts, count(pts) AS sides FROM tg GROUP BY ALL
