SELECT league_id, season, season_type, count(*) AS games, CAST(sum(home_win) AS BIGINT) AS home_wins,
       sum(home_win) / count(*) AS home_win_rate, avg(home_pts - away_pts) AS mean_margin
FROM games GROUP BY ALL
