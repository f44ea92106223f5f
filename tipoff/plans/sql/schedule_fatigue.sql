SELECT game_id, team_id, team,
       CAST((SELECT count(*) FROM tg t2 WHERE t2.league_id = t.league_id AND t2.team = t.team
              AND t.game_date - t2.game_date BETWEEN 1 AND 7) AS INTEGER) AS games_7d,
       CASE WHEN t.game_date - lag(t.game_date) OVER (PARTITION BY league_id, team ORDER BY game_date, game_id) = 1 THEN 1 ELSE 0 END AS is_back_to_back,
       CAST(least(coalesce(t.game_date - lag(t.game_date) OVER (PARTITION BY league_id, team, season ORDER BY game_date, game_id) - 1, 3), 10) AS INTEGER) AS rest_days
FROM tg t
