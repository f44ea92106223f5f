SELECT league_id, least(home_team, away_team) AS team_a, greatest(home_team, away_team) AS team_b, count(*) AS games,
       count(*) FILTER (WHERE (CASE WHEN home_win = 1 THEN home_team ELSE away_team END) = least(home_team, away_team)) AS a_wins,
       count(*) FILTER (WHERE (CASE WHEN home_win = 1 THEN home_team ELSE away_team END) = greatest(home_team, away_team)) AS b_wins,
       max(game_date) AS last_meeting
FROM games GROUP BY ALL
