SELECT league_id, season, team, count(DISTINCT game_id) AS playoff_games,
       least(count(DISTINCT game_id) / 28.0e0, 1.0e0) AS depth
FROM clean WHERE season_type = 'PO' GROUP BY ALL
