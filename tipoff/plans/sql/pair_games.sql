SELECT game_id, league_id, season, season_type, game_date, home_team_id, home_team, away_team_id, away_team,
       home_pts, away_pts, home_win, home_pts - away_pts AS margin
FROM games
