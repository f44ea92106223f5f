SELECT game_id, league_id, season, season_type, game_date, team_id, team, opp_team, is_home, pts, pts_opp,
       pts - pts_opp AS margin,
       CASE WHEN pts > pts_opp THEN 1 WHEN pts < pts_opp THEN 0 END AS won,
       fg_pct, fg3_pct, ft_pct, reb, ast, tov, stl, blk, fga, fta, oreb
FROM tg
