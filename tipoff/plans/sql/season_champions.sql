, po AS (SELECT * FROM clean WHERE season_type = 'PO'),
last AS (SELECT league_id, season, max(game_date) AS final_date FROM po GROUP BY ALL),
w AS (
  SELECT po.league_id, po.season, po.team_id, po.team, l.final_date,
         row_number() OVER (PARTITION BY po.league_id, po.season ORDER BY po.game_id, po.team_id) AS r
  FROM po JOIN last l ON po.league_id = l.league_id AND po.season = l.season AND po.game_date = l.final_date
  WHERE po.wl = 'W'
)
SELECT league_id, season, team_id, team, final_date FROM w WHERE r = 1
