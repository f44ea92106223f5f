, p AS (
  SELECT game_id, team_id, pts, pts_opp,
         CASE WHEN fga IS NOT NULL AND oreb IS NOT NULL AND tov IS NOT NULL AND fta IS NOT NULL
              THEN greatest(fga - oreb + tov + 0.44e0 * fta, 55.0e0) END AS possessions
  FROM tg
)
SELECT game_id, team_id, possessions, 100.0e0 * pts / possessions AS pts_per100, 100.0e0 * pts_opp / possessions AS pts_opp_per100
FROM p
