, won AS (
  SELECT league_id, season, game_id, game_date, least(home_team, away_team) AS a, greatest(home_team, away_team) AS b,
         CASE WHEN home_win = 1 THEN home_team ELSE away_team END AS w
  FROM games WHERE season_type = 'PO'
),
series AS (
  SELECT league_id, season, a, b, count(*) FILTER (WHERE w = a) AS aw, count(*) FILTER (WHERE w = b) AS bw,
         last(w ORDER BY game_date, game_id) AS lw, min(game_date) AS first_date, max(game_date) AS last_date
  FROM won GROUP BY ALL
),
named AS (
  SELECT *, CASE WHEN aw > bw OR (aw = bw AND lw = a) THEN a ELSE b END AS winner FROM series
)
SELECT league_id, season,
       1 + (SELECT count(*) FROM series o WHERE o.league_id = n.league_id AND o.season = n.season
            AND n.winner IN (o.a, o.b) AND o.first_date < n.first_date) AS round,
       winner, CASE WHEN winner = a THEN b ELSE a END AS loser,
       greatest(aw, bw) AS winner_wins, least(aw, bw) AS loser_wins, first_date, last_date
FROM named n
