, m AS (
  SELECT game_id, league_id, game_date, home_team, away_team,
         least(home_team, away_team) AS lo, greatest(home_team, away_team) AS hi,
         CASE WHEN (CASE WHEN home_win = 1 THEN home_team ELSE away_team END) = least(home_team, away_team) THEN 1 ELSE 0 END AS lo_won
  FROM games
),
w AS (
  SELECT *, count(*) OVER win AS meetings, coalesce(sum(lo_won) OVER win, 0) AS lo_wins
  FROM m
  WINDOW win AS (PARTITION BY league_id, lo, hi ORDER BY game_date, game_id ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
)
SELECT game_id,
       CASE WHEN meetings >= 3 THEN (CASE WHEN home_team = lo THEN lo_wins ELSE meetings - lo_wins END) / meetings ELSE 0.5e0 END AS h2h_home_win_rate,
       CAST(meetings AS INTEGER) AS meetings
FROM w
