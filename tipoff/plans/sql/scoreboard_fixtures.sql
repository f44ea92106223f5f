, ok AS (
  SELECT * FROM scoreboards
  WHERE json_valid(doc) AND json_type(doc, '$.scoreboard.games') = 'ARRAY'
),
latest AS (
  SELECT league_id, board_date, arg_max(doc, (fetched_at, scoreboard_id)) AS doc FROM ok GROUP BY ALL
),
g AS (
  SELECT league_id, board_date, unnest(range(CAST(json_array_length(doc, '$.scoreboard.games') AS BIGINT))) AS i, doc FROM latest
),
e AS (
  SELECT league_id, board_date, i, json_extract(doc, '$.scoreboard.games[' || i || ']') AS x FROM g WHERE i < 10
),
codes AS (SELECT league_id, team_id, min(team) AS team FROM teams GROUP BY ALL)
SELECT e.league_id, e.board_date AS game_date, CAST(e.i + 1 AS INTEGER) AS position,
       json_extract_string(e.x, '$.gameId') AS game_id,
       coalesce(h.team, 'UNK') AS home_team, coalesce(a.team, 'UNK') AS away_team, 'LIVE' AS status
FROM e
LEFT JOIN codes h ON h.league_id = e.league_id AND h.team_id = CAST(json_extract(e.x, '$.homeTeam.teamId') AS BIGINT)
LEFT JOIN codes a ON a.league_id = e.league_id AND a.team_id = CAST(json_extract(e.x, '$.awayTeam.teamId') AS BIGINT)
