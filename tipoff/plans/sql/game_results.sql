, parsed AS (
  SELECT game_id, team_id, wl,
         CASE WHEN contains(matchup, ' @ ') THEN 'away' WHEN contains(matchup, ' vs. ') THEN 'home' END AS style,
         coalesce(nullif(trim(split_part(matchup, CASE WHEN contains(matchup, ' @ ') THEN ' @ ' ELSE ' vs. ' END, 1)), ''), 'UNK') AS own,
         coalesce(nullif(trim(split_part(matchup, CASE WHEN contains(matchup, ' @ ') THEN ' @ ' ELSE ' vs. ' END, 2)), ''), 'UNK') AS other
  FROM clean
)
SELECT game_id, team_id,
       CASE style WHEN 'away' THEN other WHEN 'home' THEN own ELSE 'UNK' END AS home_code,
       CASE style WHEN 'away' THEN own WHEN 'home' THEN other ELSE 'UNK' END AS away_code,
       CASE WHEN style IS NULL THEN 'UNK' WHEN wl = 'W' THEN own ELSE other END AS winner_code
FROM parsed
