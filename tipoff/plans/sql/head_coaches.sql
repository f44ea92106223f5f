SELECT league_id, season, team_id,
       coalesce(arg_min(trim(coalesce(first_name, '') || ' ' || coalesce(last_name, '')), ordinal) FILTER (WHERE coach_type = 'Head Coach'), 'N/A') AS coach
FROM coaches GROUP BY ALL
