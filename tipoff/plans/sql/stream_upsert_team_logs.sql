SELECT * EXCLUDE (is_h, is_a) FROM clean
WHERE game_date IS NOT NULL AND game_id IS NOT NULL AND season_type IN ('RS', 'PO')
  AND regexp_full_match(season, '[0-9]{4}-[0-9]{2}')
  AND CAST(substr(season, 6, 2) AS INTEGER) = (CAST(substr(season, 1, 4) AS INTEGER) + 1) % 100
