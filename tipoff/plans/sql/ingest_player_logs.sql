, typed AS (
  SELECT * REPLACE (
           CAST(coalesce(try_strptime(game_date, '%Y-%m-%d'), try_strptime(game_date, '%Y-%m-%dT%H:%M:%S'),
                         try_strptime(game_date, '%b %d, %Y')) AS DATE) AS game_date,
           CASE WHEN isnan(fg_pct) THEN NULL ELSE fg_pct END AS fg_pct,
           CASE WHEN isnan(fg3_pct) THEN NULL ELSE fg3_pct END AS fg3_pct,
           CASE WHEN isnan(ft_pct) THEN NULL ELSE ft_pct END AS ft_pct,
           CASE WHEN isnan(plus_minus) THEN NULL ELSE plus_minus END AS plus_minus)
  FROM player_logs
)
SELECT * FROM typed
WHERE game_date IS NOT NULL AND game_id IS NOT NULL AND player_id IS NOT NULL AND season_type IN ('RS', 'PO')
  AND regexp_full_match(season, '[0-9]{4}-[0-9]{2}')
  AND CAST(substr(season, 6, 2) AS INTEGER) = (CAST(substr(season, 1, 4) AS INTEGER) + 1) % 100
