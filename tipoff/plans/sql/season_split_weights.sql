SELECT game_id, season, CASE WHEN season IN ('2024-25', '2025-26') THEN 'test' ELSE 'train' END AS split,
       CASE WHEN regexp_full_match(substr(season, 1, 4), '[0-9]{4}') THEN pow(0.93e0, 2025 - CAST(substr(season, 1, 4) AS INTEGER)) ELSE 1.0e0 END AS weight
FROM games
