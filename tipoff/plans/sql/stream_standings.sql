SELECT league_id, season, team, count(*) FILTER (WHERE wl = 'W') AS wins, count(*) FILTER (WHERE wl = 'L') AS losses,
       CASE WHEN count(*) FILTER (WHERE wl IN ('W', 'L')) > 0
            THEN count(*) FILTER (WHERE wl = 'W') / count(*) FILTER (WHERE wl IN ('W', 'L')) ELSE 0.0 END AS win_pct
FROM clean WHERE season_type = 'RS' GROUP BY ALL
