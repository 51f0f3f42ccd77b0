-- ERA, FIP and WHIP negated as 0 - x; NaN gives null.
SELECT row_id, name, season, innings,
    CASE WHEN (lower(CAST(era AS VARCHAR)) LIKE '%nan') THEN NULL ELSE 0.0 - era END AS era,
    CASE WHEN (lower(CAST(fip AS VARCHAR)) LIKE '%nan') THEN NULL ELSE 0.0 - fip END AS fip,
    CASE WHEN (lower(CAST(whip AS VARCHAR)) LIKE '%nan') THEN NULL ELSE 0.0 - whip END AS whip,
    k_per_9, bb_per_9, war, team, league
FROM pitcher_seasons
