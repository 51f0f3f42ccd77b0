-- The lowest-row_id pitcher row per (league, team, name, season).
SELECT row_id, name, season, innings, era, fip, whip, k_per_9, bb_per_9, war, team, league
FROM pitcher_seasons
QUALIFY row_number() OVER (PARTITION BY league, team, name, season ORDER BY row_id) = 1
