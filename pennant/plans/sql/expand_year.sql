-- Two-digit hitter seasons expanded to four digits.
SELECT row_id, name, CASE WHEN season < 100 THEN season + 2000 ELSE season END AS season, team, league
FROM hitter_seasons
