-- English name and chart colour of each team-season's team; gray by default.
SELECT s.row_id, s.league, s.team, s.season, t.team_en, coalesce(t.color, 'gray') AS color
FROM team_seasons s LEFT JOIN teams t ON s.team = t.team
