-- Six chart metrics of every team-season as (axis, metric, value) rows, values as stored.
SELECT row_id, league, team, season, 1 AS axis, 'avg' AS metric, avg AS value FROM team_seasons
UNION ALL SELECT row_id, league, team, season, 2, 'wpct', wpct FROM team_seasons
UNION ALL SELECT row_id, league, team, season, 3, 'ops', ops FROM team_seasons
UNION ALL SELECT row_id, league, team, season, 4, 'sv', CAST(sv AS DOUBLE) FROM team_seasons
UNION ALL SELECT row_id, league, team, season, 5, 'era', era FROM team_seasons
UNION ALL SELECT row_id, league, team, season, 6, 'whip', whip FROM team_seasons
