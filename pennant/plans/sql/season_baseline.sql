-- League average per season on the six scaled team axes.
WITH m AS (
    SELECT league, season, axis, metric, CASE WHEN (lower(CAST(v AS VARCHAR)) LIKE '%nan') THEN NULL ELSE v END AS v
    FROM (
        SELECT league, season, 1 AS axis, 'avg' AS metric, avg AS v FROM team_seasons
        UNION ALL SELECT league, season, 2, 'wpct', wpct FROM team_seasons
        UNION ALL SELECT league, season, 3, 'ops', ops FROM team_seasons
        UNION ALL SELECT league, season, 4, 'sv', CAST(sv AS DOUBLE) FROM team_seasons
        UNION ALL SELECT league, season, 5, 'inv_era',
            CASE WHEN era = 0 OR (lower(CAST(era AS VARCHAR)) LIKE '%nan') THEN NULL ELSE 1.0 / era END FROM team_seasons
        UNION ALL SELECT league, season, 6, 'inv_whip',
            CASE WHEN whip = 0 OR (lower(CAST(whip AS VARCHAR)) LIKE '%nan') THEN NULL ELSE 1.0 / whip END FROM team_seasons
    )
),
b AS (SELECT league, metric, min(v) AS lo, max(v) AS hi FROM m GROUP BY league, metric),
s AS (SELECT league, season, axis, metric, avg(v) AS mv FROM m GROUP BY league, season, axis, metric)
SELECT s.league, s.season, s.axis, s.metric,
       CASE WHEN s.mv IS NULL THEN NULL WHEN b.hi = b.lo THEN 0.0
            ELSE (s.mv - b.lo) / (b.hi - b.lo) END AS league_value
FROM s JOIN b ON s.league = b.league AND s.metric = b.metric
