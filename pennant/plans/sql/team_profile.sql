-- Scaled team axes beside the league's season average, one row per metric.
WITH m AS (
    SELECT row_id, league, team, season, axis, metric,
           CASE WHEN (lower(CAST(v AS VARCHAR)) LIKE '%nan') THEN NULL ELSE v END AS v
    FROM (
        SELECT row_id, league, team, season, 1 AS axis, 'avg' AS metric, avg AS v FROM team_seasons
        UNION ALL SELECT row_id, league, team, season, 2, 'wpct', wpct FROM team_seasons
        UNION ALL SELECT row_id, league, team, season, 3, 'ops', ops FROM team_seasons
        UNION ALL SELECT row_id, league, team, season, 4, 'sv', CAST(sv AS DOUBLE) FROM team_seasons
        UNION ALL SELECT row_id, league, team, season, 5, 'inv_era',
            CASE WHEN era = 0 OR (lower(CAST(era AS VARCHAR)) LIKE '%nan') THEN NULL ELSE 1.0 / era END FROM team_seasons
        UNION ALL SELECT row_id, league, team, season, 6, 'inv_whip',
            CASE WHEN whip = 0 OR (lower(CAST(whip AS VARCHAR)) LIKE '%nan') THEN NULL ELSE 1.0 / whip END FROM team_seasons
    )
),
b AS (SELECT league, metric, min(v) AS lo, max(v) AS hi FROM m GROUP BY league, metric),
s AS (SELECT league, season, metric, avg(v) AS mv FROM m GROUP BY league, season, metric),
f AS (
    SELECT * FROM m
    QUALIFY row_number() OVER (PARTITION BY league, team, season, metric ORDER BY row_id) = 1
)
SELECT f.league, f.team, f.season, f.axis, f.metric,
       CASE WHEN f.v IS NULL THEN NULL WHEN b.hi = b.lo THEN 0.0
            ELSE (f.v - b.lo) / (b.hi - b.lo) END AS value,
       CASE WHEN s.mv IS NULL THEN NULL WHEN b.hi = b.lo THEN 0.0
            ELSE (s.mv - b.lo) / (b.hi - b.lo) END AS league_value
FROM f
JOIN b ON f.league = b.league AND f.metric = b.metric
JOIN s ON f.league = s.league AND f.season = s.season AND f.metric = s.metric
