-- Scaled profile of every hitter season: seasons expanded, double-play rate negated.
WITH h AS (
    SELECT *, CASE WHEN season < 100 THEN season + 2000 ELSE season END AS year FROM hitter_seasons
),
m AS (
    SELECT row_id, league, team, name, year AS season, axis, metric,
           CASE WHEN (lower(CAST(v AS VARCHAR)) LIKE '%nan') THEN NULL ELSE v END AS v
    FROM (
        SELECT row_id, league, team, name, year, 1 AS axis, 'pa' AS metric, CAST(pa AS DOUBLE) AS v FROM h
        UNION ALL SELECT row_id, league, team, name, year, 2, 'avg', avg FROM h
        UNION ALL SELECT row_id, league, team, name, year, 3, 'obp', obp FROM h
        UNION ALL SELECT row_id, league, team, name, year, 4, 'slg', slg FROM h
        UNION ALL SELECT row_id, league, team, name, year, 5, 'ops', ops FROM h
        UNION ALL SELECT row_id, league, team, name, year, 6, 'hr', CAST(hr AS DOUBLE) FROM h
        UNION ALL SELECT row_id, league, team, name, year, 7, 'bb_rate', bb_rate FROM h
        UNION ALL SELECT row_id, league, team, name, year, 8, 'so_rate', so_rate FROM h
        UNION ALL SELECT row_id, league, team, name, year, 9, 'gidp_rate', 0.0 - gidp_rate FROM h
        UNION ALL SELECT row_id, league, team, name, year, 10, 'war', war FROM h
    )
),
b AS (SELECT league, metric, min(v) AS lo, max(v) AS hi FROM m GROUP BY league, metric),
f AS (
    SELECT * FROM m
    QUALIFY row_number() OVER (PARTITION BY league, team, name, season, metric ORDER BY row_id) = 1
)
SELECT f.league, f.team, f.name, f.season, f.axis, f.metric,
       CASE WHEN f.v IS NULL THEN NULL WHEN b.hi = b.lo THEN 0.0
            ELSE (f.v - b.lo) / (b.hi - b.lo) END AS value
FROM f JOIN b ON f.league = b.league AND f.metric = b.metric
