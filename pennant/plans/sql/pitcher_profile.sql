-- Scaled profile of every qualified pitcher season (innings > 43), ERA, FIP and WHIP negated.
WITH q AS (SELECT * FROM pitcher_seasons WHERE innings > 43),
m AS (
    SELECT row_id, league, team, name, season, axis, metric,
           CASE WHEN (lower(CAST(v AS VARCHAR)) LIKE '%nan') THEN NULL ELSE v END AS v
    FROM (
        SELECT row_id, league, team, name, season, 1 AS axis, 'era' AS metric, 0.0 - era AS v FROM q
        UNION ALL SELECT row_id, league, team, name, season, 2, 'fip', 0.0 - fip FROM q
        UNION ALL SELECT row_id, league, team, name, season, 3, 'whip', 0.0 - whip FROM q
        UNION ALL SELECT row_id, league, team, name, season, 4, 'k_per_9', k_per_9 FROM q
        UNION ALL SELECT row_id, league, team, name, season, 5, 'bb_per_9', bb_per_9 FROM q
        UNION ALL SELECT row_id, league, team, name, season, 6, 'war', war FROM q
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
