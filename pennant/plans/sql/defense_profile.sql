-- Scaled fielding profile; the primary (first) row's position picks the axes.
WITH m AS (
    SELECT row_id, league, team, name, season, position, metric,
           CASE WHEN (lower(CAST(v AS VARCHAR)) LIKE '%nan') THEN NULL ELSE v END AS v
    FROM (
        SELECT row_id, league, team, name, season, position, 'games' AS metric, CAST(games AS DOUBLE) AS v FROM fielder_seasons
        UNION ALL SELECT row_id, league, team, name, season, position, 'innings', innings FROM fielder_seasons
        UNION ALL SELECT row_id, league, team, name, season, position, 'putouts', CAST(putouts AS DOUBLE) FROM fielder_seasons
        UNION ALL SELECT row_id, league, team, name, season, position, 'assists', CAST(assists AS DOUBLE) FROM fielder_seasons
        UNION ALL SELECT row_id, league, team, name, season, position, 'errors', CAST(errors AS DOUBLE) FROM fielder_seasons
        UNION ALL SELECT row_id, league, team, name, season, position, 'fpct', fpct FROM fielder_seasons
        UNION ALL SELECT row_id, league, team, name, season, position, 'cs_rate', cs_rate FROM fielder_seasons
        UNION ALL SELECT row_id, league, team, name, season, position, 'passed_balls', passed_balls FROM fielder_seasons
        UNION ALL SELECT row_id, league, team, name, season, position, 'of_assists', of_assists FROM fielder_seasons
    )
),
b AS (SELECT league, metric, min(v) AS lo, max(v) AS hi FROM m GROUP BY league, metric),
p AS (
    SELECT row_id, league, team, name, season, position FROM fielder_seasons
    QUALIFY row_number() OVER (PARTITION BY league, team, name, season ORDER BY row_id) = 1
),
axes AS (
    SELECT * FROM (VALUES
        (1, 'games', NULL), (2, 'innings', NULL), (3, 'putouts', NULL), (4, 'assists', NULL),
        (5, 'errors', NULL), (6, 'fpct', NULL), (7, 'cs_rate', 'C'), (8, 'passed_balls', 'C'),
        (7, 'of_assists', 'LF'), (7, 'of_assists', 'CF'), (7, 'of_assists', 'RF')
    ) AS t(axis, metric, only_position)
)
SELECT p.league, p.team, p.name, p.season, p.position, a.axis, a.metric,
       CASE WHEN m.v IS NULL THEN NULL WHEN b.hi = b.lo THEN 0.0
            ELSE (m.v - b.lo) / (b.hi - b.lo) END AS value
FROM p
JOIN axes a ON a.only_position IS NULL OR a.only_position = p.position
JOIN m ON m.row_id = p.row_id AND m.metric = a.metric
JOIN b ON b.league = p.league AND b.metric = a.metric
