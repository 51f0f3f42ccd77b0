WITH numbered AS (
    SELECT 'team_seasons' AS source, row_id, league, team,
           row_number() OVER (PARTITION BY season, team, league, games, wins, losses, draws, avg, wpct, ops, sv, era, whip, runs, runs_allowed, hr, sb, errors ORDER BY row_id) AS copy,
           row_number() OVER (PARTITION BY league, team, season ORDER BY row_id) AS holder
    FROM team_seasons
    UNION ALL
    SELECT 'pitcher_seasons' AS source, row_id, league, team,
           row_number() OVER (PARTITION BY name, season, innings, era, fip, whip, k_per_9, bb_per_9, war, team, league ORDER BY row_id) AS copy,
           row_number() OVER (PARTITION BY league, team, season, name ORDER BY row_id) AS holder
    FROM pitcher_seasons
    UNION ALL
    SELECT 'hitter_seasons' AS source, row_id, league, team,
           row_number() OVER (PARTITION BY name, CASE WHEN season < 100 THEN season + 2000 ELSE season END, team, pa, avg, obp, slg, ops, hr, bb_rate, so_rate, gidp_rate, war, league ORDER BY row_id) AS copy,
           row_number() OVER (PARTITION BY league, team, CASE WHEN season < 100 THEN season + 2000 ELSE season END, name ORDER BY row_id) AS holder
    FROM hitter_seasons
    UNION ALL
    SELECT 'fielder_seasons' AS source, row_id, league, team,
           row_number() OVER (PARTITION BY name, season, position, games, innings, putouts, assists, errors, fpct, cs_rate, passed_balls, of_assists, team, league ORDER BY row_id) AS copy,
           row_number() OVER (PARTITION BY league, team, season, name, position ORDER BY row_id) AS holder
    FROM fielder_seasons
)
SELECT source, row_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM teams t WHERE t.league = n.league AND t.team = n.team) THEN 'unknown_team'
            WHEN copy > 1 THEN 'repeat'
            WHEN holder > 1 THEN 'clash' END AS problem
FROM numbered n
