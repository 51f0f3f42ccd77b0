-- Every team's page record with its season win-percentage trend.
WITH f AS (
    SELECT league, team, season, wpct FROM team_seasons
    QUALIFY row_number() OVER (PARTITION BY league, team, season ORDER BY row_id) = 1
),
tr AS (
    SELECT league, team, list({'season': season, 'wpct': wpct} ORDER BY season) AS trend
    FROM f GROUP BY league, team
)
SELECT t.team, t.league, t.team_fullname, t.team_en, t.start_year,
    CASE WHEN regexp_replace(t.location, '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{3164}]', '', 'g') = ''
         THEN NULL ELSE t.location END AS location,
    t.winning_year, t.detail, coalesce(t.color, 'gray') AS color,
    coalesce(tr.trend, CAST([] AS STRUCT(season INTEGER, wpct DOUBLE)[])) AS trend
FROM teams t LEFT JOIN tr ON t.league = tr.league AND t.team = tr.team
