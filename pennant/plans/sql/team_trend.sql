-- Win percentage per team and season (first row), with the season's place.
WITH f AS (
    SELECT league, team, season, wpct FROM team_seasons
    QUALIFY row_number() OVER (PARTITION BY league, team, season ORDER BY row_id) = 1
)
SELECT league, team, season, wpct,
    CAST(row_number() OVER (PARTITION BY league, team ORDER BY season) AS INTEGER) AS season_ord
FROM f
