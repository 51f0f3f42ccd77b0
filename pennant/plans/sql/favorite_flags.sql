-- Whether each viewed (user, team, number) is among the user's favourites.
WITH v AS (SELECT DISTINCT user_id, team, number FROM fav_commands)
SELECT v.user_id, v.team, v.number,
    coalesce(CASE WHEN v.number IS NULL THEN list_contains(a.my_team, v.team)
                  ELSE list_contains(a.my_player, {'team': v.team, 'number': v.number}) END, false)
        AS is_favorite
FROM v LEFT JOIN account_docs a ON v.user_id = a.user_id
