-- Favourite teams and players of every account as ordered rows.
SELECT user_id, 'team' AS kind, CAST(i - 1 AS INTEGER) AS pos, my_team[i] AS team, CAST(NULL AS VARCHAR) AS number
FROM account_docs, range(1, coalesce(len(my_team), 0) + 1) AS r(i)
UNION ALL
SELECT user_id, 'player', CAST(i - 1 AS INTEGER), my_player[i].team, my_player[i].number
FROM account_docs, range(1, coalesce(len(my_player), 0) + 1) AS r(i)
