-- Number of favourite teams and players per account.
SELECT user_id, CAST(coalesce(len(my_team), 0) AS INTEGER) AS team_count,
       CAST(coalesce(len(my_player), 0) AS INTEGER) AS player_count
FROM account_docs
