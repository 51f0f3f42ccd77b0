-- Next account snapshot: every account plus the first valid signup of each new id.
WITH s AS (SELECT DISTINCT ON (seq) * FROM signups ORDER BY seq),
valid AS (
    SELECT * FROM s
    WHERE user_id IS NOT NULL AND user_id <> '' AND password IS NOT NULL AND password <> ''
      AND confirmation IS NOT NULL AND confirmation <> '' AND length(password) >= 6
      AND password = confirmation
),
first AS (SELECT DISTINCT ON (user_id) * FROM valid ORDER BY user_id, seq)
SELECT user_id, digest, my_team, my_player FROM account_docs
UNION ALL
SELECT f.user_id, sha256(f.password), CAST([] AS VARCHAR[]),
       CAST([] AS STRUCT(team VARCHAR, number VARCHAR)[])
FROM first f WHERE f.user_id NOT IN (SELECT user_id FROM account_docs)
