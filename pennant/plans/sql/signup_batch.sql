-- Outcome of each distinct signup: its failing rule, created or duplicate.
WITH s AS (SELECT DISTINCT ON (seq) * FROM signups ORDER BY seq),
r AS (
    SELECT seq, user_id, password,
        CASE WHEN user_id IS NULL OR user_id = '' OR password IS NULL OR password = ''
                  OR confirmation IS NULL OR confirmation = '' THEN 'empty'
             WHEN length(password) < 6 THEN 'short'
             WHEN password <> confirmation THEN 'mismatch'
        END AS rule
    FROM s
),
created AS (
    SELECT DISTINCT ON (user_id) seq FROM r
    WHERE rule IS NULL AND user_id NOT IN (SELECT user_id FROM account_docs)
    ORDER BY user_id, seq
)
SELECT seq, user_id,
    coalesce(rule, CASE WHEN seq IN (SELECT seq FROM created) THEN 'created' ELSE 'duplicate' END) AS result
FROM r
