-- First failing form rule of each distinct signup.
WITH s AS (SELECT DISTINCT ON (seq) * FROM signups ORDER BY seq)
SELECT seq, user_id,
    CASE WHEN user_id IS NULL OR user_id = '' OR password IS NULL OR password = ''
              OR confirmation IS NULL OR confirmation = '' THEN 'empty'
         WHEN length(password) < 6 THEN 'short'
         WHEN password <> confirmation THEN 'mismatch'
    END AS rule
FROM s
