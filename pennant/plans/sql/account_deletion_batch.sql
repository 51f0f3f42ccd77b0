-- Per delete request: true for the first request of an existing account.
WITH d AS (SELECT seq, user_id FROM auth_requests WHERE action = 'delete'),
firsts AS (
    SELECT user_id, min(seq) AS first_seq FROM d
    WHERE user_id IN (SELECT user_id FROM account_docs) GROUP BY user_id
)
SELECT d.seq, d.user_id, coalesce(d.seq = f.first_seq, false) AS deleted
FROM d LEFT JOIN firsts f ON d.user_id = f.user_id
