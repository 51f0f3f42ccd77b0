-- Hex SHA-256 of each distinct signup's password.
WITH s AS (SELECT DISTINCT ON (seq) * FROM signups ORDER BY seq)
SELECT seq, user_id, CASE WHEN password IS NULL THEN NULL ELSE sha256(password) END AS digest FROM s
