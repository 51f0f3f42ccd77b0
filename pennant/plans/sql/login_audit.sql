-- Per login attempt: id and password digest both match an account.
SELECT r.seq, r.user_id, coalesce(a.digest = sha256(r.password), false) AS success
FROM auth_requests r LEFT JOIN account_docs a ON r.user_id = a.user_id
WHERE r.action = 'login'
