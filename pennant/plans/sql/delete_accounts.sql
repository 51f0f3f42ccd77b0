-- Next snapshot without the accounts that have a delete request.
SELECT * FROM account_docs
WHERE user_id NOT IN (SELECT user_id FROM auth_requests WHERE action = 'delete')
