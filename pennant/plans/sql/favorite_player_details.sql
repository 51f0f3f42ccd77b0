-- Each favourite player with roster name and position; stale entries keep nulls.
WITH f AS (
    SELECT user_id, CAST(i - 1 AS INTEGER) AS pos, my_player[i].team AS team, my_player[i].number AS number
    FROM account_docs, range(1, coalesce(len(my_player), 0) + 1) AS r(i)
)
SELECT f.user_id, f.pos, f.team, f.number,
    regexp_replace(p.name, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS name, p.position
FROM f LEFT JOIN players p ON f.team = p.team AND f.number = p.number
