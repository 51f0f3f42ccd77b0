-- Favourite players after all on/off commands, in insertion order; items are
-- (team, number) pairs compared as text.
WITH start AS (
    SELECT user_id, p.team AS team, p.number AS number, min(pos) AS start_pos
    FROM (SELECT user_id, unnest(my_player) AS p, unnest(range(len(my_player))) AS pos FROM account_docs)
    GROUP BY user_id, p.team, p.number
),
cmd AS (
    SELECT DISTINCT seq, user_id, team, number, op FROM fav_commands
    WHERE number IS NOT NULL AND op IN ('0', '1')
),
stats AS (
    SELECT user_id, team, number,
        max(seq) FILTER (WHERE op = '0') AS last_remove,
        max(seq) FILTER (WHERE op = '1') AS last_add
    FROM cmd GROUP BY user_id, team, number
),
first_after AS (
    SELECT c.user_id, c.team, c.number, min(c.seq) AS first_add
    FROM cmd c JOIN stats s ON c.user_id = s.user_id AND c.team = s.team AND c.number = s.number
    WHERE c.op = '1' AND (s.last_remove IS NULL OR c.seq > s.last_remove)
    GROUP BY c.user_id, c.team, c.number
),
merged AS (
    SELECT coalesce(st.user_id, s.user_id) AS user_id, coalesce(st.team, s.team) AS team,
        coalesce(st.number, s.number) AS number, st.start_pos, s.last_remove, s.last_add
    FROM start st FULL JOIN stats s
        ON st.user_id = s.user_id AND st.team = s.team AND st.number = s.number
),
kept AS (
    SELECT m.user_id, m.team, m.number,
        CASE WHEN m.last_remove IS NULL AND m.start_pos IS NOT NULL THEN 0 ELSE 1 END AS phase,
        CASE WHEN m.last_remove IS NULL AND m.start_pos IS NOT NULL THEN m.start_pos ELSE f.first_add END AS place
    FROM merged m LEFT JOIN first_after f
        ON m.user_id = f.user_id AND m.team = f.team AND m.number = f.number
    WHERE (m.last_remove IS NULL AND m.last_add IS NULL AND m.start_pos IS NOT NULL)
       OR (m.last_add IS NOT NULL AND (m.last_remove IS NULL OR m.last_add > m.last_remove))
),
lists AS (
    SELECT user_id, list({'team': team, 'number': number} ORDER BY phase, place) AS my_player
    FROM kept GROUP BY user_id
)
SELECT a.user_id, coalesce(l.my_player, CAST([] AS STRUCT(team VARCHAR, number VARCHAR)[])) AS my_player
FROM account_docs a LEFT JOIN lists l ON a.user_id = l.user_id
