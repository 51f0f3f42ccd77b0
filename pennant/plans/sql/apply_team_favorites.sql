-- Favourite teams after all on/off commands, in insertion order.
-- An item is kept when its last effective command is an add (or it had no
-- command and was in the starting list); it sits at its first add after its
-- last removal, starting entries first in their list order.
WITH start AS (
    SELECT user_id, t AS team, min(pos) AS start_pos
    FROM (SELECT user_id, unnest(my_team) AS t, unnest(range(len(my_team))) AS pos FROM account_docs)
    GROUP BY user_id, t
),
cmd AS (
    SELECT DISTINCT seq, user_id, team, op FROM fav_commands
    WHERE number IS NULL AND op IN ('0', '1')
),
stats AS (
    SELECT user_id, team,
        max(seq) FILTER (WHERE op = '0') AS last_remove,
        max(seq) FILTER (WHERE op = '1') AS last_add
    FROM cmd GROUP BY user_id, team
),
first_after AS (
    SELECT c.user_id, c.team, min(c.seq) AS first_add
    FROM cmd c JOIN stats s ON c.user_id = s.user_id AND c.team = s.team
    WHERE c.op = '1' AND (s.last_remove IS NULL OR c.seq > s.last_remove)
    GROUP BY c.user_id, c.team
),
merged AS (
    SELECT coalesce(st.user_id, s.user_id) AS user_id, coalesce(st.team, s.team) AS team,
        st.start_pos, s.last_remove, s.last_add
    FROM start st FULL JOIN stats s ON st.user_id = s.user_id AND st.team = s.team
),
kept AS (
    SELECT m.user_id, m.team,
        CASE WHEN m.last_remove IS NULL AND m.start_pos IS NOT NULL THEN 0 ELSE 1 END AS phase,
        CASE WHEN m.last_remove IS NULL AND m.start_pos IS NOT NULL THEN m.start_pos ELSE f.first_add END AS place
    FROM merged m LEFT JOIN first_after f ON m.user_id = f.user_id AND m.team = f.team
    WHERE (m.last_remove IS NULL AND m.last_add IS NULL AND m.start_pos IS NOT NULL)
       OR (m.last_add IS NOT NULL AND (m.last_remove IS NULL OR m.last_add > m.last_remove))
),
lists AS (SELECT user_id, list(team ORDER BY phase, place) AS my_team FROM kept GROUP BY user_id)
SELECT a.user_id, coalesce(l.my_team, CAST([] AS VARCHAR[])) AS my_team
FROM account_docs a LEFT JOIN lists l ON a.user_id = l.user_id
