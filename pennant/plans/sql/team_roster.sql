-- Every team's roster in jersey-number order with each player's place.
SELECT team,
    CAST(row_number() OVER (PARTITION BY team ORDER BY TRY_CAST(number AS INTEGER) ASC NULLS LAST, number) AS INTEGER) AS roster_pos,
    number,
    regexp_replace(name, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS name,
    position
FROM players
