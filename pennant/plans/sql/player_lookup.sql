-- Every roster player with the name stripped of Unicode white space at both ends.
SELECT team, number,
    regexp_replace(name, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS name,
    birth_date, position, height_weight, career, signing_bonus, salary, draft, debut_year, image_url
FROM players
