-- Roster players joined with their team's record; players of unknown teams are dropped.
SELECT p.team, p.number,
    regexp_replace(p.name, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS name,
    p.position, p.birth_date, p.height_weight, p.career, p.draft, p.debut_year, p.image_url,
    t.league, t.team_fullname, t.team_en, t.location, t.winning_year
FROM players p JOIN teams t ON p.team = t.team
