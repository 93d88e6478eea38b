-- Each person with everyone whom they reach by following bosses.
-- uses: current_bosses
WITH RECURSIVE reached(person, superior) AS (
    SELECT person, boss FROM current_bosses
    UNION
    SELECT r.person, b.boss FROM reached r JOIN current_bosses b ON b.person = r.superior
)
SELECT * FROM reached
