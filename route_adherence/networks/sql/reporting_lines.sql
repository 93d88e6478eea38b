-- Everyone's boss, top leader and depth.
-- uses: current_bosses, superiors
WITH tops AS (SELECT boss AS name FROM current_bosses EXCEPT SELECT person FROM current_bosses)
SELECT person, boss, max(name) AS top_leader, if(top_leader IS NULL, NULL, count(*))::INTEGER AS depth,
    top_leader IS NULL AS in_loop
FROM current_bosses JOIN superiors USING (person) LEFT JOIN tops ON name = superior
GROUP BY person, boss
UNION ALL
SELECT name, NULL, name, 0, false FROM tops
