-- The pairs of collaborators with two or more regular stops in common.
-- uses: regular_stops
SELECT a.person AS collaborator_a, b.person AS collaborator_b, count(*) AS shared,
    shared / (a.route_size + b.route_size - shared) AS similarity
FROM regular_stops a JOIN regular_stops b ON a.customer_code = b.customer_code AND a.person < b.person
GROUP BY a.person, b.person, a.route_size, b.route_size
HAVING shared >= 2
