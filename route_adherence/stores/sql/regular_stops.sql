-- The stores to which a collaborator was sent on four or more dates.
-- uses: counted_visits
SELECT person, customer_code, count(*) OVER (PARTITION BY person) AS route_size
FROM counted_visits
WHERE person IS NOT NULL AND customer_code <> 99999
GROUP BY person, customer_code
HAVING count(DISTINCT visit_date) >= 4
