-- Each missed store day with the next service within a week.
-- uses: classified_visits, counted_visits
WITH served AS (SELECT DISTINCT customer_code, visit_date FROM classified_visits WHERE is_done),
misses AS (
    SELECT customer_code, visit_date AS missed_date, count(*) AS missed
    FROM counted_visits ANTI JOIN served USING (customer_code, visit_date)
    WHERE customer_code <> 99999 GROUP BY customer_code, visit_date
)
SELECT m.customer_code, missed_date, missed, min(s.visit_date) AS recovered_on,
    (recovered_on - missed_date)::INTEGER AS wait_days
FROM misses m LEFT JOIN served s ON s.customer_code = m.customer_code AND s.visit_date - missed_date BETWEEN 1 AND 7
GROUP BY m.customer_code, missed_date, missed
