-- The longest wait and the recent misses of each store.
-- uses: counted_visits
WITH service_days AS (
    SELECT customer_code, visit_date,
        visit_date - lag(visit_date) OVER (PARTITION BY customer_code ORDER BY visit_date) AS gap
    FROM counted_visits WHERE is_done GROUP BY customer_code, visit_date
), served AS (
    SELECT customer_code, count(*) AS day_count, max(visit_date) AS last_served, max(gap)::INTEGER AS longest_gap
    FROM service_days GROUP BY customer_code
)
SELECT customer_code, coalesce(day_count, 0) AS served_days, last_served, longest_gap,
    count(*) FILTER (NOT is_done AND (last_served IS NULL OR visit_date > last_served)) AS missed_since
FROM counted_visits LEFT JOIN served USING (customer_code)
WHERE customer_code <> 99999
GROUP BY ALL
