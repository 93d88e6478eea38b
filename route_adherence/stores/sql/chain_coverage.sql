-- Routed, served and left-out stores per chain and month.
-- uses: counted_visits
WITH members AS (
    SELECT DISTINCT chain_code, customer_code FROM customers WHERE chain_code IS NOT NULL AND customer_code <> 99999
), visited AS (
    SELECT customer_code, month_start, bool_or(is_done) AS is_served FROM counted_visits GROUP BY ALL
), expected AS (
    SELECT *, unnest((SELECT list(DISTINCT month_start) FROM visited)) AS month_start FROM members
)
SELECT chain_code, month_start, count(*) AS store_count, count(is_served) AS routed,
    count(*) FILTER (is_served) AS served, count(*) FILTER (is_served IS NULL) AS left_out
FROM expected LEFT JOIN visited USING (customer_code, month_start)
GROUP BY chain_code, month_start
