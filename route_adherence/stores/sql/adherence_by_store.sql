-- Monthly adherence per store.
-- uses: counted_visits
SELECT customer_code, month_start, count(*) FILTER (is_done) AS done, count(visit_id) AS planned,
    (done / nullif(planned, 0) * 100)::DECIMAL(10, 2) AS pct,
    count(DISTINCT visit_date) FILTER (is_done) AS served_days, max(visit_date) FILTER (is_done) AS last_served
FROM counted_visits
GROUP BY customer_code, month_start
