-- Adherence per period and watched chain.
-- uses: report_periods, counted_visits, watched_customers
SELECT run_date, period, unit, count(*) FILTER (is_done) AS done, count(visit_id) AS planned,
    (done / nullif(planned, 0) * 100)::DECIMAL(10, 2) AS pct
FROM report_periods JOIN counted_visits ON visit_date BETWEEN first_day AND last_day
JOIN watched_customers USING (customer_code)
WHERE unit_kind = 'chain'
GROUP BY run_date, period, unit
