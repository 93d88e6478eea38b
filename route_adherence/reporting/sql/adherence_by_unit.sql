-- Adherence per period and watched group or chain.
-- uses: report_periods, counted_visits, watched_customers
SELECT run_date, period, unit,
    (row_number() OVER (PARTITION BY run_date, period ORDER BY count(visit_id) DESC, unit))::INTEGER AS position,
    count(*) FILTER (is_done) AS done, count(visit_id) AS planned,
    (done / nullif(planned, 0) * 100)::DECIMAL(10, 2) AS pct
FROM report_periods JOIN counted_visits ON visit_date BETWEEN first_day AND last_day
JOIN watched_customers USING (customer_code)
GROUP BY run_date, period, unit
