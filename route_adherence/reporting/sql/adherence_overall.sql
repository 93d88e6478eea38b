-- The company's adherence in every period.
-- uses: report_periods, counted_visits
SELECT run_date, period, count(*) FILTER (is_done) AS done, count(visit_id) AS planned,
    (done / nullif(planned, 0) * 100)::DECIMAL(10, 2) AS pct
FROM report_periods LEFT JOIN counted_visits ON visit_date BETWEEN first_day AND last_day
GROUP BY run_date, period
