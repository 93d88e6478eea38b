-- Adherence per period, area and named collaborator.
-- uses: report_periods, area_visits
SELECT run_date, period, area, person AS collaborator, count(*) FILTER (is_done) AS done, count(visit_id) AS planned,
    (done / nullif(planned, 0) * 100)::DECIMAL(10, 2) AS pct
FROM report_periods JOIN area_visits ON visit_date BETWEEN first_day AND last_day
WHERE is_mapped AND person IS NOT NULL
GROUP BY run_date, period, area, person
