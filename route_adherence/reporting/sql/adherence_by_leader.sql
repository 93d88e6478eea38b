-- Adherence per period, supervisor and area.
-- uses: report_periods, area_visits
SELECT run_date, period, supervisor, area, count(*) FILTER (is_done) AS done, count(visit_id) AS planned,
    (done / nullif(planned, 0) * 100)::DECIMAL(10, 2) AS pct
FROM report_periods JOIN area_visits ON visit_date BETWEEN first_day AND last_day
WHERE supervisor IS NOT NULL
GROUP BY run_date, period, supervisor, area
