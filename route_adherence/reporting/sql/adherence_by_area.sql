-- Adherence per period and area.
-- uses: report_periods, area_visits
SELECT run_date, period, area, (row_number() OVER (PARTITION BY run_date, period ORDER BY area))::INTEGER AS position,
    count(*) FILTER (is_done) AS done, count(visit_id) AS planned,
    (done / nullif(planned, 0) * 100)::DECIMAL(10, 2) AS pct
FROM report_periods JOIN area_visits ON visit_date BETWEEN first_day AND last_day
GROUP BY run_date, period, area
