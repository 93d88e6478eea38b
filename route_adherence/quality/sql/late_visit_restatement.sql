-- The overall figures now, and over the visits known when each run's day began.
-- uses: report_periods, counted_visits
SELECT run_date, period, count(*) FILTER (is_done) AS done, count(visit_id) AS planned,
    (done / nullif(planned, 0) * 100)::DECIMAL(10, 2) AS pct,
    count(*) FILTER (is_done AND coalesce(synced_ts < run_date, true)) AS known_done,
    count(visit_id) FILTER (coalesce(synced_ts < run_date, true)) AS known_planned,
    (known_done / nullif(known_planned, 0) * 100)::DECIMAL(10, 2) AS known_pct,
    (pct - known_pct)::DECIMAL(10, 2) AS pct_change
FROM report_periods LEFT JOIN counted_visits ON visit_date BETWEEN first_day AND last_day
GROUP BY run_date, period
