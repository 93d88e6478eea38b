-- The counts of each area and day.
-- uses: area_visits
SELECT area, visit_date, count(*) AS visit_count, count(*) FILTER (is_done) AS done, count(visit_id) AS planned,
    (done / nullif(planned, 0) * 100)::DECIMAL(10, 2) AS pct
FROM area_visits
GROUP BY area, visit_date
