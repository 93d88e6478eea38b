-- Monthly adherence per supervisor over the latest copy of each visit.
-- uses: classified_visits
WITH latest AS (
    SELECT DISTINCT ON (visit_id) * FROM classified_visits WHERE visit_id IS NOT NULL
    ORDER BY synced_ts DESC NULLS LAST, checkin_type NULLS LAST, visit_ts NULLS LAST, off_route NULLS LAST,
        supervisor NULLS LAST
)
SELECT supervisor, month_start, count(*) FILTER (is_done) AS done, count(visit_id) AS planned,
    (done / nullif(planned, 0) * 100)::DECIMAL(10, 2) AS pct
FROM latest
WHERE visit_ts IS NOT NULL AND route_flag = 'nao' AND NOT on_holiday
GROUP BY supervisor, month_start
