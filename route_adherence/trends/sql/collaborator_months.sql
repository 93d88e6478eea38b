-- Each collaborator's months, with band and latest check-in.
-- uses: counted_visits
SELECT person AS collaborator, month_start, count(*) FILTER (is_done) AS done, count(visit_id) AS planned,
    (done / nullif(planned, 0) * 100)::DECIMAL(10, 2) AS pct,
    CASE WHEN pct < 70 THEN '❌' WHEN pct < 90 THEN '🟡' WHEN pct >= 90 THEN '✅' END AS band,
    max(visit_ts) FILTER (is_done) AS last_done_ts
FROM counted_visits
WHERE person IS NOT NULL
GROUP BY person, month_start
