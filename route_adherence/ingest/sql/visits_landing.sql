-- Accepted and rejected visits per day.
-- uses: classified_visits
SELECT
    CASE WHEN visit_ts IS NULL THEN 'no_visit_ts'
        WHEN route_flag NOT IN ('nao', 'sim') THEN 'unknown_flag'
        ELSE 'accepted' END AS outcome,
    visit_date, count(*) AS row_count, count(*) - count(visit_id) AS without_id
FROM classified_visits
GROUP BY outcome, visit_date
