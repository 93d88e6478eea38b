-- The days with a check-in at another store within three minutes of the last.
-- uses: classified_visits
WITH timed AS (
    SELECT DISTINCT person, visit_date, visit_ts, store_label FROM classified_visits
    WHERE is_done AND person IS NOT NULL AND store_label IS NOT NULL AND visit_ts <> visit_date
), judged AS (
    SELECT person, visit_date,
        visit_ts <= lag(visit_ts) OVER w + INTERVAL 180 SECOND AND store_label <> lag(store_label) OVER w AS is_rapid
    FROM timed WINDOW w AS (PARTITION BY person, visit_date ORDER BY visit_ts, store_label)
)
SELECT person AS collaborator, visit_date, count(*) AS checkins, count(*) FILTER (is_rapid) AS rapid
FROM judged
GROUP BY person, visit_date
HAVING rapid > 0
