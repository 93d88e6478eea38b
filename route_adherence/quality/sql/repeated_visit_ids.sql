-- The ids with several rows.
-- uses: classified_visits
SELECT visit_id, count(*) AS copies,
    count(DISTINCT (visit_ts, checkin_type, off_route, collaborator, supervisor, store_label)) AS versions,
    count(DISTINCT is_done) = 2 AS done_conflict, min(synced_ts) AS first_synced, max(synced_ts) AS last_synced
FROM classified_visits
WHERE visit_id IS NOT NULL
GROUP BY visit_id
HAVING count(*) > 1
