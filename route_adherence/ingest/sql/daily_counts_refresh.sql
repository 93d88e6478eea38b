-- The counts per day and supervisor, and the number of monthly loads behind each.
-- uses: counted_visits
SELECT visit_date, supervisor, count(*) FILTER (is_done) AS done, count(visit_id) AS planned,
    count(DISTINCT coalesce(strftime(synced_ts, '%Y-%m'), 'unknown'))::INTEGER AS loads
FROM counted_visits
GROUP BY visit_date, supervisor
