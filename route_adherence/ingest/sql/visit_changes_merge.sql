-- The visits after the last change of each has been applied.
SELECT * EXCLUDE (synced_ts), NULL::BIGINT AS change_id FROM visits ANTI JOIN visit_changes USING (visit_id)
UNION ALL
SELECT DISTINCT visit_id, visit_ts, checkin_type, off_route, collaborator, supervisor, store_label, change_id
FROM visit_changes
WHERE op <> 'D' AND change_id IN (SELECT max(change_id) FROM visit_changes GROUP BY visit_id)
