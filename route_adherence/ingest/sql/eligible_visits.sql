-- The fact table.
-- uses: counted_visits
SELECT visit_id, visit_ts, collaborator, supervisor, customer_code, is_done FROM counted_visits
