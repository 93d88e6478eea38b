-- The area leaders whose area had no named collaborator in the month.
-- uses: recipients_due, adherence_by_area_collaborator
SELECT run_date, recipient, area
FROM recipients_due
ANTI JOIN (FROM adherence_by_area_collaborator WHERE period = 'month') active USING (run_date, area)
WHERE kind = 'lider_area'
