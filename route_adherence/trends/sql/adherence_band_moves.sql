-- Collaborators per month, previous band and band.
-- uses: collaborator_months
SELECT m.month_start, coalesce(p.band, 'none') AS previous_band, m.band, count(*) AS collaborators
FROM collaborator_months m
LEFT JOIN collaborator_months p ON p.collaborator = m.collaborator AND p.month_start + INTERVAL 1 MONTH = m.month_start
WHERE m.planned > 0
GROUP BY ALL
