-- Monthly adherence at four grains.
-- uses: counted_visits, area_visits
WITH levelled AS (
    SELECT month_start, 'collaborator' AS grain, area, supervisor, collaborator, is_done, visit_id FROM area_visits
    UNION ALL SELECT month_start, 'supervisor', area, supervisor, NULL, is_done, visit_id FROM area_visits
    UNION ALL SELECT month_start, 'area', area, NULL, NULL, is_done, visit_id FROM area_visits
    UNION ALL SELECT month_start, 'total', NULL, NULL, NULL, is_done, visit_id FROM counted_visits
)
SELECT month_start, grain, area, supervisor, collaborator,
    count(*) FILTER (is_done) AS done, count(visit_id) AS planned,
    (done / nullif(planned, 0) * 100)::DECIMAL(10, 2) AS pct
FROM levelled
GROUP BY month_start, grain, area, supervisor, collaborator
