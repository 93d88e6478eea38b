-- Adherence per date range at every grain.
-- uses: counted_visits, area_visits, watched_customers
WITH graded AS (
    SELECT 'area' AS grain, area, visit_date, visit_id, is_done FROM area_visits
    UNION ALL BY NAME
    SELECT 'leader' AS grain, area, supervisor, visit_date, visit_id, is_done
    FROM area_visits WHERE supervisor IS NOT NULL
    UNION ALL BY NAME
    SELECT 'leader_collaborator' AS grain, supervisor, person AS collaborator, visit_date, visit_id, is_done
    FROM counted_visits WHERE supervisor IS NOT NULL
    UNION ALL BY NAME
    SELECT 'area_collaborator' AS grain, area, person AS collaborator, visit_date, visit_id, is_done
    FROM area_visits WHERE is_mapped AND person IS NOT NULL
    UNION ALL BY NAME
    SELECT unnest(['unit', unit_kind]) AS grain, unit, visit_date, visit_id, is_done
    FROM counted_visits JOIN watched_customers USING (customer_code)
    UNION ALL BY NAME
    SELECT 'overall' AS grain, visit_date, visit_id, is_done FROM counted_visits
)
SELECT range_id, coalesce(grain, 'overall') AS grain, area, supervisor, collaborator, unit,
    count(*) FILTER (is_done) AS done, count(visit_id) AS planned,
    (done / nullif(planned, 0) * 100)::DECIMAL(10, 2) AS pct
FROM date_ranges LEFT JOIN graded ON visit_date >= start_date AND visit_date < end_date
GROUP BY range_id, graded.grain, area, supervisor, collaborator, unit
