-- The five weakest collaborators of each area and month.
-- uses: area_visits
WITH monthly AS (
    SELECT month_start, area, person, count(*) FILTER (is_done) AS done, count(visit_id) AS planned,
        (done / nullif(planned, 0) * 100)::DECIMAL(10, 2) AS pct
    FROM area_visits WHERE person IS NOT NULL GROUP BY month_start, area, person HAVING planned >= 10
)
SELECT month_start, area,
    (row_number() OVER (PARTITION BY month_start, area ORDER BY pct, planned DESC, person))::INTEGER AS place,
    person AS collaborator, done, planned, pct
FROM monthly
QUALIFY place <= 5
