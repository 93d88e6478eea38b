-- Per day, the planned visits with no or several area_map rows.
-- uses: counted_visits
WITH mapped AS (
    SELECT visit_date, (SELECT count(*) FROM area_map a WHERE a.supervisor = v.supervisor) AS area_rows
    FROM counted_visits v WHERE visit_id IS NOT NULL
)
SELECT visit_date, count(*) AS planned,
    count(*) FILTER (area_rows = 0) AS unmapped, count(*) FILTER (area_rows > 1) AS multiplied,
    sum(greatest(area_rows - 1, 0))::BIGINT AS excess, sum(greatest(area_rows, 1))::BIGINT AS planned_in_areas
FROM mapped
GROUP BY visit_date
