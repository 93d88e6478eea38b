-- The weekly league table of supervisors.
-- uses: counted_visits
WITH weekly AS (
    SELECT week_start, supervisor, count(*) FILTER (is_done) AS done, count(visit_id) AS planned,
        (done / nullif(planned, 0) * 100)::DECIMAL(10, 2) AS pct
    FROM counted_visits WHERE supervisor IS NOT NULL GROUP BY week_start, supervisor HAVING planned > 0
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY week_start ORDER BY pct DESC) AS place FROM weekly
)
SELECT w.*, (w.pct - p.pct)::DECIMAL(10, 2) AS pct_change, w.place - p.place AS place_change
FROM ranked w LEFT JOIN ranked p ON p.supervisor = w.supervisor AND p.week_start + 7 = w.week_start
