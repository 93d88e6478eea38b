-- The days far below an area's previous 28.
-- uses: area_daily_counts
WITH judged AS (
    SELECT d.area, d.visit_date, d.visit_count, d.done, sum(h.done) / sum(h.visit_count) AS baseline
    FROM area_daily_counts d
    JOIN area_daily_counts h ON h.area = d.area AND d.visit_date - h.visit_date BETWEEN 1 AND 28
    GROUP BY d.area, d.visit_date, d.visit_count, d.done
    HAVING sum(h.visit_count) >= 50 AND baseline > 0 AND baseline < 1
)
SELECT *, (done - visit_count * baseline) / sqrt(visit_count * baseline * (1 - baseline)) AS z
FROM judged
WHERE z < -3.09
