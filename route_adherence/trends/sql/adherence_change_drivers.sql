-- Each area's rate and mix effect on the change from the month before.
-- uses: area_visits
WITH monthly AS (
    SELECT month_start, area, count(*) FILTER (is_done) / count(visit_id) AS rate,
        count(visit_id) / sum(count(visit_id)) OVER (PARTITION BY month_start) AS share
    FROM area_visits GROUP BY month_start, area HAVING count(visit_id) > 0
)
SELECT m.*, 100 * m.share * (m.rate - p.rate) AS rate_effect, 100 * (m.share - p.share) * p.rate AS mix_effect
FROM monthly m JOIN monthly p ON p.area = m.area AND p.month_start + INTERVAL 1 MONTH = m.month_start
