-- Recorded visits per supervisor and month, by the first rule that drops them.
-- uses: classified_visits
WITH judged AS (
    SELECT *,
        CASE WHEN visit_ts IS NULL THEN 1 WHEN route_flag <> 'nao' THEN 2 WHEN on_holiday THEN 3 ELSE 4 END AS fate
    FROM classified_visits
)
SELECT supervisor, month_start, count(*) AS row_count,
    count(*) FILTER (fate = 1) AS undated, count(*) FILTER (fate = 2) AS not_on_route,
    count(*) FILTER (fate = 3) AS on_holiday, count(*) FILTER (fate = 4) AS eligible,
    count(*) FILTER (fate = 4 AND is_done) AS done, count(visit_id) FILTER (fate = 4) AS planned
FROM judged
GROUP BY supervisor, month_start
