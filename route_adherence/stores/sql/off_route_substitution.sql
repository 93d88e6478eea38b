-- Off-route visits against missed stops per collaborator and month.
-- uses: classified_visits
WITH daily AS (
    SELECT person, month_start, count(*) FILTER (is_done AND route_flag = 'sim') AS extra,
        count(*) FILTER (NOT is_done AND route_flag = 'nao') AS lost
    FROM classified_visits WHERE visit_ts IS NOT NULL AND NOT on_holiday AND person IS NOT NULL
    GROUP BY person, month_start, visit_date
)
SELECT person AS collaborator, month_start, sum(extra)::BIGINT AS off_route_done, sum(lost)::BIGINT AS missed,
    sum(least(extra, lost))::BIGINT AS substituted
FROM daily
GROUP BY person, month_start
HAVING off_route_done > 0
