-- Monthly adherence per supervisor before and after the pending changes.
-- uses: visit_changes_merge
WITH versions AS (
    SELECT *, false AS is_merged FROM visits UNION ALL BY NAME SELECT *, true AS is_merged FROM visit_changes_merge
), counted AS (
    SELECT *, checkin_type IN ('Manual', 'Manual e GPS') AS is_done
    FROM versions ANTI JOIN holidays ON holiday_date = visit_ts::DATE
    WHERE visit_ts IS NOT NULL AND lower(strip_accents(trim(coalesce(off_route, 'nao'), ' '))) = 'nao'
)
SELECT supervisor, date_trunc('month', visit_ts)::DATE AS month_start,
    count(*) FILTER (is_done AND NOT is_merged) AS recorded_done,
    count(visit_id) FILTER (NOT is_merged) AS recorded_planned,
    count(*) FILTER (is_done AND is_merged) AS corrected_done,
    count(visit_id) FILTER (is_merged) AS corrected_planned,
    (recorded_done / nullif(recorded_planned, 0) * 100)::DECIMAL(10, 2) AS recorded_pct,
    (corrected_done / nullif(corrected_planned, 0) * 100)::DECIMAL(10, 2) AS corrected_pct,
    (corrected_pct - recorded_pct)::DECIMAL(10, 2) AS pct_change
FROM counted
GROUP BY supervisor, month_start
