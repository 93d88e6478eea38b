-- The day against the month for collaborators with planned visits that day.
-- uses: adherence_by_area_collaborator
SELECT run_date, area, collaborator,
    (row_number() OVER (PARTITION BY run_date, area ORDER BY lower(collaborator), collaborator))::INTEGER AS position,
    d.pct AS day_pct, m.pct AS month_pct,
    CASE WHEN m.pct < 70 THEN '❌' WHEN m.pct < 90 THEN '🟡' WHEN m.pct >= 90 THEN '✅' END AS month_band
FROM adherence_by_area_collaborator d JOIN adherence_by_area_collaborator m USING (run_date, area, collaborator)
WHERE d.period = 'day' AND d.planned > 0 AND m.period = 'month'
