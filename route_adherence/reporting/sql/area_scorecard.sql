-- Each area's day or week against its month.
-- uses: adherence_by_area
SELECT s.run_date, s.period, s.area,
    (row_number() OVER (
        PARTITION BY s.run_date, s.period
        ORDER BY list_position(['centro norte', 'filial', 'grandes redes', 'trad'], lower(s.area)) NULLS LAST,
            lower(s.area), s.area
    ))::INTEGER AS position,
    s.pct AS short_pct, m.pct AS month_pct,
    coalesce(printf('%.1f%%', s.pct::DOUBLE), '—') AS short_text,
    concat_ws(' ', coalesce(printf('%.1f%%', m.pct::DOUBLE), '—'),
        CASE WHEN m.pct < 70 THEN '❌' WHEN m.pct < 90 THEN '🟡' WHEN m.pct >= 90 THEN '✅' END) AS month_text
FROM adherence_by_area s
LEFT JOIN adherence_by_area m ON m.run_date = s.run_date AND m.area = s.area AND m.period = 'month'
WHERE s.period <> 'month'
