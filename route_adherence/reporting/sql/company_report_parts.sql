-- The figures and lists that go into the company report of each run and short period.
-- uses: reporting_calendar, adherence_overall, area_scorecard, unit_scorecard, unit_comparisons
SELECT c.*, s.period,
    coalesce(printf('%.1f%%', s.pct::DOUBLE), '—') AS short_text,
    concat_ws(' ', coalesce(printf('%.1f%%', m.pct::DOUBLE), '—'),
        CASE WHEN m.pct < 70 THEN '❌' WHEN m.pct < 90 THEN '🟡' WHEN m.pct >= 90 THEN '✅' END) AS month_text,
    (
        SELECT string_agg(
            '- ' || area || E':\n' || if(a.period = 'day', 'Ontem ', 'Semana ') || a.short_text
                || '  |  Mês ' || a.month_text,
            E'\n\n' ORDER BY a.position)
        FROM area_scorecard a WHERE a.run_date = c.run_date AND a.period = s.period
    ) AS area_entries,
    (
        SELECT string_agg(
            '- ' || unit || E':\n' || if(u.period = 'day', 'Ontem ', 'Semana ')
                || coalesce(printf('%.1f%%', short_pct::DOUBLE), '—') || '  |  Mês '
                || concat_ws(' ', coalesce(printf('%.1f%%', month_pct::DOUBLE), '—'), month_band),
            E'\n\n' ORDER BY u.position)
        FROM unit_scorecard u WHERE u.run_date = c.run_date AND u.period = s.period
    ) AS unit_entries,
    CASE WHEN NOT EXISTS (FROM unit_comparisons u WHERE u.run_date = c.run_date AND u.period = s.period)
        THEN 'Sem dados no período.' END AS no_units
FROM reporting_calendar c
JOIN adherence_overall s ON s.run_date = c.run_date AND s.period <> 'month'
JOIN adherence_overall m ON m.run_date = c.run_date AND m.period = 'month'
