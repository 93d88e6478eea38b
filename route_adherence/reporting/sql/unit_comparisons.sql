-- Every unit, blank ones too, seen in a short period or its month; the week has groups only.
-- uses: adherence_by_unit, adherence_by_group
SELECT run_date, 'day' AS period, unit,
    max(pct) FILTER (u.period = 'day') AS short_pct, max(pct) FILTER (u.period = 'month') AS month_pct
FROM adherence_by_unit u WHERE u.period <> 'week' GROUP BY run_date, unit
UNION ALL
SELECT run_date, 'week', unit, max(pct) FILTER (period = 'week'), max(pct) FILTER (period = 'month')
FROM adherence_by_group WHERE isodow(run_date) = 1 GROUP BY run_date, unit
