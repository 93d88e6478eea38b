-- Each named unit's day or week against its month.
-- uses: unit_comparisons
SELECT run_date, period, unit, (row_number() OVER (PARTITION BY run_date, period ORDER BY unit))::INTEGER AS position,
    short_pct, month_pct,
    CASE WHEN month_pct < 70 THEN '❌' WHEN month_pct < 90 THEN '🟡' WHEN month_pct >= 90 THEN '✅' END AS month_band
FROM unit_comparisons
WHERE unit <> ''
