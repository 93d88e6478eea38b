-- Each area's report, cut after every ten collaborators.
-- uses: report_area, collaborator_scorecard
WITH later_parts AS (
    SELECT run_date, area, ceil(position / 10)::INTEGER AS part, string_agg(
        E'\n\n- ' || collaborator || E':\nOntem ' || printf('%.1f%%', day_pct::DOUBLE) || '  |  Mês '
            || printf('%.1f%% ', month_pct::DOUBLE) || month_band,
        '' ORDER BY position) AS entries
    FROM collaborator_scorecard WHERE position > 10 GROUP BY ALL
), moved AS (
    SELECT run_date, area, sum(length(entries))::BIGINT AS chars FROM later_parts GROUP BY ALL
)
SELECT run_date, area, 1 AS part, left(message, length(message) - coalesce(chars, 0) - 1) || chr(10) AS message
FROM report_area LEFT JOIN moved USING (run_date, area)
UNION ALL
SELECT run_date, area, part,
    '📊 Relatório Merchan - ' || area || E'\n\n\n' || 'Continuação (parte ' || part || ')' || entries || chr(10)
FROM later_parts
