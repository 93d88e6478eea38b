-- The envelopes of every listed run date.
-- uses: recipients_due, report_general, report_directors, report_area
WITH addressed AS (
    SELECT 1 AS turn, run_date, kind, recipient, phone, message
    FROM recipients_due JOIN report_general USING (run_date) WHERE kind = 'lider_merchan'
    UNION ALL
    SELECT 2, run_date, kind, recipient, phone, message
    FROM recipients_due JOIN report_directors USING (run_date) WHERE kind = 'diretoria'
    UNION ALL
    SELECT 3, run_date, kind, recipient, phone, message
    FROM recipients_due JOIN report_area USING (run_date, area) WHERE kind = 'lider_area'
)
SELECT run_date, (row_number() OVER (PARTITION BY run_date ORDER BY turn, recipient, phone))::INTEGER AS seq,
    kind, recipient, phone, [message] AS messages
FROM addressed
