-- Who is due a report on each run date.
-- uses: leader_roster, reporting_calendar
WITH people AS (
    SELECT * FROM leader_roster WHERE recipient IS NOT NULL
    QUALIFY kind <> 'lider_area'
        OR row_number() OVER (PARTITION BY kind, recipient ORDER BY area, raw_phone NULLS LAST) = 1
)
SELECT run_date, kind, recipient, area, phone
FROM reporting_calendar JOIN people ON is_send_day AND (directors_due OR kind <> 'diretoria')
