-- The first and last day of every period of every run.
-- uses: reporting_calendar
SELECT run_date, 'day' AS period, ref_date AS first_day, ref_date AS last_day FROM reporting_calendar WHERE is_send_day
UNION ALL
SELECT run_date, 'week', week_start, week_end - 1 FROM reporting_calendar WHERE directors_due
UNION ALL
SELECT run_date, 'month', month_start, month_end - 1 FROM reporting_calendar WHERE is_send_day
