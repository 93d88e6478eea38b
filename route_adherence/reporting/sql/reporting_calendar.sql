-- The flags, periods and labels of each run date.
WITH runs AS (
    SELECT DISTINCT run_date, run_date - if(isodow(run_date) = 1, 2, 1) AS ref_date FROM run_dates
)
SELECT run_date, isodow(run_date) <> 7 AS is_send_day, isodow(run_date) = 1 AS directors_due, ref_date,
    date_trunc('month', ref_date)::DATE AS month_start, run_date AS month_end,
    date_trunc('week', ref_date)::DATE AS week_start, week_start + 6 AS week_end,
    strftime(ref_date, '%d/%m') AS day_label, strftime(ref_date, '%m') AS month_label,
    strftime(week_start, '%d/%m') || ' a ' || strftime(week_start + 5, '%d/%m') AS week_label
FROM runs
