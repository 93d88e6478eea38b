-- The people whom a run expects in an area but has not heard from on its day.
-- uses: report_periods, classified_visits, area_visits
WITH runs AS (
    SELECT run_date, first_day AS day FROM report_periods
    WHERE period = 'day' AND NOT EXISTS (FROM holidays WHERE holiday_date = first_day)
), expected AS (
    SELECT run_date, area, person AS collaborator
    FROM runs JOIN area_visits ON day - visit_date IN (7, 14, 21)
    WHERE is_mapped AND person IS NOT NULL AND coalesce(synced_ts < run_date, true)
    GROUP BY ALL HAVING count(DISTINCT visit_date) >= 2
), heard AS (
    SELECT DISTINCT run_date, person AS collaborator, true AS is_heard
    FROM runs JOIN classified_visits ON visit_date = day
    WHERE coalesce(synced_ts < run_date, true)
)
SELECT run_date, area, collaborator, count(*) OVER report AS area_expected,
    area_expected - count(is_heard) OVER report AS area_silent
FROM expected LEFT JOIN heard USING (run_date, collaborator)
WINDOW report AS (PARTITION BY run_date, area)
QUALIFY is_heard IS NULL
