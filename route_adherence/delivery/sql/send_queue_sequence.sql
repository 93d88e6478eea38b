-- The sending order of each run.
SELECT envelope_id, run_date, (row_number() OVER run)::INTEGER AS seq,
    (count(*) OVER (PARTITION BY run_date))::INTEGER AS total, phone,
    lead(phone) OVER run IS DISTINCT FROM phone AS ends_series
FROM send_queue
WINDOW run AS (PARTITION BY run_date ORDER BY envelope_id)
