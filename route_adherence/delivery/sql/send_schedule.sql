-- When each envelope is begun and finished, at the default pace.
WITH paced AS (
    SELECT *, if(len(messages) = 0, 0, 66 * len(messages) - 5) AS duration,
        CASE WHEN row_number() OVER run = 1 THEN 130 WHEN lag(phone) OVER run = phone THEN 1 ELSE 7 END AS wait
    FROM send_queue WINDOW run AS (PARTITION BY run_date ORDER BY envelope_id)
)
SELECT envelope_id, run_date, recipient,
    (sum(wait + duration) OVER run - duration)::BIGINT AS starts_after,
    (sum(wait + duration) OVER run)::BIGINT AS ends_after
FROM paced
WINDOW run AS (PARTITION BY run_date ORDER BY envelope_id)
