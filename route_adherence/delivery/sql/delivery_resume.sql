-- The messages still to send.
-- uses: undelivered_messages
WITH tried AS (
    SELECT envelope_id, message_no, count(DISTINCT attempt_id) AS attempts,
        first(error_text ORDER BY attempt_ts DESC, attempt_id DESC) FILTER (NOT ok) AS last_error
    FROM delivery_log GROUP BY envelope_id, message_no
)
SELECT envelope_id, message_no, run_date,
    (row_number() OVER (PARTITION BY run_date ORDER BY envelope_id, message_no))::INTEGER AS position,
    phone, message, coalesce(attempts, 0) AS attempts, last_error
FROM undelivered_messages LEFT JOIN tried USING (envelope_id, message_no)
