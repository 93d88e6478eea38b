-- Every queued message, cut after 400 characters.
-- uses: queued_messages
SELECT envelope_id, message_no, run_date, upper(kind) AS kind, recipient, phone, message_count,
    if(length(message) > 400, left(message, 400) || '...', message) AS preview
FROM queued_messages
