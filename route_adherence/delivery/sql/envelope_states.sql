-- Whether each envelope is sent, failed or unfinished.
-- uses: undelivered_messages
SELECT envelope_id, run_date, recipient, phone,
    CASE WHEN envelope_id NOT IN (SELECT envelope_id FROM undelivered_messages) THEN 'sent'
        WHEN envelope_id IN (
            SELECT envelope_id FROM undelivered_messages JOIN delivery_log USING (envelope_id, message_no) WHERE NOT ok
        ) THEN 'failed'
        ELSE 'unfinished' END AS state
FROM send_queue
