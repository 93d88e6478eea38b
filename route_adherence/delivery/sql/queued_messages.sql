-- One row per queued message.
SELECT * EXCLUDE (messages), len(messages)::INTEGER AS message_count,
    generate_subscripts(messages, 1)::INTEGER AS message_no, unnest(messages) AS message
FROM send_queue
