-- The queued messages without a successful attempt.
-- uses: queued_messages
SELECT * FROM queued_messages ANTI JOIN (FROM delivery_log WHERE ok) successes USING (envelope_id, message_no)
