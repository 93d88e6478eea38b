-- The envelopes of every listed run date, with the length of their text.
-- uses: all_envelopes
SELECT run_date, seq, kind, recipient, phone, length(messages[1])::INTEGER AS message_chars FROM all_envelopes
