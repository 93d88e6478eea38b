-- The messages of the sample Friday, which must be among the listed run dates, sent to the trial phone.
-- uses: all_envelopes
SELECT seq, (count(*) OVER ())::INTEGER AS total, upper(kind) AS kind, recipient, '+5500000000000' AS phone,
    1 AS message_no, messages[1] AS message
FROM all_envelopes
WHERE run_date = DATE '2026-02-27'
