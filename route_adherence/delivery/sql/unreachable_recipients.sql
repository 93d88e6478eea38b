-- The contacts with two or more failures that no sent envelope follows.
-- uses: envelope_states
WITH sent AS (FROM envelope_states WHERE state = 'sent')
SELECT recipient, phone, count(*) AS failures, min(run_date) AS failing_since,
    (SELECT max(run_date) FROM sent WHERE sent.recipient = f.recipient AND sent.phone = f.phone) AS last_sent
FROM envelope_states f
WHERE state = 'failed' AND NOT EXISTS (
    FROM sent WHERE sent.recipient = f.recipient AND sent.phone = f.phone
        AND (sent.run_date, sent.envelope_id) > (f.run_date, f.envelope_id)
)
GROUP BY recipient, phone
HAVING count(*) >= 2
