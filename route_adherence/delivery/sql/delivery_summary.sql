-- Envelopes per run and state.
-- uses: envelope_states
SELECT run_date, count(*) AS total, count(*) FILTER (state = 'sent') AS sent,
    count(*) FILTER (state = 'failed') AS failed, count(*) FILTER (state = 'unfinished') AS unfinished
FROM envelope_states
GROUP BY run_date
