-- The directors' envelopes, numbered on their own.
-- uses: all_envelopes
SELECT run_date, (row_number() OVER (PARTITION BY run_date ORDER BY e.seq))::INTEGER AS seq,
    kind, recipient, phone, messages
FROM all_envelopes e
WHERE kind = 'diretoria'
