-- The envelopes of the sample Monday, which must be among the listed run dates.
-- uses: all_envelopes
SELECT * FROM all_envelopes WHERE run_date = DATE '2026-02-23'
