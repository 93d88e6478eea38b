-- The contact table with standardised numbers.
WITH typed AS (
    SELECT *,
        regexp_replace(coalesce(raw_phone, ''), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$' || '|[ ()-]', '', 'g') AS compact,
        regexp_replace(compact, '[^0-9]', '', 'g') AS digits
    FROM leader_phones
)
SELECT supervisor, raw_phone,
    CASE WHEN compact LIKE '+%' THEN compact
        WHEN digits = '' THEN ''
        WHEN digits NOT LIKE '55%' AND length(digits) BETWEEN 10 AND 11 THEN '+55' || digits
        ELSE '+' || digits END AS phone
FROM typed
