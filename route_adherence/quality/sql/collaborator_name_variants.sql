-- The spellings that share their folded form with another.
WITH counted AS (
    SELECT collaborator, count(*) AS visit_count,
        trim(regexp_replace(lower(strip_accents(collaborator)), '[\pZ\t-\r\x85]+', ' ', 'g'), ' ') AS folded
    FROM visits GROUP BY collaborator
)
SELECT collaborator, folded, visit_count, count(*) OVER (PARTITION BY folded) AS spellings,
    first_value(collaborator) OVER (PARTITION BY folded ORDER BY visit_count DESC, collaborator) AS preferred
FROM counted
WHERE folded <> ''
QUALIFY spellings > 1
