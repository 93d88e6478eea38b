-- The stores named like each label without a code.
-- uses: named_visits
WITH uncoded AS (
    SELECT store_label, count(*) AS visit_count, unnest([lower(trim(store_label, ' ')), lower(name)]) AS wording
    FROM named_visits WHERE customer_code = 99999 AND store_label IS NOT NULL GROUP BY store_label, name
), coded AS (
    SELECT DISTINCT customer_code AS code, lower(name) AS wording FROM named_visits WHERE customer_code <> 99999
)
SELECT store_label, visit_count, count(DISTINCT code) AS candidate_count,
    if(candidate_count = 1, min(code), NULL) AS customer_code
FROM uncoded LEFT JOIN coded USING (wording)
GROUP BY store_label, visit_count
