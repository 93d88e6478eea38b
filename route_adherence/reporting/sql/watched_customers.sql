-- Each customer once for every way in which it belongs to a watched group or chain.
WITH memberships AS (
    SELECT customer_code, 'group' AS unit_kind, group_name AS unit_name FROM customer_groups
    UNION ALL
    SELECT customer_code, 'chain', chain_name FROM customers JOIN chains USING (chain_code)
)
SELECT customer_code, unit_kind, regexp_replace(unit_name, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS unit
FROM memberships SEMI JOIN watch_list USING (unit_kind, unit_name)
