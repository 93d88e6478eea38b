-- The customers and visits that each watch-list entry reaches.
-- uses: classified_visits
WITH memberships AS (
    SELECT customer_code, 'group' AS unit_kind, group_name AS name FROM customer_groups
    UNION
    SELECT customer_code, 'chain', chain_name FROM customers JOIN chains USING (chain_code)
), reached AS (
    SELECT unit_kind, unit_name, customer_code, bool_or(name = unit_name) AS is_exact,
        (SELECT count(*) FROM classified_visits v WHERE v.customer_code = m.customer_code) AS store_visits
    FROM watch_list JOIN memberships m USING (unit_kind)
    WHERE customer_code IS NOT NULL
        AND lower(regexp_replace(name, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))
            = lower(regexp_replace(unit_name, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))
    GROUP BY unit_kind, unit_name, customer_code
)
SELECT unit_kind, unit_name,
    count(*) FILTER (is_exact) AS customer_count, count(*) FILTER (NOT is_exact) AS near_miss_count,
    coalesce(sum(store_visits) FILTER (is_exact), 0)::BIGINT AS visit_count
FROM (SELECT DISTINCT * FROM watch_list) entries LEFT JOIN reached USING (unit_kind, unit_name)
GROUP BY unit_kind, unit_name
