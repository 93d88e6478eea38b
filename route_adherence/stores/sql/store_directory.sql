-- One row per coded store.
-- uses: named_visits
SELECT customer_code,
    first(name ORDER BY visit_ts DESC NULLS LAST, name) FILTER (name IS NOT NULL) AS store_name,
    count(DISTINCT name) AS name_count, count(*) AS visit_count,
    min(visit_date) AS first_date, max(visit_date) AS last_date
FROM named_visits
WHERE customer_code <> 99999
GROUP BY customer_code
