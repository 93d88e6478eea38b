-- The customer code of every label.
-- uses: classified_visits
SELECT store_label, customer_code, count(*) AS visit_count,
    EXISTS (FROM customers c WHERE c.customer_code = v.customer_code) AS in_customers
FROM classified_visits v
GROUP BY store_label, customer_code
