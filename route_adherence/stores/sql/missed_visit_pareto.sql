-- The stores ranked by missed visits.
-- uses: counted_visits
SELECT customer_code, count(*) AS missed, row_number() OVER ranking AS place,
    (sum(count(*)) OVER ranking)::BIGINT AS running_missed,
    sum(count(*)) OVER ranking / sum(count(*)) OVER () AS running_share
FROM counted_visits
WHERE NOT is_done AND customer_code <> 99999
GROUP BY customer_code
WINDOW ranking AS (ORDER BY count(*) DESC, customer_code)
