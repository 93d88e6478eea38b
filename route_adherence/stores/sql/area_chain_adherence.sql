-- Adherence per area and chain.
-- uses: area_visits
SELECT area, regexp_replace(chain_name, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS chain,
    count(*) FILTER (is_done) AS done, count(visit_id) AS planned,
    (done / nullif(planned, 0) * 100)::DECIMAL(10, 2) AS pct
FROM area_visits JOIN customers USING (customer_code) JOIN chains USING (chain_code)
WHERE chain <> ''
GROUP BY area, chain
