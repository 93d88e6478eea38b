-- The headcount and adherence of everyone below each leader.
-- uses: superiors, counted_visits
SELECT superior AS leader, count(DISTINCT person) AS headcount,
    count(*) FILTER (is_done) AS done, count(visit_id) AS planned,
    (done / nullif(planned, 0) * 100)::DECIMAL(10, 2) AS pct
FROM superiors LEFT JOIN counted_visits USING (person)
WHERE person <> superior
GROUP BY superior
