-- The supervisor on each person's latest visit that names someone else.
-- uses: classified_visits
SELECT person, first(leader ORDER BY visit_ts DESC, leader) AS boss
FROM classified_visits
WHERE visit_ts IS NOT NULL AND person <> leader
GROUP BY person
