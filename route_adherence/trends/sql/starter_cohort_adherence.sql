-- The size and adherence of each starting cohort, week by week.
-- uses: counted_visits
WITH starts AS (SELECT person, min(week_start) AS cohort_week FROM counted_visits GROUP BY person)
SELECT cohort_week, ((week_start - cohort_week) // 7)::INTEGER AS week_no, count(DISTINCT person) AS collaborators,
    count(*) FILTER (is_done) AS done, count(visit_id) AS planned,
    (done / nullif(planned, 0) * 100)::DECIMAL(10, 2) AS pct
FROM counted_visits JOIN starts USING (person)
GROUP BY cohort_week, week_no
