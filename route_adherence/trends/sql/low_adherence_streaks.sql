-- The runs of three or more low working days.
-- uses: counted_visits
WITH daily AS (
    SELECT person, visit_date, count(*) FILTER (is_done) AS done, count(visit_id) AS planned,
        100 * done < 70 * planned AS is_low
    FROM counted_visits WHERE person IS NOT NULL GROUP BY person, visit_date HAVING planned > 0
), islands AS (
    SELECT *, max(visit_date) OVER (PARTITION BY person) AS final_date,
        row_number() OVER (PARTITION BY person ORDER BY visit_date)
            - row_number() OVER (PARTITION BY person, is_low ORDER BY visit_date) AS run
    FROM daily
)
SELECT person AS collaborator, min(visit_date) AS first_date, max(visit_date) AS last_date, count(*) AS working_days,
    sum(done)::BIGINT AS done, sum(planned)::BIGINT AS planned, max(visit_date) = max(final_date) AS ongoing
FROM islands
WHERE is_low
GROUP BY person, run
HAVING count(*) >= 3
