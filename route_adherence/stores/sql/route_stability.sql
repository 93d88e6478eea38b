-- The change in each collaborator's stores between successive weeks.
-- uses: counted_visits
WITH routes AS (
    SELECT person, week_start, list(DISTINCT customer_code) AS codes FROM counted_visits
    WHERE person IS NOT NULL AND customer_code <> 99999 GROUP BY person, week_start
)
SELECT r.person AS collaborator, r.week_start, len(list_intersect(r.codes, p.codes)) AS kept,
    len(r.codes) - kept AS added, len(p.codes) - kept AS dropped, kept / (kept + added + dropped) AS stability
FROM routes r JOIN routes p ON p.person = r.person AND p.week_start + 7 = r.week_start
