-- The spells of each collaborator under one supervisor.
-- uses: classified_visits
WITH daily AS (
    SELECT person, visit_date, leader FROM classified_visits
    WHERE visit_ts IS NOT NULL AND person IS NOT NULL AND leader IS NOT NULL
    GROUP BY person, visit_date, leader
    QUALIFY row_number() OVER (PARTITION BY person, visit_date ORDER BY count(*) DESC, leader) = 1
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY person ORDER BY visit_date)
        - row_number() OVER (PARTITION BY person, leader ORDER BY visit_date) AS spell
    FROM daily
)
SELECT person AS collaborator, min(visit_date) AS valid_from,
    lead(min(visit_date)) OVER (PARTITION BY person ORDER BY min(visit_date)) AS valid_to,
    leader AS supervisor, count(*) AS observed_days
FROM islands
GROUP BY person, leader, spell
