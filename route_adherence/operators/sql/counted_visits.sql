-- The visits that count towards adherence.
-- uses: classified_visits
SELECT * FROM classified_visits WHERE visit_ts IS NOT NULL AND route_flag = 'nao' AND NOT on_holiday
