-- The faults of each listed leader.
-- uses: contact_phones
WITH leaders AS (FROM area_map WHERE supervisor IS NOT NULL),
phones AS (SELECT DISTINCT supervisor, phone FROM contact_phones JOIN leaders USING (supervisor) WHERE phone <> '')
SELECT supervisor, 'several_area_rows' AS issue FROM leaders GROUP BY supervisor HAVING count(*) > 1
UNION SELECT supervisor, 'no_area' FROM leaders WHERE regexp_full_match(coalesce(area, ''), '[\pZ\t-\r\x85]*')
UNION SELECT supervisor, 'no_phone' FROM leaders ANTI JOIN phones USING (supervisor)
UNION SELECT supervisor, 'several_phones' FROM phones GROUP BY supervisor HAVING count(*) > 1
UNION SELECT supervisor, 'bad_phone' FROM phones WHERE NOT regexp_full_match(phone, '\+55[0-9]{10,11}')
UNION SELECT a.supervisor, 'shared_phone' FROM phones a JOIN phones b USING (phone) WHERE a.supervisor <> b.supervisor
UNION SELECT supervisor, 'no_visits' FROM leaders ANTI JOIN visits USING (supervisor)
