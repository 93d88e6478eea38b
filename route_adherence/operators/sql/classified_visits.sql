-- Every visit with its date, its flags, its customer code and its stripped names.
SELECT *,
    visit_ts::DATE AS visit_date,
    date_trunc('week', visit_ts)::DATE AS week_start,
    date_trunc('month', visit_ts)::DATE AS month_start,
    lower(strip_accents(trim(coalesce(off_route, 'nao'), ' '))) AS route_flag,
    coalesce(checkin_type IN ('Manual', 'Manual e GPS'), false) AS is_done,
    coalesce(visit_ts::DATE IN (SELECT holiday_date FROM holidays), false) AS on_holiday,
    coalesce(try_cast(regexp_extract(store_label, '^ *\+?([0-9]+) *(-|$)', 1) AS INTEGER), 99999)::BIGINT
        AS customer_code,
    nullif(regexp_replace(collaborator, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '') AS person,
    nullif(regexp_replace(supervisor, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '') AS leader
FROM visits
