-- Each distinct leader, area and phone, with role and display name.
-- uses: labelled_areas, contact_phones
SELECT DISTINCT supervisor, raw_area, raw_phone, area,
    CASE lower(area) WHEN 'merchan' THEN 'lider_merchan' WHEN 'diretoria' THEN 'diretoria'
        ELSE 'lider_area' END AS kind,
    coalesce(nullif(regexp_replace(supervisor, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), ''),
        CASE lower(area) WHEN 'merchan' THEN 'Líder Merchan' WHEN 'diretoria' THEN 'Diretoria' END) AS recipient,
    coalesce(phone, '') AS phone
FROM labelled_areas LEFT JOIN contact_phones USING (supervisor)
