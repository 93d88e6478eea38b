-- The rows of area_map with the area as reports name it.
SELECT supervisor, area AS raw_area,
    coalesce(nullif(regexp_replace(area, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), ''), 'Não Identificada') AS area
FROM area_map
