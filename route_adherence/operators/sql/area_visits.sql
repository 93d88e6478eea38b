-- Each counted visit once per area_map row of its supervisor, or once if there is none.
-- uses: counted_visits, labelled_areas
SELECT v.*, coalesce(a.area, 'Não Identificada') AS area, a.area IS NOT NULL AS is_mapped
FROM counted_visits v LEFT JOIN labelled_areas a USING (supervisor)
