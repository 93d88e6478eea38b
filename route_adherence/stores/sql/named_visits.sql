-- Every visit with the part of its label after the first hyphen.
-- uses: classified_visits
SELECT *, nullif(trim(regexp_extract(store_label, '(?s)-(.*)', 1), ' '), '') AS name FROM classified_visits
