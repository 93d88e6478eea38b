-- Each document's group, by three-word shingles and a similarity of 85%.
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 1, 2)), lambda i: concat_ws(' ', words[i], words[i + 1], words[i + 2])
    )) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), sized AS (
    FROM shingles JOIN sizes USING (doc_id)
), links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 85 * (a.n_shingles + b.n_shingles - count(*))
), reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT other, origin FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, n_shingles, min(origin) AS component_id, doc_id = component_id AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
