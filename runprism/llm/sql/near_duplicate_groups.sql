WITH RECURSIVE folded AS (
    SELECT doc_id, regexp_extract_all({{ascii_lower: text}}, '[^\x20\x09-\x0D]+') AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest(list_transform(range(greatest(len(words) - 3, 1)), lambda i: array_to_string(words[i + 1:i + 4], ' ')))
            AS shingle
    FROM folded
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), overlapping AS (
    SELECT one.doc_id, other.doc_id AS other_id, count(*) AS n_common
    FROM shingles one JOIN shingles other USING (shingle)
    GROUP BY ALL
), links AS (
    SELECT overlapping.doc_id, other_id
    FROM overlapping JOIN sizes one USING (doc_id) JOIN sizes other ON other.doc_id = other_id
    WHERE 100 * n_common >= 85 * (one.n_shingles + other.n_shingles - n_common)
), reached AS (
    SELECT doc_id, doc_id AS reached_id FROM sizes
    UNION
    SELECT reached.doc_id, other_id FROM reached JOIN links ON links.doc_id = reached_id
)
SELECT doc_id, n_shingles, min(reached_id) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
