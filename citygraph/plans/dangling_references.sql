-- needs: whitespace, city_ids
WITH links AS (
    SELECT DISTINCT predicate, regexp_extract(subject, '[^/]*$') AS city_id,
        regexp_extract(object, '[^/]*$') AS entity_id
    FROM kg_statements WHERE predicate IN ('P17', 'P131')
),
labelled AS (
    SELECT DISTINCT regexp_extract(subject, '[^/]*$') AS entity_id
    FROM kg_statements, whitespace
    WHERE predicate = 'label' AND lang IN (SELECT language FROM language_codes)
        AND trim(object, whitespace.w) <> ''
)
SELECT predicate, entity_id, count(*) AS cities FROM links
WHERE city_id IN (SELECT city_id FROM city_ids) AND entity_id NOT IN (SELECT entity_id FROM labelled)
GROUP BY predicate, entity_id
