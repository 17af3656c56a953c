-- needs: whitespace, city_entities
WITH langs AS (SELECT DISTINCT language FROM language_codes WHERE language IS NOT NULL),
lab AS (
    SELECT DISTINCT regexp_extract(subject, '[^/]*$') AS city_id, lang, trim(object, whitespace.w) AS label
    FROM kg_statements, whitespace
    WHERE predicate = 'label' AND (lang IN (SELECT language FROM langs) OR lang = 'en')
)
SELECT l.language, b.city_id, b.label, b.lang = l.language AS is_native
FROM lab b
JOIN langs l ON b.lang = l.language OR b.lang = 'en'
WHERE b.city_id IN (SELECT city_id FROM city_entities)
