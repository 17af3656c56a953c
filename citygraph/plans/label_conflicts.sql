-- needs: whitespace, city_ids
SELECT city_id, lang, count(DISTINCT text) AS labels, max(text) AS chosen FROM (
    SELECT regexp_extract(subject, '[^/]*$') AS city_id, lang, trim(object, whitespace.w) AS text
    FROM kg_statements, whitespace
    WHERE predicate = 'label' AND lang IS NOT NULL
) WHERE text <> '' AND city_id IN (SELECT city_id FROM city_ids)
GROUP BY city_id, lang HAVING count(DISTINCT text) > 1
