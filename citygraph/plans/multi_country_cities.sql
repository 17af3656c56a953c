-- needs: city_ids
SELECT city_id, list(DISTINCT entity_id ORDER BY entity_id) AS countries FROM (
    SELECT regexp_extract(subject, '[^/]*$') AS city_id, regexp_extract(object, '[^/]*$') AS entity_id
    FROM kg_statements WHERE predicate = 'P17'
) WHERE city_id IN (SELECT city_id FROM city_ids)
GROUP BY city_id HAVING count(DISTINCT entity_id) > 1
