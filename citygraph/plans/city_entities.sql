SELECT DISTINCT subject AS city, regexp_extract(subject, '[^/]*$') AS city_id
FROM kg_statements
WHERE predicate = 'P31' AND regexp_extract(object, '[^/]*$') = 'Q515'
