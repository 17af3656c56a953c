-- needs: city_ids
WITH cc AS (
    SELECT DISTINCT regexp_extract(subject, '[^/]*$') AS id, regexp_extract(object, '[^/]*$') AS country
    FROM kg_statements WHERE predicate = 'P17'
),
reg AS (
    SELECT DISTINCT regexp_extract(subject, '[^/]*$') AS city_id, regexp_extract(object, '[^/]*$') AS rid
    FROM kg_statements WHERE predicate = 'P131'
),
c AS (
    SELECT id AS city_id, list(DISTINCT country ORDER BY country) AS city_countries
    FROM cc WHERE id IN (SELECT city_id FROM city_ids) GROUP BY id
),
r AS (
    SELECT reg.city_id, list(DISTINCT cc.country ORDER BY cc.country) AS region_countries
    FROM reg JOIN cc ON cc.id = reg.rid
    WHERE reg.city_id IN (SELECT city_id FROM city_ids) GROUP BY reg.city_id
)
SELECT c.city_id, c.city_countries, r.region_countries
FROM c JOIN r ON r.city_id = c.city_id
WHERE NOT list_has_any(c.city_countries, r.region_countries)
