-- needs: whitespace, next_snapshot_id, read_latest_snapshot
WITH codes AS (
    SELECT l.lang, trim(l.object, whitespace.w) AS name, trim(c.object, whitespace.w) AS code
    FROM kg_statements l JOIN kg_statements c ON c.subject = l.subject AND c.predicate = 'P297', whitespace
    WHERE l.predicate = 'label' AND trim(c.object, whitespace.w) != ''
),
countries AS (SELECT DISTINCT language, country FROM read_latest_snapshot WHERE country != ''),
found AS (
    SELECT r.language, r.country, min(c.code) AS code
    FROM countries r, whitespace, codes c
    WHERE c.name = trim(r.country, whitespace.w) AND c.name != '' AND c.lang IN (r.language, 'en')
    GROUP BY ALL HAVING count(DISTINCT c.code) = 1
)
SELECT next_snapshot_id.id AS snapshot_id, r.city_id, r.city_name, r.language, r.latitude, r.longitude, r.country,
    CASE WHEN trim(r.country_code, whitespace.w) != '' THEN r.country_code ELSE f.code END AS country_code,
    r.admin_region, r.population
FROM read_latest_snapshot r CROSS JOIN whitespace CROSS JOIN next_snapshot_id
LEFT JOIN found f ON f.language = r.language AND f.country = r.country
