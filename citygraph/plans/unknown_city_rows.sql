-- needs: whitespace, dedup_last_core
WITH tagged AS (
    SELECT 'country' AS source, language, city FROM country_rows
    UNION ALL SELECT 'population', language, city FROM population_rows
    UNION ALL SELECT 'admin', language, city FROM admin_rows
)
SELECT t.source, t.language, count(*) AS rows, count(*) FILTER (WHERE k.city_id IS NULL) AS unknown
FROM tagged t CROSS JOIN whitespace
LEFT JOIN dedup_last_core k
    ON k.language = t.language AND k.city_id = regexp_extract(trim(t.city, whitespace.w), '[^/]*$')
GROUP BY t.source, t.language
